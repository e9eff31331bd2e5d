"""From raw documents to packed training sequences, one stage after the other.

Each stage gets all documents that the one before it kept and returns those that it keeps; the last
one returns the packed sequences.  A stage's result is written as Parquet and read again by the next.
Rows are told apart by id and text together, so a repeated id does no harm.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.llm import near_duplicates, quality_rules, sequence_packing, toxicity
from catchwise.sources.session import shared_root, ship_library
from catchwise.sources.tables import table_path


def _keyed(docs: DataFrame) -> DataFrame:
    ship_library(docs.sparkSession)
    shared_root(docs.sparkSession)
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the repetition rules or that a tokenizer finds unusual."""
    keyed = _keyed(docs)
    rejected = quality_rules.quality_verdicts(keyed, doc_id="_key").where("not kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(rejected, "_key", "left_anti").select(*docs.columns)


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, by a machine fitted on the labelled ones."""
    ship_library(spark)
    shared_root(spark)
    model = toxicity.train(docs.select("doc_id", "text"), spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(toxicity.scorer(model)("text") < toxicity.TOXIC_FROM)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row."""
    keyed = _keyed(docs)
    kept = near_duplicates.near_duplicate_groups(keyed, doc_id="_key").where("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return sequence_packing.pack_documents(_keyed(docs))


STAGES = [("quality rules", quality), ("toxicity", harmless), ("near duplicates", distinct), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
