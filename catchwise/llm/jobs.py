"""Jobs over the tables `documents`, `labels`, `pages` and `embeddings` of one folder.

Each job applies one operator with production parameters to its whole table and returns a digest
of the result: ids, decisions, sizes and checksums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.llm import (licence_scan, main_text, near_duplicates, ngram_model, piece_encoding, quality_rules, sequence_packing,
                           sharding, toxicity, vector_duplicates, warc_bundles)
from catchwise.sources.session import shared_root, ship_library
from catchwise.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ship_library(spark)
    shared_root(spark)
    return spark.read.parquet(table_path(base_dir, name))


def _crc_rest(column: str) -> Column:
    """The id's CRC-32 modulo 5, by which documents are held out from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) % 5


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to keep by repetition rules and tokenizer fit, with the figures behind it."""
    return quality_rules.quality_verdicts(_table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word shingles, and which one stays."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document by a machine that never saw the labels of held-out documents."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    model = toxicity.train(docs.select("doc_id", "text"), labels.where(_crc_rest("doc_id") != 0))
    return (toxicity.toxicity_scores(docs, model)
            .select("doc_id", (_crc_rest("doc_id") == 0).alias("held_out"), "score", "predicted"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 1,024 tokens."""
    return sequence_packing.pack_documents(_table(spark, base_dir, "documents"))


def shuffled_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of each document in a global shuffle, and its shard if there were one more."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + sharding.ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of("doc_id", sharding.SHARDS + 1).alias("grown_shard"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and checksum of each document's token ids, and the checksum of what they decode to."""
    coded = piece_encoding.encode_documents(_table(spark, base_dir, "documents"))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices and licence texts in each document."""
    return licence_scan.scan_licences(_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of each page without menus, notices, adverts and markup."""
    return main_text.extract_pages(_table(spark, base_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more, and which one stays."""
    return vector_duplicates.near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def ngram_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of each document under a trigram model that never saw the held-out ones."""
    return ngram_model.score_documents(_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the WARC archives of all pages hold for each page, read back from them."""
    pages = _table(spark, base_dir, "pages")
    index = warc_bundles.write_bundles(pages, f"{shared_root(spark)}/warc-{uuid.uuid4().hex[:12]}")
    return warc_bundles.read_records(index, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
