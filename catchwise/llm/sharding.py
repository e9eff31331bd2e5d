"""Globally shuffled training shards by a two-pass external shuffle.

The first pass scatters records by seeded hashes into buckets that fit in memory; the second
shuffles each bucket (Fisher-Yates) and lines the buckets of a shard up behind each other.  Both
the scatter and the shuffle are uniform, so every order of a shard is equally likely.

A record's shard depends on its id and the number of shards alone: the shard whose hash with the id
is highest wins.  One more shard thus takes over only the records it wins and moves nothing else.
A bucket depends on the text as well, so copies of a text and a repeated id spread over buckets.
Null texts count as empty; rows with a null id share one shard.  The order is the same on each run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

SHARDS = 40
BUCKET_BYTES = 16 << 20
ROW_BYTES = 16


def shard_of(doc_id: str, shards: int) -> Column:
    """The shard in 0 .. shards - 1 whose hash with the id is highest."""
    ranked = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)),
                         lambda s: F.struct(F.xxhash64(F.lit("shard"), s, F.col(doc_id)).alias("rank"), s.alias("shard")))
    return F.array_max(ranked)["shard"]


def _shuffle_bucket(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("_key", "ascending")])
    seed = [int(rows[c][0].as_py()) & 2**63 - 1 for c in ("_seed", "shard", "_bucket")]
    place = np.random.Generator(np.random.PCG64(seed)).permutation(rows.num_rows)
    slot = pa.array(place + rows["_before"][0].as_py(), pa.int64())
    return rows.drop_columns(["_key", "_seed", "_bucket", "_before"]).append_column("slot", slot)


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, *, doc_id: str = "doc_id", text: str = "text",
                        seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of `docs` with `shard` and the row's `slot` in it, gapless from 0.

    Other columns are carried along; columns already named like the two new ones are replaced.
    """
    docs = docs.drop("shard", "slot", "_key", "_bucket", "_seed", "_before")
    size = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    buckets = max(1, -(-size // (shards * bucket_bytes)))
    dealt = (docs.withColumn("shard", shard_of(doc_id, shards))
             .withColumn("_key", F.xxhash64(F.lit(seed), doc_id, text))
             .withColumn("_bucket", F.pmod(F.xxhash64("_key"), F.lit(buckets))))
    line = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("shard", "_bucket").agg(F.count("*").alias("_n"))
              .select("shard", "_bucket", F.coalesce(F.sum("_n").over(line), F.lit(0)).alias("_before")))
    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return (dealt.join(before, ["shard", "_bucket"]).withColumn("_seed", F.lit(seed).cast("long"))
            .select(*docs.columns, "shard", "_key", "_seed", "_bucket", "_before")
            .groupBy("shard", "_bucket").applyInArrow(_shuffle_bucket, schema))


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard as a folder `shard=<n>` of Parquet files, its rows in slot order."""
    (shuffled.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
