"""Comparing the members of groups of any size without gathering a group in one task.

A group larger than a block is cut into chunks, and each pair of chunks becomes a task's block of
its own, so every pair of members meets in exactly one block or, inside one chunk, in every block
of that chunk.  Memory follows the block size, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, size: int, bytes_of: str | None = None,
                most_bytes: int = 64 << 20) -> DataFrame:
    """Repeat each row for the blocks it takes part in: adds `first`, `second` and its own `chunk`.

    A block is one value of (group, first, second).  Rows of the block's two chunks are to be
    compared across, and within when first equals second.  Groups of a single member are left out.
    A chunk has about `size` members, or fewer if the values of `bytes_of` would take over `most_bytes`.
    """
    heavy = F.lit(0) if bytes_of is None else F.sum(F.octet_length(bytes_of)) / most_bytes
    sizes = members.groupBy(group).agg(F.ceil(F.greatest(F.count("*") / size, heavy)).alias("_chunks"), F.count("*").alias("_n"))
    chunk = F.pmod(F.xxhash64(F.lit("chunk"), member), "_chunks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_chunks").cast("int") - 1))
    return (members.join(sizes.where("_n > 1"), group)
            .withColumn("chunk", chunk).withColumn("_other", other)
            .withColumn("first", F.least("chunk", "_other")).withColumn("second", F.greatest("chunk", "_other"))
            .drop("_chunks", "_n", "_other"))
