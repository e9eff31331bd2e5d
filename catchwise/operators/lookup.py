"""A lookup join that no frequent key can slow down.

An ordinary join sends all rows of one key to one task.  Here the keys that hold more than one row
in SHARE of the table are found first.  There can be at most SHARE of them, so their few answers are
broadcast and their rows stay where they are; only the other rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent when it holds more than 1 / SHARE of all rows.
SHARE = 1000


def lookup(rows: DataFrame, table: DataFrame, key: str, keys_of: DataFrame | None = None) -> DataFrame:
    """`rows` with the other columns of the row of `table` that has the same `key`, null if none has.

    `table` holds each key once and shares only the column `key` with `rows`.  `rows` is read three
    times, so it should be stored or cheap to compute.  Otherwise `keys_of` may name a simpler table with
    about the same share of rows for each key, in which the frequent ones are found instead.
    """
    counted = rows if keys_of is None else keys_of
    sizes = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    least = (counted.count() // SHARE) + 1
    frequent = [r[0] for r in sizes.where(F.col("_n") > least).select(key).collect()]
    columns = [*rows.columns, *[c for c in table.columns if c != key]]
    if not frequent:
        return rows.join(table, key, "left").select(*columns)
    names = rows.sparkSession.createDataFrame([(k,) for k in frequent], rows.select(key).schema)
    answers = names.join(table, key, "left")
    apart = rows.join(F.broadcast(answers), key).select(*columns)
    rest = rows.join(F.broadcast(names), key, "left_anti").join(table, key, "left").select(*columns)
    return apart.unionByName(rest)
