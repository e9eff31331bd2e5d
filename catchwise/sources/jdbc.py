"""Copy the receipt-lines table out of a relational database into parquet.

The table is read in parallel, one JDBC query per contiguous range of
`receipt_id`.  The ranges are given as explicit predicates: each row falls in
exactly one (half-open ranges, the last one closed), so nothing is lost or
doubled at a boundary, unlike bounds that only steer partitioning.  The
schema is declared, so timestamps stay zone-less with microseconds and text
keeps trailing spaces.  Connection settings and credentials come from the
caller and are never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.sources.schemas import RECEIPT_LINES


def range_predicates(column: str, lo: int, hi: int, parts: int) -> list[str]:
    """`parts` predicates covering [lo, hi] with no gap or overlap, plus one for null keys."""
    parts = max(1, min(int(parts), hi - lo + 1))
    step = (hi - lo + 1) // parts
    extra = (hi - lo + 1) % parts
    preds, start = [], lo
    for i in range(parts):
        end = start + step + (1 if i < extra else 0)
        preds.append(f"{column} >= {start} AND {column} < {end}")
        start = end
    preds.append(f"{column} IS NULL")
    return preds


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def read_receipts_jdbc(spark: SparkSession, url: str, table: str, properties: dict, parts: int = 64,
                       key: str = "receipt_id") -> DataFrame:
    """Read `table` through JDBC in `parts` key ranges with the declared receipt-lines schema."""
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                              properties=properties).first())
    props = dict(properties)
    props["customSchema"] = _ddl(RECEIPT_LINES)
    if bounds is None or bounds["lo"] is None:
        preds = [f"{key} IS NULL OR {key} IS NOT NULL"]
    else:
        preds = range_predicates(key, int(bounds["lo"]), int(bounds["hi"]), parts)
    df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in RECEIPT_LINES.fields])


def extract_receipts(spark: SparkSession, url: str, table: str, properties: dict, out_path: str,
                     parts: int = 64) -> DataFrame:
    """Copy every row of `table` (copies kept) to parquet at `out_path`; returns the written files."""
    read_receipts_jdbc(spark, url, table, properties, parts).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(RECEIPT_LINES).parquet(out_path)
