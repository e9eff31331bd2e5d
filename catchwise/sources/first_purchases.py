"""The stored first-purchase table, kept current by adding rows alone.

A customer's first purchase is the least of all that were ever reported for them.  So a batch adds the
first purchases that it found, and a reader takes each customer's least row.  Adding a batch twice, as
after a failure, changes nothing, and no batch rewrites what is there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.operators.first_purchase import earliest_per_customer

COLUMNS = "customer_id long, closed_at timestamp_ntz, store_id string, batch long"


def reported(spark: SparkSession, folder: str) -> DataFrame:
    """All rows ever added, with the batch that added them; none if the table doesn't exist yet."""
    try:
        return spark.read.schema(COLUMNS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COLUMNS)


def stored_first_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first purchase as of now."""
    return earliest_per_customer(reported(spark, folder))


def add_first_purchases(found: DataFrame, folder: str, batch: int = 0) -> None:
    """Add first purchases (customer_id, closed_at, store_id) that a batch of receipt lines holds."""
    found.select("customer_id", "closed_at", "store_id", F.lit(batch).cast("long").alias("batch")).write.mode("append").parquet(folder)


def upsert_first_purchases(found: DataFrame, folder: str) -> DataFrame:
    """Add those of the batch's first purchases that are earlier than the stored ones; returns the table."""
    spark = found.sparkSession
    stored = stored_first_purchases(spark, folder).select("customer_id", F.struct("closed_at", "store_id").alias("known"))
    news = found.join(stored, "customer_id", "left").where("known is null or struct(closed_at, store_id) < known")
    add_first_purchases(news, folder)
    return stored_first_purchases(spark, folder)
