"""Keep first purchases, monthly new-customer counts and store catchment series current.

Receipt lines arrive as parquet files in a folder.  A streaming aggregation keeps each customer's first
purchase in Spark's own state store, and only customers with lines in a batch leave it again.  Their rows
are added to the first-purchase table, and what they change in the counts is added to the tables of
changes: +1 for a customer's new first purchase and -1 for the one before.  So a late line corrects
earlier months, and no batch rewrites a table.

After a failure or restart Spark repeats the last batch.  Its first purchases are the same ones again,
and its changes carry the batch's number, so repeats are left out when they are summed.

With many customers, set spark.sql.streaming.stateStore.providerClass to Spark's RocksDB provider.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.functions.channels import selling_channel
from catchwise.functions.columns import month_label
from catchwise.operators import catchment as C
from catchwise.operators.cohort import attach_addresses
from catchwise.operators.first_purchase import earliest_per_customer, purchase_candidates
from catchwise.sources.first_purchases import add_first_purchases, reported, stored_first_purchases
from catchwise.sources.schemas import RECEIPT_LINES

FIRST = "first_purchases"
MONTHLY = "monthly_new_customers"
SERIES = "all_store_series"
KEYS = {MONTHLY: ("year_month", "channel"), SERIES: ("store_id", "year_month", "channel")}


@dataclass
class CatchmentInputs:
    """Fixed tables and parameters for keeping store series current."""

    locations: DataFrame
    tenure: DataFrame
    active: DataFrame
    radius: float
    start: str
    end: str


def first_purchases_so_far(lines: DataFrame) -> DataFrame:
    """(customer_id, closed_at, store_id) as a streaming aggregation; nulls come first, as in `first_purchase`."""
    return (purchase_candidates(lines).groupBy("customer_id").agg(F.min(F.struct("closed_at", "store_id")).alias("first"))
            .select("customer_id", "first.*"))


def _counts(first: DataFrame, name: str, catchment: CatchmentInputs | None) -> DataFrame:
    dated = first.where("closed_at is not null").withColumn("year_month", month_label("closed_at"))
    if name == MONTHLY:
        return dated.groupBy("year_month", selling_channel("store_id").alias("channel")).agg(F.count("*").alias("num_customers"))
    rows = attach_addresses(dated.select("customer_id", "closed_at", "year_month"), catchment.locations, catchment.tenure)
    return C.all_store_series(rows, catchment.active, catchment.radius, catchment.start, catchment.end)


def apply_batch(found: DataFrame, batch: int, root: str, outputs: tuple[str, ...], catchment: CatchmentInputs | None = None) -> None:
    """Add one batch of first purchases, and the changes that it makes to the counts, to the tables below `root`."""
    spark, folder = found.sparkSession, f"{root}/{FIRST}"
    add_first_purchases(found, folder, batch)
    known = reported(spark, folder)
    now = known.where(F.col("batch") == batch).distinct()
    before = earliest_per_customer(known.where(F.col("batch") < batch).join(now.select("customer_id"), "customer_id", "left_semi"))
    columns, counts = ("customer_id", "closed_at", "store_id"), [name for name in outputs if name != FIRST]
    # Most customers of a batch have bought before and keep their first purchase; they change no count.
    changes = (now.select(*columns, F.lit(1).alias("change")).unionByName(before.select(*columns, F.lit(-1).alias("change")))
               .groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0"))
    if counts:
        changes.persist()
    for name in counts:
        gone = _counts(changes.where("change < 0"), name, catchment).withColumn("num_customers", -F.col("num_customers"))
        (_counts(changes.where("change > 0"), name, catchment).unionByName(gone).groupBy(*KEYS[name]).agg(F.sum("num_customers").alias("num_customers"))
         .where("num_customers <> 0").withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(f"{root}/{name}"))
    changes.unpersist()


def current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as of the last batch."""
    if name == FIRST:
        return stored_first_purchases(spark, f"{root}/{FIRST}")
    columns = ", ".join(f"{k} string" for k in KEYS[name]) + ", num_customers long, batch long"
    return (spark.read.schema(columns).parquet(f"{root}/{name}").distinct().groupBy(*KEYS[name])
            .agg(F.sum("num_customers").alias("num_customers")).where("num_customers <> 0"))


def run(spark: SparkSession, source_dir: str, root: str, checkpoint_dir: str, *, outputs: tuple[str, ...] = (FIRST,),
        catchment: CatchmentInputs | None = None, files_per_batch: int = 1, timeout_s: float | None = None) -> dict[str, DataFrame]:
    """Process every file now in `source_dir`, from where `checkpoint_dir` left off; return the current tables."""
    stream = spark.readStream.schema(RECEIPT_LINES).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (first_purchases_so_far(stream).writeStream.outputMode("update")
             .foreachBatch(lambda found, batch: apply_batch(found, batch, root, outputs, catchment))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    return {name: current(spark, root, name) for name in outputs}
