"""Loading, validation and maintenance jobs that publish tables.

Every table is published through `sources.snapshots.publish`, so reruns replace
and never append, and readers never see a partial write.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.functions.columns import month_label, nan_to_null, trimmed, ts_literal
from catchwise.sources.snapshots import publish

log = logging.getLogger(__name__)

# Close times before this are till placeholders, not real purchases.
PLACEHOLDER_BEFORE = "2000-01-01"


def clean_receipts(lines_raw: DataFrame) -> DataFrame:
    """Distinct raw lines with a trimmed store code, the close month and the first issue found."""
    d = lines_raw.distinct()
    store = trimmed("store_id")
    store = F.when(store == "", F.lit(None).cast("string")).otherwise(store)
    issue = (F.when(F.col("customer_id").isNull(), "no_customer")
             .when(F.col("closed_at").isNull(), "no_close_time")
             .when(F.col("closed_at") < ts_literal(PLACEHOLDER_BEFORE), "placeholder_time")
             .when(F.col("_store").isNull(), "no_store"))
    return (d.withColumn("_store", store)
            .select("receipt_id", "line_no", "customer_id", F.col("_store").alias("store_id"), "closed_at",
                    "amount", "sku", "quantity", "loaded_at", month_label("closed_at").alias("closed_month"),
                    issue.alias("issue")))


def issue_counts(clean: DataFrame) -> DataFrame:
    """Flagged lines per issue."""
    return clean.where(F.col("issue").isNotNull()).groupBy("issue").agg(F.count(F.lit(1)).alias("lines"))


def receipt_ingest(lines_raw: DataFrame, root: str) -> DataFrame:
    """Publish the de-duplicated, flagged receipt table partitioned by close month."""
    out = publish(clean_receipts(lines_raw), root, "receipts_clean", partition_by=("closed_month",))
    for r in issue_counts(out).collect():
        log.info("receipt_ingest: %s lines flagged %s", r["lines"], r["issue"])
    return out


def clean_locations(locations_raw: DataFrame) -> DataFrame:
    """Distinct raw location rows, NaN as null, plus point_ok for usable coordinates."""
    d = locations_raw.distinct()
    cols = [nan_to_null(c).alias(c) if c in ("latitude", "longitude", "d0", "d1", "d2", "d3", "d4", "d5")
            else F.col(c) for c in d.columns]
    d = d.select(*cols)
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0))
    return d.withColumn("point_ok", ok)


def customer_location_ingest(locations_raw: DataFrame, root: str) -> DataFrame:
    """Publish the cleaned location table and log how many rows have unusable coordinates."""
    out = publish(clean_locations(locations_raw), root, "customer_locations_clean")
    bad = out.where(~F.col("point_ok")).count()
    log.info("customer_location_ingest: %s rows without usable coordinates", bad)
    return out


def split_by_load_time(lines: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Lines loaded before `cutoff`, and lines loaded at or after it."""
    c = ts_literal(cutoff)
    return lines.where(F.col("loaded_at") < c), lines.where(F.col("loaded_at") >= c)
