"""Dashboard tables: store and market series, their comparison and summaries.

Counts on the store side are rows of the catchment (a customer with two
address or tenure rows in the box counts twice); the market side counts cohort
customers.  The comparison stacks both series and drops the channel without
summing, so a month can show up to three rows per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.channels import CHANNELS
from catchwise.functions.columns import as_date


def store_label(store_id: str) -> str:
    return f"Store {store_id}"


def store_series(catchment: DataFrame, store_id: str) -> DataFrame:
    """(year_month, channel, num_customers, series) counted over catchment rows."""
    return (catchment.groupBy("year_month", "channel").agg(F.count(F.lit(1)).alias("num_customers"))
            .withColumn("series", F.lit(store_label(store_id))))


def distinct_store_series(catchment: DataFrame) -> DataFrame:
    """(year_month, channel, num_customers) counting each customer once per group."""
    return catchment.groupBy("year_month", "channel").agg(
        F.count_distinct("customer_id").alias("num_customers"))


def market_series(cohort: DataFrame, market: str, radius_miles: float) -> DataFrame:
    """(year_month, channel, num_customers, series) for one market within a radius of it."""
    return (cohort.where((F.col("market") == F.lit(market))
                         & (F.col("distance_miles") <= F.lit(float(radius_miles))))
            .groupBy("year_month", "channel").agg(F.count(F.lit(1)).alias("num_customers"))
            .withColumn("series", F.lit(market)))


def all_market_series(cohort: DataFrame, radius_miles: float) -> DataFrame:
    """(market, year_month, channel, num_customers) for every market at once."""
    return (cohort.where(F.col("distance_miles") <= F.lit(float(radius_miles)))
            .groupBy("market", "year_month", "channel").agg(F.count(F.lit(1)).alias("num_customers")))


def compare(store_s: DataFrame, market_s: DataFrame) -> DataFrame:
    """Store rows followed by market rows: (year_month, num_customers, series), duplicates kept."""
    cols = ["year_month", "num_customers", "series"]
    return store_s.select(*cols).unionByName(market_s.select(*cols))


def comparison_null_audit(store_s: DataFrame, market_s: DataFrame) -> DataFrame:
    """Missing store counts before and after filling them from the market counts.

    Rows of the two series match on (year_month, series).  Their labels differ, so none ever does,
    and matching them comes down to stacking them.
    """
    s = store_s.select("year_month", "series", F.col("num_customers").alias("_store_n"))
    m = market_s.select("year_month", "series", F.col("num_customers").alias("_market_n"))
    merged = s.unionByName(m, allowMissingColumns=True)
    return merged.agg(
        F.count(F.lit(1)).alias("merged_rows"),
        F.count_if(F.col("_store_n").isNull()).alias("missing_before"),
        F.count_if(F.coalesce(F.col("_store_n"), F.col("_market_n")).isNull()).alias("missing_after"))


def _caption_parts(series: DataFrame, radius_miles: float) -> DataFrame:
    return series.groupBy("series").agg(
        F.min("year_month").alias("first_month"), F.max("year_month").alias("last_month"),
        F.sum("num_customers").cast("bigint").alias("total_customers")).withColumn(
        "radius_miles", F.lit(int(round(float(radius_miles)))).cast("bigint"))


def store_summary(store_s: DataFrame, store_row: DataFrame, store_id: str, radius_miles: float) -> DataFrame:
    """One row for a non-empty store series: months, location, total and chart caption.

    `store_row` is the store's master row (city, state); the location joins the
    present parts with ',' and is '' when both are missing.
    """
    parts = _caption_parts(store_s, radius_miles)
    loc = store_row.select(F.lit(store_label(store_id)).alias("series"),
                           F.concat_ws(",", "city", "state").alias("location"))
    out = parts.join(loc, "series", "left")
    location = F.coalesce(F.col("location"), F.lit(""))
    caption = F.concat(F.col("series"), F.lit(" | "), F.col("radius_miles").cast("string"), F.lit(" mi | "),
                       F.col("first_month"), F.lit("-"), F.col("last_month"), F.lit(" | "),
                       location, F.lit(" | Customers: "), F.col("total_customers").cast("string"))
    return out.select("series", "radius_miles", "first_month", "last_month", location.alias("location"),
                      "total_customers", caption.alias("caption"))


def market_summary(market_s: DataFrame, radius_miles: float) -> DataFrame:
    """One row for a non-empty market series: months, total and chart caption (no location)."""
    parts = _caption_parts(market_s, radius_miles)
    caption = F.concat(F.col("series"), F.lit(" | "), F.col("radius_miles").cast("string"), F.lit(" mi | "),
                       F.col("first_month"), F.lit("-"), F.col("last_month"), F.lit(" | Customers: "),
                       F.col("total_customers").cast("string"))
    return parts.select("series", "radius_miles", "first_month", "last_month", "total_customers",
                        caption.alias("caption"))


def store_monthly(catchment: DataFrame, start, end) -> DataFrame:
    """Monthly catchment rows over all channels, keeping months whose first day is in [start, end]."""
    lo, hi = as_date(start).isoformat(), as_date(end).isoformat()
    month_start = F.to_date(F.concat(F.col("year_month"), F.lit("-01")))
    return (catchment.groupBy("year_month").agg(F.count(F.lit(1)).alias("num_customers"))
            .where(month_start.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))))


def market_monthly(market_s: DataFrame) -> DataFrame:
    """Monthly market totals over channels."""
    return market_s.groupBy("year_month").agg(F.sum("num_customers").cast("bigint").alias("num_customers"))


def series_totals(compared: DataFrame) -> DataFrame:
    """Stacked-bar heights: (year_month, series, total), duplicates included."""
    return compared.groupBy("year_month", "series").agg(F.sum("num_customers").cast("bigint").alias("total"))


def channel_pivot(store_s: DataFrame, market_s: DataFrame) -> DataFrame:
    """(series, year_month, ecomm, stores, trendsend) with 0 for absent channels."""
    both = store_s.select("series", "year_month", "channel", "num_customers").unionByName(
        market_s.select("series", "year_month", "channel", "num_customers"))
    p = both.groupBy("series", "year_month").pivot("channel", list(CHANNELS)).agg(F.sum("num_customers"))
    return p.select("series", "year_month",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c.lower()) for c in CHANNELS])


def parameter_domains(active: DataFrame, cohort: DataFrame, acquired: DataFrame) -> DataFrame:
    """Valid dashboard choices as (parameter, value) text rows."""
    stores = active.select(F.lit("store_id").alias("parameter"), F.col("store_id").alias("value")).distinct()
    markets = cohort.select(F.lit("market").alias("parameter"), F.col("market").alias("value")).distinct()
    ext = acquired.agg(F.min(F.to_date("closed_at")).alias("lo"), F.max(F.to_date("closed_at")).alias("hi"))
    dates = ext.select(F.explode(F.array(
        F.struct(F.lit("min_date").alias("parameter"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
        F.struct(F.lit("max_date").alias("parameter"), F.date_format("hi", "yyyy-MM-dd").alias("value")))
    ).alias("_p")).select("_p.parameter", "_p.value").where(F.col("value").isNotNull())
    return stores.unionByName(markets).unionByName(dates)


def market_sizes(cohort: DataFrame) -> DataFrame:
    """Cohort customers per market."""
    return cohort.groupBy("market").agg(F.count(F.lit(1)).alias("customers"))


def market_cohort_by_store(cohort: DataFrame) -> DataFrame:
    """Cohort customers per market, selling store (null kept) and channel."""
    return cohort.groupBy("market", "store_id", "channel").agg(F.count(F.lit(1)).alias("customers"))


def channel_mix_by_market(cohort: DataFrame) -> DataFrame:
    """Channel split of each market's monthly cohort with each channel's share."""
    g = cohort.groupBy("market", "year_month", "channel").agg(F.count(F.lit(1)).alias("num_customers"))
    w = Window.partitionBy("market", "year_month")
    return g.withColumn("share", F.col("num_customers") / F.sum("num_customers").over(w))
