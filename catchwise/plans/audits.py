"""Data-quality audits and acquisition analyses over the raw and derived tables.

Every plan here is a handful of aggregations and equi-joins.  Keys that can be
hot (the till's house account, a common store code, a busy month) are only ever
aggregated, with map-side combine, never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchwise.functions.channels import first_location_channel, selling_channel
from catchwise.functions.columns import is_present, month_label, trimmed, ts_literal
from catchwise.functions.markets import Market, nearest_qualifying, point_assignment, stored_distance_assignment
from catchwise.operators.first_purchase import first_purchase

# ---------------------------------------------------------------- receipts


def customer_visits(lines: DataFrame, calendar: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """First visit per customer from distinct (customer_id, closed_at) visits.

    Visits are looked up against the calendar by date and against the address
    bridge and master.  Each lookup side is first reduced to its distinct join
    keys, so missing, repeated or orphaned lookup rows can neither drop nor
    repeat a visit.
    """
    visits = lines.where(F.col("customer_id").isNotNull()).select("customer_id", "closed_at").distinct()
    days = calendar.select(F.col("day").alias("_day")).distinct()
    known = (bridge.select("customer_id", "address_id")
             .join(addresses.select("address_id").distinct(), "address_id", "left")
             .select("customer_id").distinct().withColumn("_has_address", F.lit(True)))
    looked_up = (visits.join(days, F.to_date(visits["closed_at"]) == days["_day"], "left")
                 .join(known, "customer_id", "left"))
    first = looked_up.groupBy("customer_id").agg(
        F.max(F.col("closed_at").isNull().cast("int")).alias("_undated"), F.min("closed_at").alias("_min"))
    closed = F.when(F.col("_undated") == 1, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_min"))
    return first.select("customer_id", closed.alias("closed_at"), month_label(closed).alias("year_month"))


def distinct_purchase_lines(lines: DataFrame) -> DataFrame:
    """Distinct (customer_id, closed_at, store_id as stored, amount) of known customers."""
    return (lines.where(F.col("customer_id").isNotNull())
            .select("customer_id", "closed_at", "store_id", "amount").distinct())


def returning_vs_new(lines: DataFrame, first_month: str = "2018-11", last_month: str = "2021-12") -> DataFrame:
    """Per month: active customers, those new that month, and the returning rest."""
    lo = ts_literal(f"{first_month}-01")
    hi = F.add_months(F.to_date(F.lit(f"{last_month}-01")), 1).cast("timestamp_ntz")
    active = (lines.where(F.col("customer_id").isNotNull() & (F.col("closed_at") >= lo) & (F.col("closed_at") < hi))
              .select("customer_id", month_label("closed_at").alias("year_month")).distinct()
              .groupBy("year_month").agg(F.count(F.lit(1)).alias("active_customers")))
    new = (first_purchase(lines).where(F.col("year_month").between(first_month, last_month))
           .groupBy("year_month").agg(F.count(F.lit(1)).alias("new_customers")))
    return (active.join(new, "year_month", "left")
            .select("year_month", "active_customers",
                    F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
                    (F.col("active_customers") - F.coalesce("new_customers", F.lit(0))).cast("bigint")
                    .alias("returning_customers"))
            .where(F.col("active_customers") > 0))


def late_arrival_report(lines: DataFrame) -> DataFrame:
    """Per close month: lines, lines loaded after the month ended, and the longest delay in whole days."""
    month_end = F.add_months(F.trunc(F.to_date("closed_at"), "month"), 1).cast("timestamp_ntz")
    delay_days = F.floor(F.timestamp_diff("MICROSECOND", F.col("closed_at"), F.col("loaded_at"))
                         / F.lit(86_400_000_000))
    return (lines.where(F.col("closed_at").isNotNull())
            .groupBy(month_label("closed_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("loaded_at") >= month_end).alias("late_lines"),
                 F.max(delay_days).cast("bigint").alias("max_delay_days")))


def first_purchase_restatements(lines: DataFrame) -> DataFrame:
    """Monthly new customers as known at each month's end against the final counts.

    A customer counts for month M at M's end when some line closed in M had
    loaded by then and no undated or earlier line had.  Per customer and close
    month, the earliest load time is aggregated; a running minimum over earlier
    months then answers the question for every month in one pass, without
    recomputing first purchases per month.
    """
    known = lines.where(F.col("customer_id").isNotNull())
    undated = (known.where(F.col("closed_at").isNull()).groupBy("customer_id")
               .agg(F.min("loaded_at").alias("_undated_load")))
    per_month = (known.where(F.col("closed_at").isNotNull())
                 .groupBy("customer_id", F.trunc(F.to_date("closed_at"), "month").alias("_m"))
                 .agg(F.min("loaded_at").alias("_load")))
    w = Window.partitionBy("customer_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (per_month.withColumn("_earlier_load", F.min("_load").over(w))
              .join(undated, "customer_id", "left"))
    end = F.add_months(F.col("_m"), 1).cast("timestamp_ntz")
    blocked = F.least(F.col("_earlier_load"), F.col("_undated_load"))
    first_counts = (ranked.where((F.col("_load") < end) & (blocked.isNull() | (blocked >= end)))
                    .groupBy(F.date_format("_m", "yyyy-MM").alias("year_month"))
                    .agg(F.count(F.lit(1)).alias("first_count")))
    final_counts = (first_purchase(lines).where(F.col("year_month").isNotNull())
                    .groupBy("year_month").agg(F.count(F.lit(1)).alias("final_count")))
    return (first_counts.join(final_counts, "year_month", "full")
            .select("year_month", F.coalesce("first_count", F.lit(0)).cast("bigint").alias("first_count"),
                    F.coalesce("final_count", F.lit(0)).cast("bigint").alias("final_count")))


def anonymous_sales_share(lines: DataFrame) -> DataFrame:
    """Share of dated lines without a customer per trimmed store code and month."""
    return (lines.where(F.col("closed_at").isNotNull())
            .groupBy(trimmed("store_id").alias("store_key"), month_label("closed_at").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("customer_id").isNull()).alias("anonymous_lines"))
            .withColumn("share", F.col("anonymous_lines") / F.col("lines")))


def monthly_channel_lines(lines: DataFrame) -> DataFrame:
    """Lines, distinct receipts and amount per month and selling channel, anonymous sales included."""
    return (lines.where(F.col("closed_at").isNotNull())
            .groupBy(month_label("closed_at").alias("year_month"),
                     selling_channel(trimmed("store_id")).alias("channel"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("receipt_id").alias("receipts"),
                 F.sum("amount").alias("amount")))


def duplicate_load_audit(lines_raw: DataFrame) -> DataFrame:
    """Per load day with copies: all lines loaded that day and how many were extra copies."""
    cols = lines_raw.columns
    copies = (lines_raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
              .groupBy(F.to_date("loaded_at").alias("load_date"))
              .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("copies"),
                   F.sum("_n").cast("bigint").alias("lines")))
    return copies.where(F.col("copies") > 0).select("load_date", "lines", "copies")


def tenure_conflicts(tenure: DataFrame) -> DataFrame:
    """Customers with several tenure rows: row count and the channels those rows imply."""
    ch = first_location_channel("first_location")
    return (tenure.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("tenure_rows"), F.count_distinct(ch).alias("channels"),
                 F.min(ch).alias("first_channel"), F.max(ch).alias("last_channel"))
            .where(F.col("tenure_rows") >= 2))


# ---------------------------------------------------------------- addresses and markets


def address_source_mismatch(locations: DataFrame, bridge: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customer-address pairs missing from the distance table, the bridge or the master."""
    loc = locations.select("customer_id", "address_id").distinct().withColumn("in_locations", F.lit(True))
    br = bridge.select("customer_id", "address_id").distinct().withColumn("in_bridge", F.lit(True))
    master = addresses.select("address_id").distinct().withColumn("in_master", F.lit(True))
    pairs = loc.join(br, ["customer_id", "address_id"], "full").join(master, "address_id", "left")
    out = pairs.select("customer_id", "address_id",
                       F.coalesce("in_locations", F.lit(False)).alias("in_locations"),
                       F.coalesce("in_bridge", F.lit(False)).alias("in_bridge"),
                       F.coalesce("in_master", F.lit(False)).alias("in_master"))
    return out.where(~(F.col("in_locations") & F.col("in_bridge") & F.col("in_master")))


def acquisitions_by_state(acquired: DataFrame) -> DataFrame:
    """Distinct new customers per normalised state and month."""
    return (acquired.groupBy(F.upper(trimmed("state")).alias("state_key"), "year_month")
            .agg(F.count_distinct("customer_id").alias("customers")))


def channel_rule_disagreement(cohort: DataFrame, acquired: DataFrame) -> DataFrame:
    """Cohort customers by (selling-store channel, first-location channel) pair."""
    m = cohort.select("customer_id", F.col("channel").alias("market_channel"))
    t = acquired.select("customer_id", F.col("channel").alias("tenure_channel")).distinct()
    return (m.join(t, "customer_id").groupBy("market_channel", "tenure_channel")
            .agg(F.count_distinct("customer_id").alias("customers")))


def market_assignment_vs_nearest(locations: DataFrame, markets: list[Market]) -> DataFrame:
    """How often the ordered rule's market differs from the nearest market within the cutoff."""
    assigned = stored_distance_assignment(markets)["market_id"]
    nearest = nearest_qualifying(markets)
    return (locations.select(assigned.alias("assigned_market_id"), nearest.alias("nearest_market_id"))
            .where(F.col("assigned_market_id").isNotNull())
            .groupBy("assigned_market_id", "nearest_market_id").agg(F.count(F.lit(1)).alias("rows")))


def store_market_assignment(active: DataFrame, markets: list[Market]) -> DataFrame:
    """Each active store row's market by the ordered rule on its own coordinates."""
    lat = F.nanvl(F.col("latitude"), F.lit(None).cast("double"))
    lon = F.nanvl(F.col("longitude"), F.lit(None).cast("double"))
    a = point_assignment(markets, lat, lon)
    return active.select("store_id", a.alias("_m")).select("store_id", "_m.market_id", "_m.market",
                                                            "_m.distance_miles")


# ---------------------------------------------------------------- input audits


def null_audit(table_name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, rows, nulls, nans) for every column, in one pass over the table."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"_x{i}"))
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 (F.col(f"_x{i}") if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                  else F.lit(0).cast("bigint")).alias("nans"))
        for i, f in enumerate(df.schema.fields)]))
    return (df.agg(*aggs).select(F.col("_rows").alias("rows"), per_col.alias("_c"))
            .select(F.lit(table_name).alias("table_name"), "_c.column_name", "rows", "_c.nulls", "_c.nans"))


def store_master_check(stores_raw: DataFrame, active: DataFrame) -> DataFrame:
    """One verdict per store id: row count, whether any row is active, and the first problem found."""
    act = active.select("store_id").distinct().withColumn("_active", F.lit(True))
    g = (stores_raw.where(F.col("store_id").isNotNull()).groupBy("store_id")
         .agg(F.count(F.lit(1)).alias("rows"),
              F.min(is_present("latitude")).alias("_lat_ok"),
              F.min(is_present("longitude")).alias("_lon_ok")))
    problem = (F.when(F.col("rows") > 1, "duplicate_id").when(~F.col("_lat_ok"), "no_latitude")
               .when(~F.col("_lon_ok"), "no_longitude"))
    return (g.join(act, "store_id", "left")
            .select("store_id", "rows", F.coalesce("_active", F.lit(False)).alias("active"),
                    problem.alias("problem")))
