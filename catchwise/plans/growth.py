"""What winning customers is worth, and what stores have to do with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catchwise.functions.channels import selling_channel
from catchwise.functions.columns import as_date, ts_literal
from catchwise.functions.markets import Market
from catchwise.operators import catchment as C
from catchwise.operators.first_purchase import first_purchase
from catchwise.operators.lookup import lookup

#: Edges of the map cells in degrees, each a multiple of the next.
CELLS = (1.0, 0.25, 0.0625)


def acquisition_heat_map(acquired: DataFrame, cells: tuple[float, ...] = CELLS) -> DataFrame:
    """(cell_degrees, south, west, year_month, customers): distinct new customers of each map cell and month.

    Acquisitions are already dealt by customer, so a customer's repeats within a cell go before anything is
    shuffled, at all levels in the same pass.
    """
    finest = cells[-1]
    cell = lambda c, size: F.floor(F.col(c) / size)
    once = (acquired.where("latitude is not null and longitude is not null")
            .groupBy("customer_id", "year_month", cell("latitude", finest).alias("y"), cell("longitude", finest).alias("x")).agg(F.lit(1).alias("_"))
            .select("customer_id", "year_month", "x", "y", F.explode(F.array(*map(F.lit, cells))).alias("cell_degrees")))
    edge = lambda c: (F.floor(F.col(c) * finest / F.col("cell_degrees")) * F.col("cell_degrees"))
    return (once.groupBy("customer_id", "year_month", "cell_degrees", edge("y").alias("south"), edge("x").alias("west")).agg(F.lit(1).alias("_"))
            .groupBy("cell_degrees", "south", "west", "year_month").agg(F.count("*").alias("customers")))


def store_opening_effect(acquired: DataFrame, active: DataFrame, radius: float, start, end) -> DataFrame:
    """New customers inside and outside each store's box in the year before and the year after it opened.

    Only stores whose two years lie within [start, end) are returned.  The outside is the total of the same
    days less the inside, so it needs no pairing of customers with stores.
    """
    eligible = C.eligible_stores(active).where("opening_date is not null")
    opened = eligible.select("store_id", "opening_date", F.add_months("opening_date", -12).alias("_from"), F.add_months("opening_date", 12).alias("_to"))
    opened = opened.where((F.col("_from") >= F.lit(as_date(start))) & (F.col("_to") <= F.lit(as_date(end))))
    boxes = C.catchment_bounds(eligible, radius).select("store_id", "south", "north", "west", "east").join(opened, "store_id")
    won = (acquired.where((F.col("closed_at") >= ts_literal(start)) & (F.col("closed_at") < ts_literal(end))
                          & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .groupBy("latitude", "longitude", F.to_date("closed_at").alias("day")).agg(F.count("*").alias("_w")))
    days = acquired.sparkSession.range(1).select(F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias("day"))
    total = (days.join(won.groupBy("day").agg(F.sum("_w").alias("_w")), "day", "left")
             .select("day", F.coalesce(F.sum("_w").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n")))
    before = (F.col("day") >= F.col("_from")) & (F.col("day") < F.col("opening_date"))
    after = (F.col("day") >= F.col("opening_date")) & (F.col("day") < F.col("_to"))
    inside = (C.box_join(won, boxes, C.cell_size_for(radius)).groupBy("store_id")
              .agg(F.sum(F.when(before, F.col("_w"))).alias("before"), F.sum(F.when(after, F.col("_w"))).alias("after")))
    found = opened.join(inside, "store_id", "left").na.fill(0, ["before", "after"])
    for column, name in (("_from", "_a"), ("opening_date", "_b"), ("_to", "_c")):
        found = found.join(F.broadcast(total.select(F.col("day").alias(column), F.col("n").alias(name))), column)
    found = (found.withColumn("elsewhere_before", F.col("_b") - F.col("_a") - F.col("before"))
             .withColumn("elsewhere_after", F.col("_c") - F.col("_b") - F.col("after")))
    known = (F.col("before") > 0) & (F.col("elsewhere_before") > 0) & (F.col("elsewhere_after") > 0)
    lift = (F.col("after") / F.col("before")) / (F.col("elsewhere_after") / F.col("elsewhere_before"))
    return found.select("store_id", "opening_date", "before", "after", "elsewhere_before", "elsewhere_after", F.when(known, lift).alias("lift"))


def whole_months(start, end) -> list[str]:
    """The calendar months that lie wholly between two midnights."""
    month, months = as_date(start), []
    if month.day > 1:
        month = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    while (following := (month + dt.timedelta(days=32)).replace(day=1)) <= as_date(end):
        months.append(f"{month:%Y-%m}")
        month = following
    return months


def benchmark_match(acquired: DataFrame, active: DataFrame, cohort: DataFrame, markets: list[Market], radius: float, start, end) -> DataFrame:
    """(store_id, market_id, market, correlation, best): how alike monthly new customers of stores and markets move.

    A month without customers counts as 0 but needs no row: Pearson's correlation follows from the sums of
    counts, squares and products, to which such a month adds nothing, and the number of months.
    """
    months = whole_months(start, end)
    n = len(months)
    of_store = C.store_month_totals(acquired, active, radius, start, end).where(F.col("year_month").isin(months))
    of_market = (cohort.where((F.col("distance_miles") <= F.lit(float(radius))) & F.col("year_month").isin(months))
                 .groupBy("year_month", "market_id").agg(F.count("*").alias("m")))
    by_month = of_market.groupBy("year_month").agg(*[F.coalesce(F.sum(F.when(F.col("market_id") == k.market_id, F.col("m"))), F.lit(0)).alias(f"m{k.market_id}") for k in markets])
    x = F.col("num_customers")
    sums = (of_store.join(F.broadcast(by_month), "year_month", "left").groupBy("store_id")
            .agg(F.sum(x).alias("x"), F.sum(x * x).alias("xx"), *[F.sum(x * F.coalesce(f"m{k.market_id}", F.lit(0))).alias(f"xm{k.market_id}") for k in markets]))
    pairs = F.explode(F.array(*[F.struct(F.lit(k.market_id).cast("bigint").alias("market_id"), F.lit(k.name).alias("market"), F.col(f"xm{k.market_id}").alias("xm")) for k in markets]))
    squares = of_market.groupBy("market_id").agg(F.sum("m").alias("m"), F.sum(F.col("m") * F.col("m")).alias("mm"))
    found = (C.eligible_stores(active).select("store_id").join(sums, "store_id", "left").select("store_id", "x", "xx", pairs.alias("p"))
             .select("store_id", "x", "xx", "p.*").join(F.broadcast(squares), "market_id", "left").na.fill(0, ["x", "xx", "xm", "m", "mm"]))
    spread = (n * F.col("xx") - F.col("x") * F.col("x")).cast("double") * (n * F.col("mm") - F.col("m") * F.col("m")).cast("double")
    correlation = F.when(spread > 0, F.round((n * F.col("xm") - F.col("x") * F.col("m")) / F.sqrt(spread), 6))
    order = Window.partitionBy("store_id").orderBy(F.col("correlation").desc_nulls_last(), "market_id")
    return (found.select("store_id", "market_id", "market", correlation.alias("correlation"))
            .withColumn("best", (F.row_number().over(order) == 1) & F.col("correlation").isNotNull()))


def _new_customers(lines: DataFrame) -> DataFrame:
    return (first_purchase(lines).where("closed_at is not null")
            .select("customer_id", "year_month", selling_channel("store_id").alias("channel"), F.col("closed_at").alias("t")))


def cohort_spend_curve(lines: DataFrame, observed_until, months: int = 12) -> DataFrame:
    """What each month's new customers spend in each of their first months, per channel of their first purchase.

    A customer's months are counted from the moment of the first purchase.  A month of the curve is left out
    while it isn't over for the whole cohort.  Lines that are equal in all columns count once.
    """
    new = _new_customers(lines).checkpoint()
    group = ["year_month", "channel"]
    known = lines.where("customer_id is not null and closed_at is not null")
    bought = lookup(known.distinct(), new, "customer_id", keys_of=known)
    calendar = (F.year("closed_at") - F.year("t")) * 12 + F.month("closed_at") - F.month("t")
    number = calendar - (F.col("t") + F.make_ym_interval(F.lit(0), calendar) > F.col("closed_at")).cast("int")
    spent = (bought.where("closed_at >= t").select(*group, number.alias("month_no"), F.coalesce(F.nanvl("amount", F.lit(0.0)), F.lit(0.0)).alias("amount"))
             .where(F.col("month_no") < months).groupBy(*group, "month_no").agg(F.sum("amount").alias("amount")))
    over = F.add_months(F.to_date(F.concat("year_month", F.lit("-01"))), F.col("month_no") + 2) <= ts_literal(observed_until)
    curve = (new.groupBy(*group).agg(F.count("*").alias("new_customers"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("month_no")).join(spent, [*group, "month_no"], "left"))
    to_date = F.sum(F.coalesce("amount", F.lit(0.0))).over(Window.partitionBy(*group).orderBy("month_no").rowsBetween(Window.unboundedPreceding, 0))
    return (curve.withColumn("spend_to_date", F.round(to_date, 2)).where(over)
            .select(*group, "month_no", "new_customers", F.round(F.coalesce("amount", F.lit(0.0)), 2).alias("spend"), "spend_to_date",
                    (F.col("spend_to_date") / F.col("new_customers")).alias("spend_per_customer")))
