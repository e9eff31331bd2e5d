"""Jobs: each reads the input tables from a folder and returns one result DataFrame.

Every job takes `(spark, base_dir)` plus keyword parameters whose defaults are
the dashboard's standard view (store '4', market 'Cypress Landing', 20 miles,
store dates 2019-01-15 to 2021-06-30).  Jobs that publish a table write it
under `out_root`, by default the shared folder of `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catchwise.functions.columns import as_date
from catchwise.functions.markets import load_markets
from catchwise.operators import catchment as C
from catchwise.operators import cohort as K
from catchwise.operators.first_purchase import first_purchase as _first_purchase
from catchwise.plans import reports as R
from catchwise.sources.first_purchases import add_first_purchases, upsert_first_purchases
from catchwise.sources.session import shared_root, ship_library
from catchwise.sources.snapshots import files_key, publish, read_current
from catchwise.sources.tables import Tables, table_path

logger = logging.getLogger(__name__)

STORE_ID = "4"
MARKET = "Cypress Landing"
RADIUS = 20
START = "2019-01-15"
END = "2021-06-30"
SWEEP_RADII = (5, 10, 20, 50, 100)
GRID_RADII = (10, 20, 50)
TARGET_CUSTOMERS = 50


def _out_root(spark: SparkSession, out_root: str | None) -> str:
    return out_root or f"{shared_root(spark)}/catchwise"


# ---------------------------------------------------------------- shared inputs

def _acquired(t: Tables) -> DataFrame:
    return K.acquisitions(t.receipt_lines, t.customer_locations, t.customer_tenure)


def _active(t: Tables) -> DataFrame:
    return C.active_stores(t.raw("stores"))


def _cohort(t: Tables) -> DataFrame:
    return K.market_cohort(t.receipt_lines, t.customer_locations, load_markets(t.markets))


def _catchment(t: Tables, store_id, radius, start, end) -> DataFrame:
    return C.store_catchment(_acquired(t), _active(t), store_id, radius, start, end)


def _store_series(t: Tables, store_id, radius, start, end) -> DataFrame:
    return R.store_series(_catchment(t, store_id, radius, start, end), store_id)


def _market_series(t: Tables, market, radius) -> DataFrame:
    return R.market_series(_cohort(t), market, radius)


def _acquired_and_cohort(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Both sides of a comparison from one ranking of the receipt lines, which Spark then runs once."""
    first = _first_purchase(t.receipt_lines)
    dated = first.where(F.col("closed_at").isNotNull()).select("customer_id", "closed_at", "year_month")
    return (K.attach_addresses(dated, t.customer_locations, t.customer_tenure),
            K.cohort_of(first, t.customer_locations, load_markets(t.markets)))


def _both_series(t: Tables, store_id, market, radius, start, end) -> tuple[DataFrame, DataFrame]:
    acquired, cohort = _acquired_and_cohort(t)
    return (R.store_series(C.store_catchment(acquired, _active(t), store_id, radius, start, end), store_id),
            R.market_series(cohort, market, radius))


# ---------------------------------------------------------------- first purchases

def first_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each known customer's first purchase ever, with its store and month."""
    return _first_purchase(Tables(spark, base_dir).receipt_lines)


def acquisitions(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Acquisitions table, published partitioned by year_month."""
    t = Tables(spark, base_dir)
    return publish(_acquired(t), _out_root(spark, out_root), "acquisitions", partition_by=("year_month",))


def market_cohort(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Market cohort table, published partitioned by year_month."""
    t = Tables(spark, base_dir)
    return publish(_cohort(t), _out_root(spark, out_root), "market_cohort", partition_by=("year_month",))


# ---------------------------------------------------------------- stores and catchments

def active_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open physical stores with a latitude, all master columns plus coordinates.

    Ids on more than one such row are reported in the log: the catchment jobs leave them out.
    """
    active = _active(Tables(spark, base_dir))
    for row in C.duplicate_active_ids(active).orderBy("store_id").toLocalIterator():
        logger.warning("store %s is on %d active rows", row["store_id"], row["rows"])
    return active


def catchment_bounds(spark: SparkSession, base_dir: str, radius: float = RADIUS) -> DataFrame:
    """Box of every active store with a longitude."""
    return C.catchment_bounds(_active(Tables(spark, base_dir)), radius)


def store_catchment(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, radius: float = RADIUS,
                    start=START, end=END) -> DataFrame:
    """Acquired customers inside one store's box in the date range."""
    return _catchment(Tables(spark, base_dir), store_id, radius, start, end)


def circle_catchment(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, radius: float = RADIUS,
                     start=START, end=END) -> DataFrame:
    """Acquired customers within a true great-circle radius of one store."""
    t = Tables(spark, base_dir)
    return C.circle_catchment(_acquired(t), _active(t), store_id, radius, start, end)


def store_series(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, radius: float = RADIUS,
                 start=START, end=END) -> DataFrame:
    """Monthly new customers by channel in one store's box."""
    return _store_series(Tables(spark, base_dir), store_id, radius, start, end)


def distinct_catchment_customers(spark: SparkSession, base_dir: str, store_id: str = STORE_ID,
                                 radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """Monthly distinct customers by channel in one store's box."""
    return R.distinct_store_series(_catchment(Tables(spark, base_dir), store_id, radius, start, end))


# ---------------------------------------------------------------- markets

def market_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle miles from every location row to every market."""
    from catchwise.functions.geo import haversine_miles
    t = Tables(spark, base_dir)
    markets = load_markets(t.markets)
    per_market = F.explode(F.array(*[
        F.struct(F.lit(m.market_id).cast("bigint").alias("market_id"),
                 haversine_miles("latitude", "longitude", m.latitude, m.longitude).alias("distance_miles"))
        for m in markets]))
    return (t.customer_locations.select("customer_id", "address_id", per_market.alias("_m"))
            .select("customer_id", "address_id", "_m.market_id", "_m.distance_miles"))


def market_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every location row's market by the ordered first-match rule."""
    t = Tables(spark, base_dir)
    return K.market_assignment(t.customer_locations, load_markets(t.markets))


def market_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort customers per market."""
    return R.market_sizes(_cohort(Tables(spark, base_dir)))


def market_series(spark: SparkSession, base_dir: str, market: str = MARKET, radius: float = RADIUS) -> DataFrame:
    """Monthly new customers by channel for one market within the radius."""
    return _market_series(Tables(spark, base_dir), market, radius)


def all_market_series(spark: SparkSession, base_dir: str, radius: float = RADIUS) -> DataFrame:
    """Monthly new customers by channel for every market at once."""
    return R.all_market_series(_cohort(Tables(spark, base_dir)), radius)


# ---------------------------------------------------------------- comparison and dashboard tables

def store_vs_market(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, market: str = MARKET,
                    radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """Store and market monthly counts stacked in one table."""
    return R.compare(*_both_series(Tables(spark, base_dir), store_id, market, radius, start, end))


def comparison_null_audit(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, market: str = MARKET,
                          radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """Missing store counts around the store/market merge."""
    return R.comparison_null_audit(*_both_series(Tables(spark, base_dir), store_id, market, radius, start, end))


def store_summary(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, radius: float = RADIUS,
                  start=START, end=END) -> DataFrame:
    """One-line summary and caption of a store's series."""
    t = Tables(spark, base_dir)
    row = C.eligible_stores(_active(t)).where(F.col("store_id") == F.lit(str(store_id)))
    return R.store_summary(_store_series(t, store_id, radius, start, end), row, store_id, radius)


def market_summary(spark: SparkSession, base_dir: str, market: str = MARKET, radius: float = RADIUS) -> DataFrame:
    """One-line summary and caption of a market's series."""
    return R.market_summary(_market_series(Tables(spark, base_dir), market, radius), radius)


def store_monthly(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, radius: float = RADIUS,
                  start=START, end=END) -> DataFrame:
    """A store's monthly totals, trimmed by month start dates."""
    return R.store_monthly(_catchment(Tables(spark, base_dir), store_id, radius, start, end), start, end)


def market_monthly(spark: SparkSession, base_dir: str, market: str = MARKET, radius: float = RADIUS) -> DataFrame:
    """A market's monthly totals."""
    return R.market_monthly(_market_series(Tables(spark, base_dir), market, radius))


def parameter_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid store ids, markets and the acquisition date extent."""
    t = Tables(spark, base_dir)
    return R.parameter_domains(_active(t), _cohort(t), _acquired(t))


def series_totals(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Monthly totals per series of the comparison."""
    return R.series_totals(store_vs_market(spark, base_dir, **params))


def channel_pivot(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, market: str = MARKET,
                  radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """Store and market monthly counts with one column per channel."""
    return R.channel_pivot(*_both_series(Tables(spark, base_dir), store_id, market, radius, start, end))


# ---------------------------------------------------------------- all stores at once

def all_store_series(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START, end=END,
                     out_root: str | None = None) -> DataFrame:
    """Monthly new customers by channel for every eligible store, published by year_month."""
    t = Tables(spark, base_dir)
    df = C.all_store_series(_acquired(t), _active(t), radius, start, end)
    return publish(df, _out_root(spark, out_root), "all_store_series", partition_by=("year_month",))


def radius_sweep(spark: SparkSession, base_dir: str, radii=SWEEP_RADII, start=START, end=END) -> DataFrame:
    """Catchment rows per eligible store at each radius."""
    t = Tables(spark, base_dir)
    return C.radius_counts(_acquired(t), _active(t), radii, start, end)


def radius_for_target(spark: SparkSession, base_dir: str, target: int = TARGET_CUSTOMERS,
                      start=START, end=END) -> DataFrame:
    """Smallest whole-mile radius reaching the target per eligible store."""
    t = Tables(spark, base_dir)
    return C.smallest_radius(_acquired(t), _active(t), target, start, end)


# ---------------------------------------------------------------- audits and analyses

from catchwise.plans import audits as A
from catchwise.plans import network as N
from catchwise.sources.schemas import INPUT_TABLES


def customer_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """First visit per customer through the calendar and address lookups."""
    t = Tables(spark, base_dir)
    return A.customer_visits(t.receipt_lines, t.calendar_days, t.customer_addresses, t.addresses)


def distinct_purchase_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct purchases of known customers by time, store and amount."""
    return A.distinct_purchase_lines(Tables(spark, base_dir).receipt_lines)


def first_purchase_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose first instant spans several stores."""
    from catchwise.operators.first_purchase import first_purchase_ties as ties
    return ties(Tables(spark, base_dir).receipt_lines)


def returning_vs_new_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active, new and returning customers per month of the cohort window."""
    return A.returning_vs_new(Tables(spark, base_dir).receipt_lines)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines per close month that loaded after the month ended."""
    return A.late_arrival_report(Tables(spark, base_dir).receipt_lines)


def first_purchase_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly new customers at month end against final counts."""
    return A.first_purchase_restatements(Tables(spark, base_dir).receipt_lines)


def anonymous_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of lines without a customer per store and month."""
    return A.anonymous_sales_share(Tables(spark, base_dir).receipt_lines)


def monthly_channel_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, receipts and amount per month and selling channel."""
    return A.monthly_channel_lines(Tables(spark, base_dir).receipt_lines)


def duplicate_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copied receipt lines per load day."""
    return A.duplicate_load_audit(Tables(spark, base_dir).raw("receipt_lines"))


def tenure_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose tenure rows disagree on the channel."""
    return A.tenure_conflicts(Tables(spark, base_dir).customer_tenure)


def address_source_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer-address pairs missing from one of the three address sources."""
    t = Tables(spark, base_dir)
    return A.address_source_mismatch(t.customer_locations, t.customer_addresses, t.addresses)


def acquisitions_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct new customers per state and month."""
    return A.acquisitions_by_state(_acquired(Tables(spark, base_dir)))


def channel_rule_disagreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort customers by selling-store channel against first-location channel."""
    t = Tables(spark, base_dir)
    return A.channel_rule_disagreement(_cohort(t), _acquired(t))


def market_assignment_vs_nearest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assigned market against the nearest qualifying market."""
    t = Tables(spark, base_dir)
    return A.market_assignment_vs_nearest(t.customer_locations, load_markets(t.markets))


def store_market_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active store's market from its own location."""
    t = Tables(spark, base_dir)
    return A.store_market_assignment(_active(t), load_markets(t.markets))


def unassigned_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why customers first seen in the cohort window do or do not enter the cohort."""
    t = Tables(spark, base_dir)
    return K.unassigned_reasons(t.receipt_lines, t.customer_locations, load_markets(t.markets))


def market_cohort_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort customers per market, selling store and channel."""
    return R.market_cohort_by_store(_cohort(Tables(spark, base_dir)))


def channel_mix_by_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channel split of each market's monthly cohort."""
    return R.channel_mix_by_market(_cohort(Tables(spark, base_dir)))


def input_null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and NaNs of every column of the eight input tables."""
    t = Tables(spark, base_dir)
    out = None
    for name in INPUT_TABLES:
        part = A.null_audit(name, t.raw(name))
        out = part if out is None else out.unionByName(part)
    return out


def store_master_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict per store id of the store master."""
    t = Tables(spark, base_dir)
    raw = t.raw("stores")
    return A.store_master_check(raw, C.active_stores(raw))


# ---------------------------------------------------------------- store network

def store_rank_in_market(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                         end=END) -> DataFrame:
    """Stores ranked within their market by catchment rows."""
    t = Tables(spark, base_dir)
    return N.store_rank_in_market(_acquired(t), _active(t), load_markets(t.markets), radius, start, end)


def top_stores_per_month(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                         end=END) -> DataFrame:
    """Ten stores with the most catchment rows per month."""
    t = Tables(spark, base_dir)
    return N.top_stores_per_month(_acquired(t), _active(t), radius, start, end)


def monthly_growth(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """Store-months against the previous month and year."""
    t = Tables(spark, base_dir)
    return N.monthly_growth(_acquired(t), _active(t), radius, start, end)


def cumulative_acquisitions(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                            end=END) -> DataFrame:
    """Running total of each store's catchment rows."""
    t = Tables(spark, base_dir)
    return N.cumulative_acquisitions(_acquired(t), _active(t), radius, start, end)


def all_store_vs_market(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                        end=END) -> DataFrame:
    """Every store's monthly rows next to its own market's."""
    t = Tables(spark, base_dir)
    return N.all_store_vs_market(_acquired(t), _active(t), _cohort(t), load_markets(t.markets), radius, start, end)


def parameter_grid_run(spark: SparkSession, base_dir: str, radii=GRID_RADII, start=START, end=END) -> DataFrame:
    """Store and market totals for every store, market and radius."""
    t = Tables(spark, base_dir)
    return N.parameter_grid(_acquired(t), _active(t), _cohort(t), radii, start, end)


def catchment_overlap_pairs(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                            end=END) -> DataFrame:
    """Store pairs sharing catchment rows."""
    t = Tables(spark, base_dir)
    return N.catchment_overlap_pairs(_acquired(t), _active(t), radius, start, end)


def exclusive_catchment_customers(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                                  end=END) -> DataFrame:
    """Catchment rows in no other store's box."""
    t = Tables(spark, base_dir)
    return N.exclusive_catchment_customers(_acquired(t), _active(t), radius, start, end)


def store_coverage_gaps(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                        end=END) -> DataFrame:
    """Acquisitions outside every store box, per state."""
    t = Tables(spark, base_dir)
    return N.store_coverage_gaps(_acquired(t), _active(t), radius, start, end)


def first_purchase_travel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance from cohort addresses to their first store."""
    t = Tables(spark, base_dir)
    return N.first_purchase_travel(_cohort(t), _active(t))


def approx_travel_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile travel per store."""
    t = Tables(spark, base_dir)
    return N.approx_travel_quantiles(_cohort(t), _active(t))


def approx_catchment_distinct_customers(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                                        end=END) -> DataFrame:
    """Approximate distinct customers per store box and month."""
    t = Tables(spark, base_dir)
    return N.approx_catchment_distinct_customers(_acquired(t), _active(t), radius, start, end)


def approx_store_shoppers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct shoppers per store code and month."""
    return N.approx_store_shoppers(Tables(spark, base_dir).receipt_lines)


def store_penetration(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """New customers won in each store's catchment per month, against the store's distinct shoppers."""
    t = Tables(spark, base_dir)
    return N.store_penetration(_acquired(t), _active(t), t.receipt_lines, radius, start, end)


def cohort_retention(spark: SparkSession, base_dir: str, observed_until="2023-01-01 00:00:00") -> DataFrame:
    """Share of each month's new customers who buy again within 3, 6 and 12 months, per channel."""
    return N.cohort_retention(Tables(spark, base_dir).receipt_lines, observed_until)


def nearest_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest eligible store of every located acquired address."""
    t = Tables(spark, base_dir)
    shared_root(spark)
    return N.nearest_store(_acquired(t), _active(t))


def new_customer_anomalies(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                           end=END) -> DataFrame:
    """Store-months far from the store's recent baseline."""
    t = Tables(spark, base_dir)
    return N.new_customer_anomalies(_acquired(t), _active(t), radius, start, end)


def acquisition_forecast(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START,
                         end=END) -> DataFrame:
    """Six-month linear-trend forecast of each store's catchment rows."""
    t = Tables(spark, base_dir)
    return N.acquisition_forecast(_acquired(t), _active(t), radius, start, end)


# ---------------------------------------------------------------- growth

from catchwise.operators.repeat_model import repeat_purchase_scores as _repeat_scores
from catchwise.operators.sites import new_store_sites as _new_sites
from catchwise.plans import growth as G
from catchwise.plans import shoppers as P

OBSERVED_FROM = "2016-01-01"
OBSERVED_UNTIL = "2023-01-01"


def new_store_sites(spark: SparkSession, base_dir: str, radius: float = RADIUS, sites: int = 10) -> DataFrame:
    """Sites for new stores, each reaching the most acquired customers that nothing reaches yet."""
    t = Tables(spark, base_dir)
    shared_root(spark)
    return _new_sites(_acquired(t), _active(t), radius, sites)


def repeat_purchase_scores(spark: SparkSession, base_dir: str, learn_before="2021-07-01", score_from="2022-01-01",
                           score_before="2022-07-01") -> DataFrame:
    """Chance that recently won customers buy again within six months, learned from those won earlier."""
    shared_root(spark)
    return _repeat_scores(Tables(spark, base_dir).receipt_lines, learn_before, score_from, score_before)


def benchmark_match(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=START, end=END) -> DataFrame:
    """How alike each store and each benchmark market move, month by month, and each store's best match."""
    t = Tables(spark, base_dir)
    acquired, cohort = _acquired_and_cohort(t)
    return G.benchmark_match(acquired, _active(t), cohort, load_markets(t.markets), radius, start, end)


def store_opening_effect(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=OBSERVED_FROM,
                         end=OBSERVED_UNTIL) -> DataFrame:
    """New customers around each store in the year before and after it opened, against everywhere else."""
    t = Tables(spark, base_dir)
    return G.store_opening_effect(_acquired(t), _active(t), radius, start, end)


def acquisition_heat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """New customers per map cell and month at three zoom levels."""
    return G.acquisition_heat_map(_acquired(Tables(spark, base_dir)))


def cohort_spend_curve(spark: SparkSession, base_dir: str, observed_until=OBSERVED_UNTIL) -> DataFrame:
    """What each month's new customers spend over their first twelve months, per channel."""
    shared_root(spark)
    return G.cohort_spend_curve(Tables(spark, base_dir).receipt_lines, observed_until)


def closed_store_shoppers(spark: SparkSession, base_dir: str, start=OBSERVED_FROM, end=OBSERVED_UNTIL) -> DataFrame:
    """Where the shoppers of each closed store bought next within a year."""
    t = Tables(spark, base_dir)
    shared_root(spark)
    return P.closed_store_shoppers(t.receipt_lines, t.raw("stores"), start, end)


def entry_products(spark: SparkSession, base_dir: str, observed_until=OBSERVED_UNTIL) -> DataFrame:
    """How many customers each product won, and what they did in the next twelve months."""
    shared_root(spark)
    return P.entry_products(Tables(spark, base_dir).receipt_lines, observed_until)


def shared_accounts(spark: SparkSession, base_dir: str, top_speed: float = 600.0) -> DataFrame:
    """Customer ids seen at stores too far apart for the time between."""
    t = Tables(spark, base_dir)
    shared_root(spark)
    return P.shared_accounts(t.receipt_lines, t.raw("stores"), top_speed)


def store_pull(spark: SparkSession, base_dir: str) -> DataFrame:
    """New customers each store won against what its size and place explain."""
    t = Tables(spark, base_dir)
    shared_root(spark)
    ship_library(spark)
    return P.store_pull(t.receipt_lines, t.customer_locations, _active(t))



# ---------------------------------------------------------------- ingest, snapshots, dashboard

from catchwise.operators import households as H
from catchwise.plans import ingest as I

UPSERT_CUTOFF = "2022-07-01 00:00:00"


def receipt_ingest(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed, de-duplicated receipt lines with issue flags, published by close month."""
    return I.receipt_ingest(Tables(spark, base_dir).raw("receipt_lines"), _out_root(spark, out_root))


def customer_location_ingest(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed, de-duplicated customer locations with NaN as null and a coordinate flag."""
    return I.customer_location_ingest(Tables(spark, base_dir).raw("customer_locations"),
                                      _out_root(spark, out_root))


def first_purchase_upsert(spark: SparkSession, base_dir: str, cutoff: str = UPSERT_CUTOFF,
                          out_root: str | None = None) -> DataFrame:
    """Build first purchases from lines loaded before `cutoff`, then merge the later lines in."""
    folder = f"{_out_root(spark, out_root)}/upsert-{uuid.uuid4().hex[:8]}"
    earlier, later = I.split_by_load_time(Tables(spark, base_dir).receipt_lines, cutoff)
    add_first_purchases(_first_purchase(earlier), folder)
    return upsert_first_purchases(_first_purchase(later), folder)


def _dataset_builders(t: Tables) -> dict:
    return {"active_stores": (lambda: _active(t), ()), "acquisitions": (lambda: _acquired(t), ("year_month",)),
            "market_cohort": (lambda: _cohort(t), ("year_month",))}


def _datasets_root(t: Tables, out_root: str | None) -> str:
    """Where the datasets of exactly these input files are stored."""
    inputs = ("receipt_lines", "customer_locations", "customer_tenure", "stores", "markets")
    return f"{_out_root(t.spark, out_root)}/datasets/{files_key(t.spark, [table_path(t.base_dir, n) for n in inputs])}"


def _stored_datasets(t: Tables, out_root: str | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Active stores, acquisitions and market cohort as stored, after storing those that are missing.

    Other input files have a key of their own, so datasets of earlier input are never used.
    """
    root = _datasets_root(t, out_root)
    found = []
    for name, (build, partition_by) in _dataset_builders(t).items():
        stored = read_current(t.spark, root, name)
        found.append(publish(build(), root, name, partition_by=partition_by) if stored is None else stored)
    return tuple(found)


def acquisition_snapshot_refresh(spark: SparkSession, base_dir: str, out_root: str | None = None) -> DataFrame:
    """Store active stores, acquisitions and the market cohort anew; one (snapshot, rows) row each."""
    t = Tables(spark, base_dir)
    root = _datasets_root(t, out_root)
    rows = [(name, publish(build(), root, name, partition_by=by).count()) for name, (build, by) in _dataset_builders(t).items()]
    return spark.createDataFrame(rows, "snapshot string, rows bigint")


def dashboard_mart(spark: SparkSession, base_dir: str, radius: float = RADIUS, start=None, end=None, out_root: str | None = None) -> DataFrame:
    """The series behind every dashboard view, stored as one table: (series, year_month, channel, num_customers).

    It is made from the stored datasets, so further runs with another radius or other dates read no raw table.
    Dates default to those of the first and the last acquisition; the end date means its midnight.
    """
    active, acquired, cohort = _stored_datasets(Tables(spark, base_dir), out_root)
    if start is None or end is None:
        extent = acquired.agg(F.to_date(F.min("closed_at")).alias("start"), F.to_date(F.max("closed_at")).alias("end")).first()
        start, end = start or extent["start"] or OBSERVED_FROM, end or extent["end"] or OBSERVED_UNTIL
    columns = ("series", "year_month", "channel", "num_customers")
    stores = C.all_store_series(acquired, active, radius, start, end).withColumn("series", F.concat(F.lit("Store "), "store_id"))
    markets = R.all_market_series(cohort, radius).withColumnRenamed("market", "series")
    return publish(stores.select(*columns).unionByName(markets.select(*columns)), _out_root(spark, out_root), "dashboard_mart")


def household_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers grouped into households by shared addresses."""
    return H.household_components(Tables(spark, base_dir).customer_locations)


def household_acquisitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """New households per month."""
    t = Tables(spark, base_dir)
    return H.household_acquisitions(H.household_components(t.customer_locations),
                                    _first_purchase(t.receipt_lines))


def store_vs_market_dashboard(spark: SparkSession, base_dir: str, store_id: str = STORE_ID, market: str = MARKET,
                              radius: int = RADIUS, start=START, end=END,
                              out_root: str | None = None) -> DataFrame:
    """The comparison rows for one dashboard view; the six side tables are published beside them.

    Views share the stored datasets, so only the first one over some input reads the raw tables.
    `start` or `end` given as None default to the first or last acquisition date.
    Invalid parameters raise ValueError naming the parameter.
    """
    t = Tables(spark, base_dir)
    shared_root(spark)
    if not isinstance(radius, int) or isinstance(radius, bool) or not 1 <= radius <= 100:
        raise ValueError(f"radius must be a whole number of miles from 1 to 100, got {radius!r}")
    if market not in {m.name for m in load_markets(t.markets)}:
        raise ValueError(f"market {market!r} is not a benchmark market")
    active, acquired, cohort = _stored_datasets(t, out_root)
    n = active.where(F.col("store_id") == F.lit(str(store_id))).count()
    if n != 1:
        raise ValueError(f"store_id {store_id!r} is on {n} active store rows; exactly one is required")
    if start is None or end is None:
        ext = acquired.agg(F.min(F.to_date("closed_at")).alias("lo"), F.max(F.to_date("closed_at")).alias("hi")).first()
        start = ext["lo"] if start is None else start
        end = ext["hi"] if end is None else end
    if start is not None and end is not None and as_date(start) > as_date(end):
        raise ValueError(f"start {start} is after end {end}")
    catchment = C.store_catchment(acquired, active, store_id, radius, start, end).checkpoint()
    s_series = R.store_series(catchment, store_id)
    m_series = R.market_series(cohort, market, radius)
    row = C.eligible_stores(active).where(F.col("store_id") == F.lit(str(store_id)))
    view = f"dashboard/store={store_id}/market={market}/radius={radius}/start={start}/end={end}"
    root = f"{_out_root(spark, out_root)}/{view}"
    s_series = publish(s_series, root, "store_series")
    m_series = publish(m_series, root, "market_series")
    publish(R.store_summary(s_series, row, store_id, radius), root, "store_summary")
    publish(R.market_summary(m_series, radius), root, "market_summary")
    publish(R.store_monthly(catchment, start, end), root, "store_monthly")
    publish(R.market_monthly(m_series), root, "market_monthly")
    return publish(R.compare(s_series, m_series), root, "comparison")


def market_center_search(spark: SparkSession, base_dir: str, k: int = 6) -> DataFrame:
    """k-means centres of acquired addresses outside every market's cutoff."""
    from catchwise.operators.clustering import market_centres, uncovered_points
    t = Tables(spark, base_dir)
    return market_centres(uncovered_points(_acquired(t), load_markets(t.markets)), k=k)
