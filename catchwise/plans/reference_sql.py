"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the tests.

Each constant is a complete query over the input tables registered as views
under their own names, with the standard dashboard parameters.  The SQL is
written in the long, obvious form (pair every line with every address, rank,
filter) so that it checks the shortcuts the Spark jobs take.
"""

# Shared building blocks ------------------------------------------------------

_NN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

_LOC = ("SELECT customer_id, address_id, address1, address2, city, state, zip, "
        + ", ".join(f"{_NN.format(c=c)} AS {c}" for c in ("latitude", "longitude")) + ", placekey_dlu, "
        + ", ".join(f"{_NN.format(c=f'd{k}')} AS d{k}" for k in range(6)) + " FROM customer_locations")

_FIRST = """
SELECT customer_id, closed_at, store_id, strftime(closed_at, '%Y-%m') AS year_month FROM (
  SELECT customer_id, closed_at, trim(store_id) AS store_id,
         row_number() OVER (PARTITION BY customer_id
                            ORDER BY closed_at ASC NULLS FIRST, trim(store_id) ASC NULLS FIRST) AS rn
  FROM receipt_lines WHERE customer_id IS NOT NULL) WHERE rn = 1"""

_ACQ = f"""
WITH f AS (SELECT customer_id, min(closed_at) AS closed_at FROM receipt_lines
           WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) = count(closed_at)),
     loc AS ({_LOC})
SELECT f.customer_id, f.closed_at, l.address_id, l.address1, l.address2, l.city, coalesce(l.state, '') AS state,
       l.zip, l.latitude, l.longitude, l.placekey_dlu,
       CASE WHEN t.first_location = 100 THEN 'TRENDSEND' WHEN t.first_location = 99 THEN 'ECOMM'
            ELSE 'STORES' END AS channel,
       strftime(f.closed_at, '%Y-%m') AS year_month
FROM f JOIN loc l ON l.customer_id = f.customer_id
LEFT JOIN customer_tenure t ON t.customer_id = f.customer_id"""

_MARKET_ID = """CASE WHEN d3 <= 100 AND d4 <= 100 AND d3 < d4 THEN 3
     WHEN d3 <= 100 AND d4 <= 100 AND d4 < d3 THEN 4
     WHEN d0 <= 100 THEN 0 WHEN d1 <= 100 THEN 1 WHEN d2 <= 100 THEN 2
     WHEN d3 <= 100 THEN 3 WHEN d4 <= 100 THEN 4 WHEN d5 <= 100 THEN 5 END"""

_MARKET_DIST = ("CASE market_id WHEN 0 THEN d0 WHEN 1 THEN d1 WHEN 2 THEN d2 WHEN 3 THEN d3 "
                "WHEN 4 THEN d4 WHEN 5 THEN d5 END")

_COHORT = f"""
WITH loc AS ({_LOC}),
lines AS (SELECT customer_id, closed_at, trim(store_id) AS store_id FROM receipt_lines
          WHERE customer_id IS NOT NULL),
p AS (SELECT l.customer_id, l.closed_at, l.store_id, c.address_id, c.latitude, c.longitude,
             c.d0, c.d1, c.d2, c.d3, c.d4, c.d5
      FROM lines l LEFT JOIN loc c ON c.customer_id = l.customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY closed_at NULLS FIRST,
        store_id NULLS FIRST, address_id NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
        d0 NULLS FIRST, d1 NULLS FIRST, d2 NULLS FIRST, d3 NULLS FIRST, d4 NULLS FIRST, d5 NULLS FIRST) AS rn
      FROM p),
a AS (SELECT *, {_MARKET_ID} AS market_id FROM r WHERE rn = 1),
b AS (SELECT *, {_MARKET_DIST} AS distance_miles FROM a)
SELECT b.customer_id, b.closed_at, b.store_id,
       CASE WHEN b.store_id = '99' THEN 'ECOMM' WHEN b.store_id IN ('50', '200') THEN 'TRENDSEND'
            ELSE 'STORES' END AS channel,
       b.address_id, b.latitude, b.longitude, CAST(b.market_id AS BIGINT) AS market_id,
       m.market_name AS market, b.distance_miles, strftime(b.closed_at, '%Y-%m') AS year_month
FROM b JOIN markets m ON m.market_id = b.market_id
WHERE b.closed_at BETWEEN TIMESTAMP '2018-11-01 00:00:00' AND TIMESTAMP '2021-12-31 00:00:00'"""

_ACTIVE = """SELECT * FROM stores WHERE upper(trim(open_status)) = 'TRUE' AND store_id IS NOT NULL
  AND store_id NOT IN ('99', '100', '2000') AND latitude IS NOT NULL AND NOT isnan(latitude)"""

_ELIGIBLE = f"""SELECT * FROM ({_ACTIVE}) a WHERE store_id IN
  (SELECT store_id FROM ({_ACTIVE}) x GROUP BY store_id HAVING count(*) = 1)
  AND longitude IS NOT NULL AND NOT isnan(longitude)"""


def _bounds(radius: float, source: str) -> str:
    d = f"({float(radius)} / 3958.7613)"
    w = f"degrees(atan2(sin({d}), cos({d}) * cos(radians(latitude))))"
    return (f"SELECT store_id, CAST({float(radius)} AS DOUBLE) AS radius_miles, latitude AS store_latitude, "
            f"longitude AS store_longitude, latitude - degrees({d}) AS south, latitude + degrees({d}) AS north, "
            f"longitude - {w} AS west, longitude + {w} AS east FROM ({source}) s "
            f"WHERE longitude IS NOT NULL AND NOT isnan(longitude)")


_RANGE = "closed_at BETWEEN TIMESTAMP '2019-01-15 00:00:00' AND TIMESTAMP '2021-06-30 00:00:00'"


def _catchment(store_id: str = "4", radius: float = 20) -> str:
    return f"""
WITH acq AS ({_ACQ}),
b AS ({_bounds(radius, _ELIGIBLE)} AND store_id = '{store_id}')
SELECT acq.customer_id, acq.latitude, acq.longitude, acq.channel, acq.closed_at, acq.year_month,
       b.store_latitude, b.store_longitude
FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north AND acq.longitude BETWEEN b.west AND b.east
WHERE acq.{_RANGE}"""


def _store_series(store_id: str = "4", radius: float = 20) -> str:
    return (f"SELECT year_month, channel, count(*) AS num_customers, 'Store {store_id}' AS series "
            f"FROM ({_catchment(store_id, radius)}) GROUP BY year_month, channel")


def _market_series(market: str = "Cypress Landing", radius: float = 20) -> str:
    return (f"SELECT year_month, channel, count(*) AS num_customers, '{market}' AS series "
            f"FROM ({_COHORT}) WHERE market = '{market}' AND distance_miles <= {float(radius)} "
            f"GROUP BY year_month, channel")


# Queries ---------------------------------------------------------------------

FIRST_PURCHASE_SQL = _FIRST
ACQUISITIONS_SQL = _ACQ
MARKET_COHORT_SQL = _COHORT
ACTIVE_STORES_SQL = f"SELECT *, [latitude, longitude] AS coordinates FROM ({_ACTIVE})"
CATCHMENT_BOUNDS_SQL = _bounds(20, _ACTIVE)
STORE_CATCHMENT_SQL = _catchment()
STORE_SERIES_SQL = _store_series()
MARKET_SERIES_SQL = _market_series()

MARKET_DISTANCES_SQL = f"""
WITH loc AS ({_LOC})
SELECT l.customer_id, l.address_id, m.market_id,
       2 * 3958.7613 * asin(sqrt(pow(sin((radians(m.latitude) - radians(l.latitude)) / 2), 2)
         + cos(radians(l.latitude)) * cos(radians(m.latitude))
         * pow(sin((radians(m.longitude) - radians(l.longitude)) / 2), 2))) AS distance_miles
FROM loc l CROSS JOIN markets m"""

MARKET_ASSIGNMENT_SQL = f"""
WITH loc AS ({_LOC}), a AS (SELECT customer_id, address_id, d0, d1, d2, d3, d4, d5,
                                    {_MARKET_ID} AS market_id FROM loc)
SELECT a.customer_id, a.address_id, CAST(a.market_id AS BIGINT) AS market_id, m.market_name AS market,
       {_MARKET_DIST.replace('market_id', 'a.market_id')} AS distance_miles
FROM a LEFT JOIN markets m ON m.market_id = a.market_id"""

MARKET_SIZES_SQL = f"SELECT market, count(*) AS customers FROM ({_COHORT}) GROUP BY market"

ALL_MARKET_SERIES_SQL = (f"SELECT market, year_month, channel, count(*) AS num_customers FROM ({_COHORT}) "
                         f"WHERE distance_miles <= 20 GROUP BY market, year_month, channel")

STORE_VS_MARKET_SQL = (f"SELECT year_month, num_customers, series FROM ({STORE_SERIES_SQL}) "
                       f"UNION ALL SELECT year_month, num_customers, series FROM ({MARKET_SERIES_SQL})")

COMPARISON_NULL_AUDIT_SQL = f"""
WITH s AS ({STORE_SERIES_SQL}), m AS ({MARKET_SERIES_SQL}),
j AS (SELECT s.num_customers AS sn, m.num_customers AS mn FROM s FULL OUTER JOIN m
      ON s.year_month = m.year_month AND s.series = m.series)
SELECT count(*) AS merged_rows, count(*) - count(sn) AS missing_before,
       count(*) - count(coalesce(sn, mn)) AS missing_after FROM j"""

STORE_SUMMARY_SQL = f"""
WITH s AS ({STORE_SERIES_SQL}),
g AS (SELECT series, min(year_month) AS first_month, max(year_month) AS last_month,
             CAST(sum(num_customers) AS BIGINT) AS total_customers FROM s GROUP BY series),
loc AS (SELECT concat_ws(',', city, state) AS location FROM ({_ELIGIBLE}) e WHERE store_id = '4')
SELECT g.series, CAST(20 AS BIGINT) AS radius_miles, g.first_month, g.last_month,
       coalesce(loc.location, '') AS location, g.total_customers,
       g.series || ' | 20 mi | ' || g.first_month || '-' || g.last_month || ' | ' || coalesce(loc.location, '')
         || ' | Customers: ' || CAST(g.total_customers AS VARCHAR) AS caption
FROM g LEFT JOIN loc ON TRUE"""

MARKET_SUMMARY_SQL = f"""
WITH s AS ({MARKET_SERIES_SQL}),
g AS (SELECT series, min(year_month) AS first_month, max(year_month) AS last_month,
             CAST(sum(num_customers) AS BIGINT) AS total_customers FROM s GROUP BY series)
SELECT series, CAST(20 AS BIGINT) AS radius_miles, first_month, last_month, total_customers,
       series || ' | 20 mi | ' || first_month || '-' || last_month || ' | Customers: '
         || CAST(total_customers AS VARCHAR) AS caption FROM g"""

STORE_MONTHLY_SQL = f"""
SELECT year_month, count(*) AS num_customers FROM ({STORE_CATCHMENT_SQL}) GROUP BY year_month
HAVING CAST(year_month || '-01' AS DATE) BETWEEN DATE '2019-01-15' AND DATE '2021-06-30'"""

MARKET_MONTHLY_SQL = (f"SELECT year_month, CAST(sum(num_customers) AS BIGINT) AS num_customers "
                      f"FROM ({MARKET_SERIES_SQL}) GROUP BY year_month")

PARAMETER_DOMAINS_SQL = f"""
SELECT DISTINCT 'store_id' AS parameter, store_id AS value FROM ({_ACTIVE})
UNION ALL SELECT DISTINCT 'market', market FROM ({_COHORT})
UNION ALL SELECT 'min_date', strftime(min(CAST(closed_at AS DATE)), '%Y-%m-%d') FROM ({_ACQ})
UNION ALL SELECT 'max_date', strftime(max(CAST(closed_at AS DATE)), '%Y-%m-%d') FROM ({_ACQ})"""

SERIES_TOTALS_SQL = (f"SELECT year_month, series, CAST(sum(num_customers) AS BIGINT) AS total "
                     f"FROM ({STORE_VS_MARKET_SQL}) GROUP BY year_month, series")

CHANNEL_PIVOT_SQL = f"""
WITH u AS (SELECT series, year_month, channel, num_customers FROM ({STORE_SERIES_SQL})
           UNION ALL SELECT series, year_month, channel, num_customers FROM ({MARKET_SERIES_SQL}))
SELECT series, year_month,
       CAST(coalesce(sum(CASE WHEN channel = 'ECOMM' THEN num_customers END), 0) AS BIGINT) AS ecomm,
       CAST(coalesce(sum(CASE WHEN channel = 'STORES' THEN num_customers END), 0) AS BIGINT) AS stores,
       CAST(coalesce(sum(CASE WHEN channel = 'TRENDSEND' THEN num_customers END), 0) AS BIGINT) AS trendsend
FROM u GROUP BY series, year_month"""

DISTINCT_CATCHMENT_CUSTOMERS_SQL = (f"SELECT year_month, channel, count(DISTINCT customer_id) AS num_customers "
                                    f"FROM ({STORE_CATCHMENT_SQL}) GROUP BY year_month, channel")

CIRCLE_CATCHMENT_SQL = f"""
WITH acq AS ({_ACQ}), s AS ({_ELIGIBLE} AND store_id = '4'),
p AS (SELECT acq.customer_id, acq.latitude, acq.longitude, acq.channel, acq.closed_at, acq.year_month,
             s.latitude AS store_latitude, s.longitude AS store_longitude,
             2 * 3958.7613 * asin(sqrt(pow(sin((radians(s.latitude) - radians(acq.latitude)) / 2), 2)
               + cos(radians(acq.latitude)) * cos(radians(s.latitude))
               * pow(sin((radians(s.longitude) - radians(acq.longitude)) / 2), 2))) AS distance_miles
      FROM acq CROSS JOIN s WHERE acq.{_RANGE})
SELECT * FROM p WHERE distance_miles <= 20"""

ALL_STORE_SERIES_SQL = f"""
WITH acq AS ({_ACQ}), b AS ({_bounds(20, _ELIGIBLE)})
SELECT b.store_id, acq.year_month, acq.channel, count(*) AS num_customers
FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north AND acq.longitude BETWEEN b.west AND b.east
WHERE acq.{_RANGE} GROUP BY b.store_id, acq.year_month, acq.channel"""


def _sweep_parts(radii) -> str:
    parts = []
    for r in radii:
        parts.append(f"""SELECT b.store_id, CAST({int(r)} AS BIGINT) AS radius_miles,
  (SELECT count(*) FROM acq WHERE acq.latitude BETWEEN b.south AND b.north
     AND acq.longitude BETWEEN b.west AND b.east AND acq.{_RANGE}) AS num_customers
FROM ({_bounds(r, _ELIGIBLE)}) b""")
    return "\nUNION ALL\n".join(parts)


def _radius_sweep(radii=(5, 10, 20, 50, 100)) -> str:
    return f"WITH acq AS ({_ACQ})\n" + _sweep_parts(radii)


RADIUS_SWEEP_SQL = _radius_sweep()

RADIUS_FOR_TARGET_SQL = f"""
WITH acq AS ({_ACQ}),
r AS (SELECT * FROM range(1, 101) t(radius)),
b AS (SELECT e.store_id, r.radius, e.latitude - degrees(r.radius / 3958.7613) AS south,
             e.latitude + degrees(r.radius / 3958.7613) AS north,
             e.longitude - degrees(atan2(sin(r.radius / 3958.7613),
                 cos(r.radius / 3958.7613) * cos(radians(e.latitude)))) AS west,
             e.longitude + degrees(atan2(sin(r.radius / 3958.7613),
                 cos(r.radius / 3958.7613) * cos(radians(e.latitude)))) AS east
      FROM ({_ELIGIBLE}) e CROSS JOIN r),
c AS (SELECT b.store_id, b.radius, count(acq.customer_id) AS n FROM b LEFT JOIN acq
        ON acq.latitude BETWEEN b.south AND b.north AND acq.longitude BETWEEN b.west AND b.east
        AND acq.{_RANGE}
      GROUP BY b.store_id, b.radius),
best AS (SELECT store_id, min(CASE WHEN n >= 50 THEN radius END) AS radius_miles FROM c GROUP BY store_id)
SELECT best.store_id, CAST(best.radius_miles AS BIGINT) AS radius_miles,
       CAST(c.n AS BIGINT) AS num_customers
FROM best JOIN c ON c.store_id = best.store_id AND c.radius = coalesce(best.radius_miles, 100)"""


# Audits and analyses ---------------------------------------------------------

_CH_SELL = "CASE WHEN {s} = '99' THEN 'ECOMM' WHEN {s} IN ('50', '200') THEN 'TRENDSEND' ELSE 'STORES' END"
_CH_LOC = "CASE WHEN {f} = 100 THEN 'TRENDSEND' WHEN {f} = 99 THEN 'ECOMM' ELSE 'STORES' END"

CUSTOMER_VISITS_SQL = """
WITH v AS (SELECT DISTINCT r.customer_id, r.closed_at FROM receipt_lines r
           LEFT JOIN calendar_days c ON CAST(r.closed_at AS DATE) = c.day
           LEFT JOIN customer_addresses ca ON ca.customer_id = r.customer_id
           LEFT JOIN addresses a ON a.address_id = ca.address_id
           WHERE r.customer_id IS NOT NULL),
f AS (SELECT customer_id, CASE WHEN count(*) = count(closed_at) THEN min(closed_at) END AS closed_at
      FROM v GROUP BY customer_id)
SELECT customer_id, closed_at, strftime(closed_at, '%Y-%m') AS year_month FROM f"""

DISTINCT_PURCHASE_LINES_SQL = """SELECT DISTINCT customer_id, closed_at, store_id, amount FROM receipt_lines
WHERE customer_id IS NOT NULL"""

FIRST_PURCHASE_TIES_SQL = """
WITH k AS (SELECT customer_id, closed_at, trim(store_id) AS s FROM receipt_lines WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(closed_at) AS t FROM k GROUP BY customer_id HAVING count(*) = count(closed_at)),
a AS (SELECT DISTINCT k.customer_id, k.closed_at, k.s FROM k JOIN f ON k.customer_id = f.customer_id
      AND k.closed_at = f.t)
SELECT customer_id, closed_at, count(*) AS stores,
       (array_agg(s ORDER BY s NULLS FIRST))[1] AS chosen_store
FROM (SELECT customer_id, closed_at, s, row_number() OVER (PARTITION BY customer_id ORDER BY s NULLS FIRST) AS rn
      FROM a) GROUP BY customer_id, closed_at HAVING count(*) >= 2"""

RETURNING_VS_NEW_IN_WINDOW_SQL = f"""
WITH act AS (SELECT strftime(closed_at, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS active_customers
             FROM receipt_lines WHERE customer_id IS NOT NULL
               AND closed_at >= TIMESTAMP '2018-11-01' AND closed_at < TIMESTAMP '2022-01-01'
             GROUP BY 1),
new AS (SELECT year_month, count(*) AS new_customers FROM ({_FIRST}) GROUP BY year_month)
SELECT act.year_month, act.active_customers, CAST(coalesce(new.new_customers, 0) AS BIGINT) AS new_customers,
       CAST(act.active_customers - coalesce(new.new_customers, 0) AS BIGINT) AS returning_customers
FROM act LEFT JOIN new ON new.year_month = act.year_month WHERE act.active_customers > 0"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT strftime(closed_at, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', closed_at) + INTERVAL 1 MONTH AS TIMESTAMP))
         AS late_lines,
       CAST(max(floor(date_diff('microsecond', closed_at, loaded_at) / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM receipt_lines WHERE closed_at IS NOT NULL GROUP BY 1"""

FIRST_PURCHASE_RESTATEMENTS_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', closed_at) AS m FROM receipt_lines WHERE closed_at IS NOT NULL),
k AS (SELECT customer_id, closed_at, loaded_at FROM receipt_lines WHERE customer_id IS NOT NULL),
upto AS (SELECT months.m, k.customer_id, k.closed_at,
                row_number() OVER (PARTITION BY months.m, k.customer_id ORDER BY k.closed_at NULLS FIRST) AS rn
         FROM months JOIN k ON k.loaded_at < months.m + INTERVAL 1 MONTH),
fc AS (SELECT strftime(m, '%Y-%m') AS year_month, count(*) AS first_count FROM upto
       WHERE rn = 1 AND date_trunc('month', closed_at) = m GROUP BY 1),
fin AS (SELECT year_month, count(*) AS final_count FROM ({_FIRST}) WHERE year_month IS NOT NULL GROUP BY 1)
SELECT coalesce(fc.year_month, fin.year_month) AS year_month,
       CAST(coalesce(first_count, 0) AS BIGINT) AS first_count, CAST(coalesce(final_count, 0) AS BIGINT) AS final_count
FROM fc FULL OUTER JOIN fin ON fc.year_month = fin.year_month"""

ANONYMOUS_SALES_SHARE_SQL = """
SELECT trim(store_id) AS store_key, strftime(closed_at, '%Y-%m') AS year_month, count(*) AS lines,
       count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines,
       count(*) FILTER (WHERE customer_id IS NULL) / count(*) AS share
FROM receipt_lines WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

MONTHLY_CHANNEL_LINES_SQL = f"""
SELECT strftime(closed_at, '%Y-%m') AS year_month, {_CH_SELL.format(s='trim(store_id)')} AS channel,
       count(*) AS lines, count(DISTINCT receipt_id) AS receipts, sum(amount) AS amount
FROM receipt_lines WHERE closed_at IS NOT NULL GROUP BY 1, 2"""

DUPLICATE_LOAD_AUDIT_SQL = """
WITH g AS (SELECT loaded_at, count(*) AS n FROM receipt_lines
           GROUP BY receipt_id, line_no, customer_id, store_id, closed_at, amount, sku, quantity, loaded_at)
SELECT CAST(loaded_at AS DATE) AS load_date, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(n - 1) AS BIGINT) AS copies
FROM g GROUP BY 1 HAVING sum(n - 1) > 0"""

TENURE_CONFLICTS_SQL = f"""
SELECT customer_id, count(*) AS tenure_rows, count(DISTINCT {_CH_LOC.format(f='first_location')}) AS channels,
       min({_CH_LOC.format(f='first_location')}) AS first_channel,
       max({_CH_LOC.format(f='first_location')}) AS last_channel
FROM customer_tenure GROUP BY customer_id HAVING count(*) >= 2"""

ADDRESS_SOURCE_MISMATCH_SQL = """
WITH p AS (SELECT customer_id, address_id FROM customer_locations
           UNION SELECT customer_id, address_id FROM customer_addresses),
f AS (SELECT p.customer_id, p.address_id,
             EXISTS (SELECT 1 FROM customer_locations l WHERE l.customer_id = p.customer_id
                     AND l.address_id = p.address_id) AS in_locations,
             EXISTS (SELECT 1 FROM customer_addresses b WHERE b.customer_id = p.customer_id
                     AND b.address_id = p.address_id) AS in_bridge,
             EXISTS (SELECT 1 FROM addresses a WHERE a.address_id = p.address_id) AS in_master FROM p)
SELECT * FROM f WHERE NOT (in_locations AND in_bridge AND in_master)"""

ACQUISITIONS_BY_STATE_SQL = (f"SELECT upper(trim(state)) AS state_key, year_month, "
                             f"count(DISTINCT customer_id) AS customers FROM ({_ACQ}) GROUP BY 1, 2")

CHANNEL_RULE_DISAGREEMENT_SQL = f"""
SELECT c.channel AS market_channel, a.channel AS tenure_channel, count(DISTINCT c.customer_id) AS customers
FROM ({_COHORT}) c JOIN (SELECT DISTINCT customer_id, channel FROM ({_ACQ})) a ON a.customer_id = c.customer_id
GROUP BY 1, 2"""

MARKET_ASSIGNMENT_VS_NEAREST_SQL = f"""
WITH loc AS ({_LOC}),
u AS (SELECT l.*, {_MARKET_ID} AS assigned_market_id FROM loc l),
n AS (SELECT u.*, (SELECT k FROM (VALUES (0, d0), (1, d1), (2, d2), (3, d3), (4, d4), (5, d5)) v(k, d)
                   WHERE d <= 100 ORDER BY d, k LIMIT 1) AS nearest_market_id FROM u)
SELECT CAST(assigned_market_id AS BIGINT) AS assigned_market_id, CAST(nearest_market_id AS BIGINT)
       AS nearest_market_id, count(*) AS rows
FROM n WHERE assigned_market_id IS NOT NULL GROUP BY 1, 2"""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (f"2 * 3958.7613 * asin(sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) "
            f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))")


_STORE_MARKETS = f"""
WITH a AS ({_ACTIVE}),
d AS (SELECT a.store_id, CASE WHEN isnan(a.longitude) THEN NULL ELSE a.longitude END AS lon, a.latitude AS lat
      FROM a),
m AS (SELECT d.store_id, {", ".join(
    f"(SELECT {_hav('d.lat', 'd.lon', 'mk.latitude', 'mk.longitude')} FROM markets mk WHERE mk.market_id = {k}) AS d{k}"
    for k in range(6))} FROM d),
x AS (SELECT m.*, {_MARKET_ID} AS market_id FROM m)
SELECT x.store_id, CAST(x.market_id AS BIGINT) AS market_id, mk.market_name AS market,
       {_MARKET_DIST.replace('market_id', 'x.market_id')} AS distance_miles
FROM x LEFT JOIN markets mk ON mk.market_id = x.market_id"""

STORE_MARKET_ASSIGNMENT_SQL = _STORE_MARKETS

UNASSIGNED_CUSTOMERS_SQL = f"""
WITH loc AS ({_LOC}),
f AS (SELECT * FROM ({_FIRST}) WHERE closed_at BETWEEN TIMESTAMP '2018-11-01' AND TIMESTAMP '2021-12-31'),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY address_id, latitude NULLS FIRST,
        longitude NULLS FIRST, d0 NULLS FIRST, d1 NULLS FIRST, d2 NULLS FIRST, d3 NULLS FIRST, d4 NULLS FIRST,
        d5 NULLS FIRST) AS rn FROM loc) WHERE rn = 1),
r AS (SELECT CASE WHEN l.customer_id IS NULL THEN 'no_location'
                  WHEN l.latitude IS NULL OR l.longitude IS NULL THEN 'no_coordinates'
                  WHEN ({_MARKET_ID}) IS NOT NULL THEN 'assigned' ELSE 'beyond_cutoff' END AS reason
      FROM f LEFT JOIN l ON l.customer_id = f.customer_id)
SELECT reason, count(*) AS customers FROM r GROUP BY reason"""

MARKET_COHORT_BY_STORE_SQL = (f"SELECT market, store_id, channel, count(*) AS customers FROM ({_COHORT}) "
                              f"GROUP BY 1, 2, 3")

CHANNEL_MIX_BY_MARKET_SQL = f"""
SELECT market, year_month, channel, count(*) AS num_customers,
       count(*) / sum(count(*)) OVER (PARTITION BY market, year_month) AS share
FROM ({_COHORT}) GROUP BY 1, 2, 3"""


def _null_audit_sql() -> str:
    from catchwise.sources.schemas import SCHEMAS
    from pyspark.sql import types as T
    parts = []
    for table, schema in SCHEMAS.items():
        for f in schema.fields:
            nans = (f"count(*) FILTER (WHERE isnan({f.name}))" if isinstance(f.dataType, T.DoubleType)
                    else "CAST(0 AS BIGINT)")
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) - count({f.name}) AS nulls, {nans} AS nans FROM {table}")
    return "\nUNION ALL\n".join(parts)


INPUT_NULL_AUDIT_SQL = _null_audit_sql()

STORE_MASTER_CHECK_SQL = f"""
SELECT s.store_id, count(*) AS rows,
       coalesce(bool_or(s.store_id IN (SELECT store_id FROM ({_ACTIVE}))), false) AS active,
       CASE WHEN count(*) > 1 THEN 'duplicate_id'
            WHEN bool_or(s.latitude IS NULL OR isnan(s.latitude)) THEN 'no_latitude'
            WHEN bool_or(s.longitude IS NULL OR isnan(s.longitude)) THEN 'no_longitude' END AS problem
FROM stores s WHERE s.store_id IS NOT NULL GROUP BY s.store_id"""

# Store network -----------------------------------------------------------------

_PAIRS = f"""acq AS ({_ACQ}), b AS ({_bounds(20, _ELIGIBLE)}),
pairs AS (SELECT b.store_id, acq.* FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north
          AND acq.longitude BETWEEN b.west AND b.east WHERE acq.{_RANGE}),
tot AS (SELECT store_id, year_month, count(*) AS num_customers FROM pairs GROUP BY 1, 2)"""

STORE_RANK_IN_MARKET_SQL = f"""
WITH {_PAIRS}, sm AS (SELECT * FROM ({_STORE_MARKETS}) WHERE market_id IS NOT NULL
                      AND store_id IN (SELECT store_id FROM b)),
t AS (SELECT sm.store_id, sm.market, (SELECT count(*) FROM pairs p WHERE p.store_id = sm.store_id)
      AS total_customers FROM sm)
SELECT store_id, market, total_customers, CAST(rank() OVER (PARTITION BY market ORDER BY total_customers DESC)
       AS INTEGER) AS rank FROM t"""

TOP_STORES_PER_MONTH_SQL = f"""
WITH {_PAIRS}
SELECT * FROM (SELECT year_month, store_id, num_customers,
  CAST(rank() OVER (PARTITION BY year_month ORDER BY num_customers DESC) AS INTEGER) AS rank FROM tot)
WHERE rank <= 10"""

MONTHLY_GROWTH_SQL = f"""
WITH {_PAIRS}
SELECT t.store_id, t.year_month, t.num_customers,
  CAST(coalesce((SELECT p.num_customers FROM tot p WHERE p.store_id = t.store_id AND p.year_month =
    strftime(CAST(t.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')), 0) AS BIGINT) AS prev_month_customers,
  CAST(coalesce((SELECT p.num_customers FROM tot p WHERE p.store_id = t.store_id AND p.year_month =
    strftime(CAST(t.year_month || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')), 0) AS BIGINT) AS prev_year_customers
FROM tot t"""

CUMULATIVE_ACQUISITIONS_SQL = f"""
WITH {_PAIRS}
SELECT store_id, year_month, num_customers,
  CAST(sum(num_customers) OVER (PARTITION BY store_id ORDER BY year_month) AS BIGINT) AS cumulative_customers
FROM tot"""

ALL_STORE_VS_MARKET_SQL = f"""
WITH {_PAIRS}, sm AS (SELECT store_id, market FROM ({_STORE_MARKETS}) WHERE market_id IS NOT NULL
                      AND store_id IN (SELECT store_id FROM b)),
mk AS (SELECT market, year_month, count(*) AS n FROM ({_COHORT}) WHERE distance_miles <= 20 GROUP BY 1, 2),
keys AS (SELECT sm.store_id, sm.market, tot.year_month FROM sm JOIN tot ON tot.store_id = sm.store_id
         UNION SELECT sm.store_id, sm.market, mk.year_month FROM sm JOIN mk ON mk.market = sm.market),
v AS (SELECT k.store_id, k.market, k.year_month, CAST(coalesce(t.num_customers, 0) AS BIGINT) AS store_customers,
             CAST(coalesce(mk.n, 0) AS BIGINT) AS market_customers
      FROM keys k LEFT JOIN tot t ON t.store_id = k.store_id AND t.year_month = k.year_month
      LEFT JOIN mk ON mk.market = k.market AND mk.year_month = k.year_month)
SELECT *, CASE WHEN market_customers > 0 THEN store_customers / market_customers END AS share FROM v
WHERE store_customers > 0 OR market_customers > 0"""

PARAMETER_GRID_RUN_SQL = f"""
WITH acq AS ({_ACQ}), sweep AS ({_sweep_parts((10, 20, 50))}),
mk AS (SELECT DISTINCT market FROM ({_COHORT})), r AS (SELECT * FROM (VALUES (10), (20), (50)) v(radius_miles))
SELECT s.store_id, mk.market, s.radius_miles, s.num_customers AS store_customers,
  (SELECT count(*) FROM ({_COHORT}) c WHERE c.market = mk.market AND c.distance_miles <= s.radius_miles)
    AS market_customers
FROM sweep s CROSS JOIN mk"""

CATCHMENT_OVERLAP_PAIRS_SQL = f"""
WITH acq AS (SELECT row_number() OVER () AS rid, * FROM ({_ACQ}) WHERE {_RANGE}),
b AS ({_bounds(20, _ELIGIBLE)}),
pairs AS (SELECT b.store_id, acq.rid FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north
          AND acq.longitude BETWEEN b.west AND b.east),
own AS (SELECT store_id, count(*) AS n FROM pairs GROUP BY 1)
SELECT x.store_id AS store_a, y.store_id AS store_b, count(*) AS shared_rows,
       any_value(oa.n) AS rows_a, any_value(ob.n) AS rows_b
FROM pairs x JOIN pairs y ON x.rid = y.rid AND x.store_id < y.store_id
JOIN own oa ON oa.store_id = x.store_id JOIN own ob ON ob.store_id = y.store_id
GROUP BY 1, 2"""

EXCLUSIVE_CATCHMENT_CUSTOMERS_SQL = f"""
WITH acq AS (SELECT row_number() OVER () AS rid, * FROM ({_ACQ}) WHERE {_RANGE}),
b AS ({_bounds(20, _ELIGIBLE)}),
pairs AS (SELECT b.store_id, acq.rid FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north
          AND acq.longitude BETWEEN b.west AND b.east),
k AS (SELECT rid, count(*) AS boxes FROM pairs GROUP BY rid)
SELECT p.store_id, count(*) AS total_rows, count(*) FILTER (WHERE k.boxes = 1) AS exclusive_rows
FROM pairs p JOIN k ON k.rid = p.rid GROUP BY 1"""

STORE_COVERAGE_GAPS_SQL = f"""
WITH acq AS (SELECT * FROM ({_ACQ}) WHERE {_RANGE} AND latitude IS NOT NULL AND longitude IS NOT NULL),
b AS ({_bounds(20, _ELIGIBLE)})
SELECT upper(trim(state)) AS state_key, count(*) AS total_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM b WHERE acq.latitude BETWEEN b.south AND b.north
                                          AND acq.longitude BETWEEN b.west AND b.east)) AS uncovered_rows
FROM acq GROUP BY 1"""

_TRAVEL = f"""SELECT c.store_id, {_hav('c.latitude', 'c.longitude', 'e.latitude', 'e.longitude')} AS travel
FROM ({_COHORT}) c JOIN ({_ELIGIBLE}) e ON e.store_id = c.store_id
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL"""

FIRST_PURCHASE_TRAVEL_SQL = f"""
SELECT store_id, count(*) AS customers, avg(travel) AS mean_miles, max(travel) AS max_miles,
       count(*) FILTER (WHERE travel <= 20) AS within_20 FROM ({_TRAVEL}) GROUP BY store_id"""

NEAREST_STORE_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, address_id, latitude, longitude FROM ({_ACQ})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT p.*, e.store_id, {_hav('p.latitude', 'p.longitude', 'e.latitude', 'e.longitude')} AS distance_miles
      FROM p CROSS JOIN ({_ELIGIBLE}) e)
SELECT customer_id, address_id, latitude, longitude, store_id, distance_miles FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, address_id, latitude, longitude
                               ORDER BY distance_miles, store_id) AS rn FROM d) WHERE rn = 1"""

NEW_CUSTOMER_ANOMALIES_SQL = f"""
WITH {_PAIRS},
span AS (SELECT store_id, min(CAST(year_month || '-01' AS DATE)) AS lo, max(CAST(year_month || '-01' AS DATE)) AS hi
         FROM tot GROUP BY 1),
mon AS (SELECT store_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM span),
dense AS (SELECT mon.store_id, mon.m, coalesce(t.num_customers, 0) AS n FROM mon
          LEFT JOIN tot t ON t.store_id = mon.store_id AND CAST(t.year_month || '-01' AS DATE) = mon.m),
w AS (SELECT *, count(*) OVER h AS k, avg(n) OVER h AS baseline_mean, stddev_pop(n) OVER h AS baseline_sd
      FROM dense WINDOW h AS (PARTITION BY store_id ORDER BY m ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT store_id, strftime(m, '%Y-%m') AS year_month, CAST(n AS BIGINT) AS num_customers, baseline_mean, baseline_sd
FROM w WHERE k >= 6 AND baseline_sd > 0 AND abs(n - baseline_mean) > 3 * baseline_sd"""


# Ingest, maintenance and households --------------------------------------------

RECEIPT_INGEST_SQL = """
WITH d AS (SELECT DISTINCT * FROM receipt_lines),
t AS (SELECT receipt_id, line_no, customer_id, nullif(trim(store_id), '') AS store_id, closed_at, amount, sku,
             quantity, loaded_at FROM d)
SELECT *, strftime(closed_at, '%Y-%m') AS closed_month,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN closed_at IS NULL THEN 'no_close_time'
            WHEN closed_at < TIMESTAMP '2000-01-01' THEN 'placeholder_time' WHEN store_id IS NULL THEN 'no_store'
       END AS issue FROM t"""

CUSTOMER_LOCATION_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_locations),
t AS (SELECT customer_id, address_id, address1, address2, city, state, zip,
             {_NN.format(c='latitude')} AS latitude, {_NN.format(c='longitude')} AS longitude, placekey_dlu,
             {", ".join(f"{_NN.format(c=f'd{k}')} AS d{k}" for k in range(6))} FROM d)
SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) AS point_ok FROM t"""

FIRST_PURCHASE_UPSERT_SQL = _FIRST

ACQUISITION_SNAPSHOT_REFRESH_SQL = f"""
SELECT 'active_stores' AS snapshot, count(*) AS rows FROM ({_ACTIVE})
UNION ALL SELECT 'acquisitions', count(*) FROM ({_ACQ})
UNION ALL SELECT 'market_cohort', count(*) FROM ({_COHORT})"""

_HOUSEHOLDS = """
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, address_id FROM customer_locations),
cc AS (SELECT DISTINCT a.customer_id AS c, b.customer_id AS d FROM e a JOIN e b ON a.address_id = b.address_id),
reach(c, d) AS (SELECT c, d FROM cc UNION SELECT reach.c, cc.d FROM reach JOIN cc ON reach.d = cc.c)
SELECT c AS customer_id, min(d) AS household_id, count(DISTINCT d) AS household_size FROM reach GROUP BY c"""

HOUSEHOLD_COMPONENTS_SQL = _HOUSEHOLDS

HOUSEHOLD_ACQUISITIONS_SQL = f"""
WITH h AS ({_HOUSEHOLDS}),
f AS (SELECT * FROM ({_FIRST}) WHERE closed_at IS NOT NULL),
m AS (SELECT h.household_id, f.customer_id, f.year_month, f.closed_at FROM h JOIN f ON f.customer_id = h.customer_id),
hf AS (SELECT household_id, strftime(min(closed_at), '%Y-%m') AS hm FROM m GROUP BY 1)
SELECT hf.hm AS year_month, count(DISTINCT hf.household_id) AS new_households,
       count(*) FILTER (WHERE m.year_month = hf.hm) AS new_customers_in_them
FROM hf JOIN m ON m.household_id = hf.household_id GROUP BY 1"""

STORE_VS_MARKET_DASHBOARD_SQL = STORE_VS_MARKET_SQL

STORE_PENETRATION_SQL = f"""
WITH acq AS (SELECT * FROM ({_ACQ}) WHERE {_RANGE}), b AS ({_bounds(20, _ELIGIBLE)}),
won AS (SELECT b.store_id, acq.year_month, count(DISTINCT acq.customer_id) AS n FROM acq JOIN b
        ON acq.latitude BETWEEN b.south AND b.north AND acq.longitude BETWEEN b.west AND b.east GROUP BY 1, 2),
bought AS (SELECT trim(r.store_id) AS store_id, strftime(r.closed_at, '%Y-%m') AS year_month, count(DISTINCT r.customer_id) AS n
           FROM receipt_lines r WHERE r.{_RANGE} AND r.customer_id IS NOT NULL AND trim(r.store_id) IN (SELECT store_id FROM b) GROUP BY 1, 2)
SELECT store_id, year_month, coalesce(won.n, 0) AS new_customers, coalesce(bought.n, 0) AS shoppers,
       coalesce(won.n, 0) / bought.n AS penetration
FROM won FULL JOIN bought USING (store_id, year_month)"""

COHORT_RETENTION_SQL = f"""
WITH f AS (SELECT customer_id, closed_at, year_month, CASE WHEN store_id = '99' THEN 'ECOMM' WHEN store_id IN ('50', '200')
           THEN 'TRENDSEND' ELSE 'STORES' END AS channel FROM ({_FIRST}) WHERE closed_at IS NOT NULL),
n AS (SELECT f.customer_id, min(r.closed_at) AS again FROM f JOIN receipt_lines r ON r.customer_id = f.customer_id
      AND r.closed_at > f.closed_at AND coalesce(r.amount, 0) >= 0 GROUP BY 1)
SELECT year_month, channel, count(*) AS new_customers,
""" + ",\n".join(f"""CASE WHEN CAST(year_month || '-01' AS TIMESTAMP) + INTERVAL {m + 1} MONTH <= TIMESTAMP '2023-01-01' THEN
count(*) FILTER (WHERE again <= closed_at + INTERVAL {m} MONTH) / count(*) END AS share_{m}""" for m in (3, 6, 12)) + """
FROM f LEFT JOIN n USING (customer_id) GROUP BY 1, 2"""


ACQUISITION_HEAT_MAP_SQL = f"""
WITH a AS ({_ACQ}), c AS (SELECT unnest([1.0, 0.25, 0.0625])::DOUBLE AS cell_degrees)
SELECT cell_degrees, floor(latitude / cell_degrees) * cell_degrees AS south, floor(longitude / cell_degrees) * cell_degrees AS west,
       year_month, count(DISTINCT customer_id) AS customers
FROM a CROSS JOIN c WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3, 4"""

STORE_OPENING_EFFECT_SQL = f"""
WITH a AS (SELECT * FROM ({_ACQ}) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
b AS (SELECT b.*, s.opening_date AS o FROM ({_bounds(20, _ELIGIBLE)}) b JOIN ({_ELIGIBLE}) s USING (store_id)
      WHERE s.opening_date - INTERVAL 1 YEAR >= DATE '2016-01-01' AND s.opening_date + INTERVAL 1 YEAR <= DATE '2023-01-01'),
p AS (SELECT store_id, o, latitude BETWEEN south AND north AND longitude BETWEEN west AND east AS inside, closed_at < o AS earlier
      FROM b LEFT JOIN a ON closed_at >= o - INTERVAL 1 YEAR AND closed_at < o + INTERVAL 1 YEAR),
n AS (SELECT store_id, o AS opening_date, count(*) FILTER (inside AND earlier) AS before, count(*) FILTER (inside AND NOT earlier) AS after,
             count(*) FILTER (NOT inside AND earlier) AS elsewhere_before, count(*) FILTER (NOT inside AND NOT earlier) AS elsewhere_after
      FROM p GROUP BY 1, 2)
SELECT *, CASE WHEN before > 0 AND elsewhere_before > 0 AND elsewhere_after > 0
               THEN (after / before) / (elsewhere_after / elsewhere_before) END AS lift FROM n"""

BENCHMARK_MATCH_SQL = f"""
WITH months AS (SELECT strftime(unnest(generate_series(DATE '2019-02-01', DATE '2021-05-01', INTERVAL 1 MONTH)), '%Y-%m') AS year_month),
s AS (SELECT store_id, year_month, sum(num_customers) AS n FROM ({ALL_STORE_SERIES_SQL}) GROUP BY 1, 2),
k AS (SELECT market_id, year_month, count(*) AS n FROM ({_COHORT}) WHERE distance_miles <= 20 GROUP BY 1, 2),
p AS (SELECT e.store_id, m.market_id, m.market_name AS market, coalesce(s.n, 0)::DOUBLE AS x, coalesce(k.n, 0)::DOUBLE AS y
      FROM ({_ELIGIBLE}) e CROSS JOIN markets m CROSS JOIN months
      LEFT JOIN s ON s.store_id = e.store_id AND s.year_month = months.year_month
      LEFT JOIN k ON k.market_id = m.market_id AND k.year_month = months.year_month),
c AS (SELECT store_id, market_id, market, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS correlation
      FROM p GROUP BY 1, 2, 3)
SELECT *, correlation IS NOT NULL AND
       row_number() OVER (PARTITION BY store_id ORDER BY correlation DESC NULLS LAST, market_id) = 1 AS best FROM c"""

COHORT_SPEND_CURVE_SQL = f"""
WITH f AS (SELECT customer_id, closed_at AS t, year_month, CASE WHEN store_id = '99' THEN 'ECOMM' WHEN store_id IN ('50', '200')
           THEN 'TRENDSEND' ELSE 'STORES' END AS channel FROM ({_FIRST}) WHERE closed_at IS NOT NULL),
g AS (SELECT year_month, channel, count(*) AS new_customers, unnest(range(12)) AS n FROM f GROUP BY 1, 2),
l AS (SELECT DISTINCT * FROM receipt_lines),
s AS (SELECT year_month, channel, k.n, sum(CASE WHEN isnan(amount) THEN 0 ELSE coalesce(amount, 0) END) AS amount
      FROM f JOIN l USING (customer_id) CROSS JOIN (SELECT unnest(range(12)) AS n) k
      WHERE closed_at >= t + to_months(k.n::INT) AND closed_at < t + to_months(k.n::INT + 1) GROUP BY 1, 2, 3),
c AS (SELECT year_month, channel, n, new_customers, coalesce(amount, 0) AS amount,
             sum(coalesce(amount, 0)) OVER (PARTITION BY year_month, channel ORDER BY n) AS upto
      FROM g LEFT JOIN s USING (year_month, channel, n))
SELECT year_month, channel, n::INT AS month_no, new_customers, round(amount, 2) AS spend, round(upto, 2) AS spend_to_date,
       round(upto, 2) / new_customers AS spend_per_customer
FROM c WHERE CAST(year_month || '-01' AS TIMESTAMP) + to_months(n::INT + 2) <= TIMESTAMP '2023-01-01'"""

DASHBOARD_MART_SQL = f"""
WITH acq AS ({_ACQ}), b AS ({_bounds(20, _ELIGIBLE)}),
e AS (SELECT min(closed_at)::DATE::TIMESTAMP AS lo, max(closed_at)::DATE::TIMESTAMP AS hi FROM acq)
SELECT 'Store ' || b.store_id AS series, acq.year_month, acq.channel, count(*) AS num_customers
FROM acq JOIN b ON acq.latitude BETWEEN b.south AND b.north AND acq.longitude BETWEEN b.west AND b.east CROSS JOIN e
WHERE acq.closed_at BETWEEN e.lo AND e.hi GROUP BY 1, 2, 3
UNION ALL SELECT market, year_month, channel, num_customers FROM ({ALL_MARKET_SERIES_SQL})"""


_UNIQUE_STORES = "SELECT * FROM stores WHERE store_id IN (SELECT store_id FROM stores GROUP BY 1 HAVING count(*) = 1)"

CLOSED_STORE_SHOPPERS_SQL = f"""
WITH s AS (SELECT store_id, closing_date AS c FROM ({_UNIQUE_STORES}) WHERE store_id NOT IN ('99', '100', '2000')
           AND closing_date - INTERVAL 1 YEAR >= DATE '2016-01-01' AND closing_date + INTERVAL 1 YEAR <= DATE '2023-01-01'),
p AS (SELECT DISTINCT customer_id, closed_at, trim(store_id) AS place FROM receipt_lines
      WHERE customer_id IS NOT NULL AND closed_at IS NOT NULL AND trim(store_id) <> '' AND coalesce(amount, 0) >= 0),
b AS (SELECT DISTINCT store_id, c, customer_id FROM s JOIN p ON place = store_id AND closed_at >= c - INTERVAL 1 YEAR AND closed_at < c),
n AS (SELECT b.store_id, b.customer_id, place, row_number() OVER (PARTITION BY b.store_id, b.customer_id ORDER BY closed_at, place) AS k
      FROM b LEFT JOIN p ON p.customer_id = b.customer_id AND place <> store_id AND closed_at >= c AND closed_at < c + INTERVAL 1 YEAR)
SELECT store_id, coalesce(place, 'none') AS next_store, count(*) AS shoppers,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM n WHERE k = 1 GROUP BY 1, 2"""

ENTRY_PRODUCTS_SQL = f"""
WITH f AS (SELECT customer_id, closed_at AS t FROM ({_FIRST}) WHERE closed_at + INTERVAL 12 MONTH <= TIMESTAMP '2023-01-01'),
l AS (SELECT t, r.* FROM f JOIN (SELECT DISTINCT * FROM receipt_lines) r USING (customer_id) WHERE closed_at <= t + INTERVAL 12 MONTH),
e AS (SELECT DISTINCT customer_id, regexp_replace(sku, '-[^-]*$', '') AS product FROM l
      WHERE closed_at = t AND sku IS NOT NULL AND coalesce(amount, 0) >= 0),
c AS (SELECT customer_id, coalesce(sum(CASE WHEN isnan(amount) THEN 0 ELSE amount END) FILTER (closed_at > t), 0) AS spend,
             max((closed_at > t AND coalesce(amount, 0) >= 0)::INT) AS again FROM l GROUP BY 1)
SELECT product, count(*) AS new_customers, avg(again) AS repeat_share, round(sum(spend), 2) / count(*) AS spend_per_customer
FROM e JOIN c USING (customer_id) GROUP BY 1"""

SHARED_ACCOUNTS_SQL = f"""
WITH s AS (SELECT store_id, radians(latitude) AS y, radians(longitude) AS x FROM ({_UNIQUE_STORES})
           WHERE store_id NOT IN ('99', '50', '200', '100', '2000') AND NOT isnan(latitude) AND NOT isnan(longitude)),
v AS (SELECT DISTINCT customer_id, closed_at, store_id, y, x FROM (SELECT customer_id, closed_at, trim(store_id) AS store_id FROM receipt_lines)
      JOIN s USING (store_id) WHERE customer_id IS NOT NULL AND closed_at >= TIMESTAMP '2000-01-01'),
c AS (SELECT b.customer_id, min(b.closed_at) AS first_clash FROM v a JOIN v b ON a.customer_id = b.customer_id
      AND b.closed_at >= a.closed_at AND b.closed_at < a.closed_at + INTERVAL 21 HOUR AND a.store_id <> b.store_id
      WHERE 2 * 3958.7613 * asin(sqrt(sin((b.y - a.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ** 2))
            > 600 * (epoch_us(b.closed_at) - epoch_us(a.closed_at)) / 3.6e9 GROUP BY 1)
SELECT customer_id, count(*) AS visits, count(DISTINCT store_id) AS stores, first_clash FROM v JOIN c USING (customer_id) GROUP BY 1, 4"""
