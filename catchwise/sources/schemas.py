"""Declared schemas of the input tables; every column is nullable."""

from __future__ import annotations

from pyspark.sql import types as T


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS, DT, B = T.TimestampNTZType(), T.DateType(), T.BooleanType()

RECEIPT_LINES = _s(("receipt_id", L), ("line_no", I), ("customer_id", L), ("store_id", S),
                   ("closed_at", TS), ("amount", D), ("sku", S), ("quantity", I), ("loaded_at", TS))

CUSTOMER_LOCATIONS = _s(("customer_id", L), ("address_id", L), ("address1", S), ("address2", S),
                        ("city", S), ("state", S), ("zip", S), ("latitude", D), ("longitude", D),
                        ("placekey_dlu", S), ("d0", D), ("d1", D), ("d2", D), ("d3", D), ("d4", D),
                        ("d5", D))

CUSTOMER_TENURE = _s(("customer_id", L), ("first_location", L), ("first_visit_date", DT),
                     ("loyalty_tier", S))

STORES = _s(("store_id", S), ("store_name", S), ("open_status", S), ("latitude", D), ("longitude", D),
            ("city", S), ("state", S), ("opening_date", DT), ("closing_date", DT),
            ("store_format", S), ("square_feet", L))

MARKETS = _s(("market_id", L), ("market_name", S), ("latitude", D), ("longitude", D),
             ("cutoff_miles", D), ("rival_group", L), ("region_code", S))

CALENDAR_DAYS = _s(("day", DT), ("year", I), ("month", I), ("week_of_year", I), ("fiscal_period", S),
                   ("is_holiday", B))

CUSTOMER_ADDRESSES = _s(("customer_id", L), ("address_id", L), ("address_type", S), ("is_primary", B),
                        ("updated_at", TS))

ADDRESSES = _s(("address_id", L), ("address1", S), ("address2", S), ("city", S), ("state", S),
               ("zip", S), ("country", S), ("created_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "receipt_lines": RECEIPT_LINES,
    "customer_locations": CUSTOMER_LOCATIONS,
    "customer_tenure": CUSTOMER_TENURE,
    "stores": STORES,
    "markets": MARKETS,
    "calendar_days": CALENDAR_DAYS,
    "customer_addresses": CUSTOMER_ADDRESSES,
    "addresses": ADDRESSES,
}

INPUT_TABLES = tuple(SCHEMAS)
