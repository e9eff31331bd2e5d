"""Sales-channel rules.

Two rules exist and they disagree on purpose: the market side classifies the
selling store of the first purchase, the store side classifies the customer's
first recorded location.  Both are kept as named rule sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ECOMM = "ECOMM"
TRENDSEND = "TRENDSEND"
STORES = "STORES"
CHANNELS = (ECOMM, STORES, TRENDSEND)


@dataclass(frozen=True)
class ChannelRule:
    """Ordered (codes, channel) pairs; the first match wins, anything else gets `default`."""

    cases: tuple[tuple[tuple, str], ...]
    default: str = STORES

    def expr(self, code: Column) -> Column:
        out = None
        for codes, label in self.cases:
            cond = code.isin(list(codes))
            out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
        return F.lit(self.default) if out is None else out.otherwise(F.lit(self.default))


# Selling-store codes (text) of the market side: web shop, then the styling service.
SELLING_STORE_RULE = ChannelRule(((("99",), ECOMM), (("50", "200"), TRENDSEND)))

# First-location codes (numbers) of the store side: styling service, then web shop.
FIRST_LOCATION_RULE = ChannelRule((((100,), TRENDSEND), ((99,), ECOMM)))


def selling_channel(store_id: Column | str) -> Column:
    """Channel of a trimmed selling-store code; null and unknown codes are 'STORES'."""
    c = F.col(store_id) if isinstance(store_id, str) else store_id
    return SELLING_STORE_RULE.expr(c)


def first_location_channel(first_location: Column | str) -> Column:
    """Channel of a first-location code; null or a missing tenure row is 'STORES'."""
    c = F.col(first_location) if isinstance(first_location, str) else first_location
    return FIRST_LOCATION_RULE.expr(c)
