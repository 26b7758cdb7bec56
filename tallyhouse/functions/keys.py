"""Surrogate keys and the rate card."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, md5, when

from tallyhouse.settings import RateCard

# The key of a fact whose id is null or missing from the dimension. No dimension row has it.
UNKNOWN_KEY = "-1"


def surrogate_key(natural_id: Column) -> Column:
    """The MD5 digest of the id as text, which any task can work out without coordination."""
    # Since it is never null, joins on it add no filter, and all uses of a dimension in a plan share their shuffles.
    return coalesce(md5(natural_id.cast("string")), lit(UNKNOWN_KEY))


def is_known_key(key: str) -> Column:
    """True if the fact's key column points at a dimension row."""
    return col(key) != UNKNOWN_KEY


def lookup_hourly_rate(role: Column, card: RateCard) -> Column:
    """The hourly rate that the card gives the role."""
    matches = [
        when(role.contains(keyword), rate)
        for keywords, rate in card.tiers
        for keyword in keywords
    ]
    return coalesce(*matches, lit(card.base_rate))
