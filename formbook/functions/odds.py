"""Conversions for American odds: +150 wins 150 on a stake of 100, and -200 needs a stake of 200 to win 100."""

from pyspark.sql import Column
from pyspark.sql.functions import when


def implied_probability(odds: Column) -> Column:
    """Return the break-even probability, including the bookmaker's margin, or null for zero odds."""
    return when(odds > 0, 100 / (odds + 100)).when(odds < 0, odds / (odds - 100))


def decimal_odds(odds: Column) -> Column:
    """Convert to decimal odds (the payout per unit staked, including the stake), or null for zero odds."""
    return when(odds > 0, 1 + odds / 100).when(odds < 0, 1 - 100 / odds)
