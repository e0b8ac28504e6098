"""Calendar defaults shared by all jobs."""

SEASONS = range(2007, 2025)
"""Seasons to load and clean."""

TEST_SEASONS = range(2009, 2025)
"""Seasons predicted in a backtest; the first two loaded seasons are used only for training."""

LAST_REGULAR_WEEK = 18
"""Last week of the regular season. Later weeks are playoffs, which are used for training but not betting."""

FORM_WINDOWS = (3, 5, 8)
"""Rolling window sizes for form features, in previous games or appearances."""
