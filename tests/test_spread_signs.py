"""Tests for detecting and correcting spread lines with a reversed sign convention."""

import pytest

from formbook.plans.align import align_spreads
from formbook.plans.features import build_matchups
from formbook.sources.schemas import SCHEDULE_DATA, SCHEDULES
from formbook.sources.store import Store
from tests.helpers import column, make_game, write_table

HOME_FAVOURED = {
    "home_moneyline": -200,
    "away_moneyline": 170,
    "home_score": 21,
    "away_score": 20,
}


@pytest.fixture
def roots(tmp_path):
    """Return input and output roots. Stored 2020 spreads are reversed; the latest feed record has the correct sign."""
    stored_games = [
        make_game("g1", season=2019, spread_line=-3, **HOME_FAVOURED),
        make_game("g2", spread_line=4, **HOME_FAVOURED),
    ]
    write_table(tmp_path, SCHEDULES, [*stored_games, make_game("g3", spread_line=-1)])
    feed_records = [
        make_game("g4", feed_id=feed_id, spread_line=line, **HOME_FAVOURED)
        for feed_id, line in enumerate((1, 2, -5))
    ]
    write_table(tmp_path, SCHEDULE_DATA.feed, feed_records)
    return str(tmp_path), str(tmp_path / "aligned")


def read_spread_lines(spark, root):
    stored_df, feed_df = map(Store(spark, root).load, ("schedules", "schedules_feed"))
    return column(stored_df, "spread_line", "game_id"), column(
        feed_df, "spread_line", "feed_id"
    )


def test_align_spreads_flips_only_reversed_seasons_and_is_idempotent(spark, roots):
    for _ in range(2):
        reversed_df = align_spreads(spark, *roots).filter("is_reversed")
        assert reversed_df.select("source", "season", "labels_at_stake").collect() == [
            ("store", 2020, 1)
        ]
        assert read_spread_lines(spark, roots[1]) == ([-3, -4, 1], [1, 2, -5])
    with pytest.raises(ValueError, match="must differ"):
        align_spreads(spark, roots[0], roots[0])


def test_sign_override_applies_to_output_tables_but_not_to_report(spark, roots):
    assert (
        align_spreads(spark, *roots, {"store": False, "feed": True})
        .filter("is_reversed")
        .first()
        .source
        == "store"
    )
    assert read_spread_lines(spark, roots[1]) == ([-3, 4, -1], [-1, -2, 5])
