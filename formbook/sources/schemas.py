"""Declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from formbook.functions.numbers import parse_number
from formbook.operators.columns import quoted, require_columns

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


@dataclass(frozen=True)
class Table:
    """An input table's columns and SQL types, key and required columns.

    Rows with the same ``key`` are duplicates.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...]

    def only(self, names: Iterable[str]) -> Table:
        """Return a spec restricted to the given columns, all of them required."""
        columns = {name: self.columns[name] for name in names}
        return Table(self.name, columns, self.key, required=tuple(columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns, cast declared columns to their types and replace NaN with null.

        Missing optional columns are not added, and undeclared columns are passed through.
        """
        require_columns(df, self.required, self.name)
        columns_to_parse = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and self.columns.get(name) in NUMERIC_TYPES
        ]
        if columns_to_parse:
            df = df.withColumns(
                {name: parse_number(col(name)) for name in columns_to_parse}
            )

        def build_cast_expr(name: str, dtype: str) -> str:
            expr = (
                f"nanvl({quoted(name)}, NULL)"
                if dtype in ("float", "double")
                else quoted(name)
            )
            if self.columns.get(name, dtype) != dtype:
                expr = f"CAST({expr} AS {self.columns[name]})"
            return f"{expr} AS {quoted(name)}"

        return df.selectExpr(
            *(build_cast_expr(name, dtype) for name, dtype in df.dtypes)
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def columns_of_type(dtype: str, names: str) -> dict[str, str]:
    """Map each of the whitespace-separated ``names`` to the SQL type ``dtype``."""
    return dict.fromkeys(names.split(), dtype)


SCHEDULES = Table(
    "schedules",
    {
        "game_id": "string",
        **columns_of_type("int", "season week"),
        **columns_of_type("string", "gameday home_team away_team"),
        **columns_of_type("int", "home_score away_score total"),
        "overtime": "double",
        **columns_of_type("int", "home_rest away_rest"),
        **columns_of_type(
            "double", "spread_line total_line home_moneyline away_moneyline"
        ),
        **columns_of_type(
            "double",
            "home_spread_odds away_spread_odds total_over_odds total_under_odds",
        ),
        **columns_of_type("string", "roof surface"),
        **columns_of_type("double", "temp wind precipitation"),
        **columns_of_type("string", "nfl_detail_id pff ftn"),
    },
    key=("game_id",),
    required=("game_id", "season", "week", "home_team", "away_team"),
)

PLAYS = Table(
    "pbp",
    {
        "game_id": "string",
        "play_id": "bigint",
        **columns_of_type("int", "season week"),
        **columns_of_type("string", "posteam defteam"),
        "drive_id": "bigint",
        **columns_of_type("double", "qtr down ydstogo yardline_100"),
        "play_type": "string",
        **columns_of_type(
            "double",
            "yards_gained epa touchdown pass_touchdown rush_touchdown first_down complete_pass",
        ),
        **columns_of_type(
            "double", "interception fumble_lost sack tackles_for_loss penalty_yards"
        ),
        **columns_of_type(
            "string",
            "field_goal_result passer_player_id receiver_player_id rusher_player_id",
        ),
        **columns_of_type(
            "string",
            "defense_coverage_type defense_man_zone_type air_yards time_to_throw was_pressure",
        ),
        **columns_of_type("double", "n_offense n_defense pff_grade"),
        "play_desc": "string",
    },
    key=("game_id", "play_id"),
    required=("game_id", "play_id", "season", "week"),
)

WEEKLY_STATS = Table(
    "weekly_stats",
    {
        "player_id": "string",
        **columns_of_type("int", "season week"),
        **columns_of_type("string", "recent_team opponent_team position"),
        **columns_of_type(
            "double",
            "passing_yards passing_tds interceptions sacks carries rushing_yards rushing_tds",
        ),
        **columns_of_type(
            "double", "targets receptions receiving_yards receiving_tds fumbles_lost"
        ),
        **columns_of_type("double", "fantasy_points_ppr target_share snap_percentage"),
        **columns_of_type(
            "double",
            "passing_epa rushing_epa receiving_epa pacr racr dakota wopr air_yards_share",
        ),
    },
    key=("player_id", "season", "week"),
    required=("player_id", "season", "week"),
)

ADVANCED_GAMES = Table(
    "advanced_games",
    {
        "game_id": "string",
        **columns_of_type("int", "season week"),
        "home_blitz_rate": "double",
        "home_starters_out": "int",
        "away_blitz_rate": "double",
        "away_starters_out": "int",
        "game_notes": "string",
    },
    key=("game_id", "season", "week"),
    required=("game_id", "season", "week"),
)

FORECASTS = Table(
    "forecasts",
    {
        "forecast_id": "bigint",
        "issued_at": "timestamp",
        **columns_of_type("string", "game_id target"),
        **columns_of_type("double", "prob_a prob_b prob_c"),
    },
    key=("forecast_id",),
    required=("forecast_id", "game_id", "target", "prob_a", "prob_b", "prob_c"),
)

FEED_COLUMNS = {"feed_id": "bigint", "fetched_at": "timestamp"}
"""Metadata columns on every feed row: the arrival sequence number and the time the source was fetched."""

ARRIVAL_ORDER = ("feed_id",)
VERSION_ORDER = ("fetched_at", "feed_id")


@dataclass(frozen=True)
class Dataset:
    """A table partitioned by season, and the feed that delivers new versions of its rows."""

    table: Table
    feed: Table

    @property
    def name(self) -> str:
        """The name of the stored table."""
        return self.table.name

    @property
    def key(self) -> tuple[str, ...]:
        """The key columns of the stored table, including season."""
        return tuple(dict.fromkeys(("season", *self.table.key)))

    @property
    def stored_columns(self) -> dict[str, str]:
        """The declared columns of the stored table after the feed has been merged into it."""
        feed_data_columns = {
            name: dtype
            for name, dtype in self.feed.columns.items()
            if name not in FEED_COLUMNS
        }
        return {**self.table.columns, **feed_data_columns}


def _build_dataset(
    table: Table,
    feed_name: str,
    excluded_column: str,
    extra_columns: Mapping[str, str],
    required: Iterable[str],
) -> Dataset:
    shared_columns = {
        name: dtype for name, dtype in table.columns.items() if name != excluded_column
    }
    feed = Table(
        feed_name,
        {**FEED_COLUMNS, **shared_columns, **extra_columns},
        ARRIVAL_ORDER,
        (*FEED_COLUMNS, *required),
    )
    return Dataset(table, feed)


SCHEDULE_DATA = _build_dataset(
    SCHEDULES, "schedules_feed", "nfl_detail_id", {"game_type": "string"}, ["season"]
)
WEEKLY_DATA = _build_dataset(
    WEEKLY_STATS, "weekly_feed", "dakota", {}, WEEKLY_STATS.required
)
PLAY_DATA = _build_dataset(
    PLAYS, "pbp_feed", "pff_grade", {"xpass": "double"}, PLAYS.required
)
DATASETS = {
    dataset.name: dataset for dataset in (SCHEDULE_DATA, WEEKLY_DATA, PLAY_DATA)
}


def get_datasets(names: Iterable[str]) -> list[Dataset]:
    """Look up datasets by name, ignoring duplicates. Raise ``ValueError`` for unknown names."""
    unique_names = list(dict.fromkeys(names))
    unknown_names = [name for name in unique_names if name not in DATASETS]
    if unknown_names:
        raise ValueError(
            f"unknown dataset {', '.join(unknown_names)}; choose from {', '.join(DATASETS)}"
        )
    return [DATASETS[name] for name in unique_names]
