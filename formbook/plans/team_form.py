"""Full builds and incremental updates of the team scoring form table."""

from pyspark.sql import DataFrame

from formbook.features.cleaning import clean_schedules
from formbook.features.games import REQUIRED_GAME_COLUMNS
from formbook.features.teams import (
    FORM_TABLE_SCHEMA,
    TEAM_GAME,
    compute_form_changes,
    build_form_table,
)
from formbook.operators.merge import keep_latest_by_key, upsert_by_key
from formbook.sources.schemas import SCHEDULES, VERSION_ORDER, to_ddl
from formbook.sources.store import Store, filter_partitions, get_partition_values

TEAM_FORM = "team_form"
CHANGES = "team_form_changes"


def write_team_form(store: Store, games_df: DataFrame) -> DataFrame:
    """Build ``TEAM_FORM`` from all cleaned games."""
    return store.overwrite(TEAM_FORM, build_form_table(games_df))


def update_team_form(store: Store, schedule_feed_df: DataFrame) -> DataFrame:
    """Apply the latest version of each game in the feed to ``TEAM_FORM``, rewriting only the seasons that change.

    The changed rows are written to ``CHANGES`` and returned. Reapplying the same feed produces no changes. The
    update is atomic: readers see the previous table until all seasons are written, even if the job is interrupted.
    """
    existing_df = store.load(TEAM_FORM, to_ddl(FORM_TABLE_SCHEMA))
    latest_df = keep_latest_by_key(
        schedule_feed_df.select(*REQUIRED_GAME_COLUMNS, *VERSION_ORDER),
        SCHEDULES.key,
        VERSION_ORDER,
    )
    changes_df = store.overwrite(
        CHANGES,
        compute_form_changes(existing_df, clean_schedules(latest_df)),
        partition=None,
    )
    changed_seasons = get_partition_values(changes_df)
    if changed_seasons:
        merged_df = upsert_by_key(
            filter_partitions(existing_df, changed_seasons), changes_df, TEAM_GAME
        )
        updated_df = merged_df.filter("change_type IS DISTINCT FROM 'removed'").drop(
            "change_type"
        )
        store.replace_seasons(TEAM_FORM, updated_df, changed_seasons)
    return changes_df
