"""Normalize the schedule and its feed to one spread sign convention: a negative line favours the home team."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from formbook.features.cleaning import flip_spread
from formbook.operators.columns import existing_columns
from formbook.operators.merge import keep_latest_by_key, union_by_name
from formbook.plans.inputs import RawInputs
from formbook.quality.spread_signs import SIGN_INPUTS, build_sign_report
from formbook.session import run_in_parallel
from formbook.sources.schemas import SCHEDULE_DATA, SCHEDULES, VERSION_ORDER
from formbook.sources.store import SEASON, Store, get_partition_values

SIGN_REPORT = "spread_signs"
SOURCES = {"store": SCHEDULES, "feed": SCHEDULE_DATA.feed}


def align_spreads(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    is_reversed: Mapping[str, bool] | None = None,
) -> DataFrame:
    """Write both schedule tables with the spread sign flipped in reversed seasons, and return a per-season report.

    ``is_reversed`` overrides the detected convention of ``store`` or ``feed`` for all seasons. It affects the
    written table, not the report. The inputs are not modified, so the job is idempotent. Pass ``output_root`` to
    downstream jobs as their ``schedule_root``.
    """
    inputs = RawInputs(spark, input_root)
    output = Store(spark, output_root)
    overrides = dict(is_reversed or {})
    if inputs.store.root == output.root:
        raise ValueError("the output root must differ from the input root")
    if not overrides.keys() <= SOURCES.keys():
        raise ValueError(f"the sources are {' and '.join(SOURCES)}")

    feed_df = inputs.raw(SCHEDULE_DATA.feed)
    versions_df = feed_df.select(
        *existing_columns(feed_df, [*SCHEDULES.key, *VERSION_ORDER, *SIGN_INPUTS])
    )
    games_by_source = {
        "store": inputs.distinct(SCHEDULES, SIGN_INPUTS),
        "feed": keep_latest_by_key(versions_df, SCHEDULES.key, VERSION_ORDER),
    }
    signs_df = union_by_name(
        build_sign_report(df).select(lit(name).alias("source"), "*")
        for name, df in games_by_source.items()
    )
    report_df = output.overwrite(SIGN_REPORT, signs_df, partition=None)

    def write_aligned(source: str) -> None:
        reversed_seasons = get_partition_values(
            report_df.filter((col("source") == source) & col("is_reversed"))
        )
        should_flip = overrides.get(source, col(SEASON).isin(reversed_seasons))
        output.overwrite(
            SOURCES[source].name,
            flip_spread(inputs.raw(SOURCES[source]), should_flip),
            partition=None,
        )

    run_in_parallel(spark, write_aligned, SOURCES)
    return report_df
