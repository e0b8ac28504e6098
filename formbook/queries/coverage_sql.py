"""DuckDB reference SQL for the pass coverage queries that have a fixed output schema."""

from formbook.queries.inputs_sql import PLAYER_WEEKS, PLAYS, expand_template

_COVERAGE_KEY = "defense_coverage_type, defense_man_zone_type"
_CHARTED_PLAYS = f"(SELECT * FROM {PLAYS} WHERE defense_coverage_type IS NOT NULL AND defense_man_zone_type IS NOT NULL)"


def _role_vs_coverage_sql(role: str, metrics: str) -> str:
    return f"""
    SELECT {role}_player_id AS player_id, season, week, {_COVERAGE_KEY}, {metrics}
    FROM {_CHARTED_PLAYS} WHERE {role}_player_id IS NOT NULL GROUP BY ALL"""


def _unpivot_metrics_sql(role: str, metrics: str) -> str:
    template = f"""SELECT player_id, season, week, '{role}' AS role, '{role}_@' AS metric, {_COVERAGE_KEY}, {role}_@::DOUBLE AS value
        FROM {role}s"""
    return expand_template(template, metrics, " UNION ALL ")


RECEIVER_VS_COVERAGE = _role_vs_coverage_sql(
    "receiver",
    """count(*) AS receiver_targets, avg(yards_gained) AS receiver_yds_per_target,
    coalesce(sum(complete_pass), 0) / count(*) AS receiver_catch_rate""",
)

PASSER_VS_COVERAGE = _role_vs_coverage_sql(
    "passer",
    """count(*) AS passer_attempts, avg(yards_gained) AS passer_yds_per_att,
    coalesce(sum(complete_pass), 0) / count(*) AS passer_comp_rate,
    coalesce(sum(pass_touchdown), 0) AS passer_pass_tds, coalesce(sum(interception), 0) AS passer_interceptions""",
)

RUSHER_VS_COVERAGE = _role_vs_coverage_sql(
    "rusher",
    """count(*) AS rusher_carries, avg(yards_gained) AS rusher_yds_per_carry,
    coalesce(sum(rush_touchdown), 0) AS rusher_rush_tds""",
)

COVERAGE_SHARES = f"""
    SELECT season, week, defteam, {_COVERAGE_KEY}, defense_coverage_type || '_' || defense_man_zone_type AS coverage_key,
        count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY season, week, defteam) AS share
    FROM {_CHARTED_PLAYS} WHERE defteam IS NOT NULL GROUP BY season, week, defteam, {_COVERAGE_KEY}"""

COVERAGE_HISTORY = f"""
    WITH receivers AS MATERIALIZED ({RECEIVER_VS_COVERAGE}), passers AS MATERIALIZED ({PASSER_VS_COVERAGE}),
        rushers AS MATERIALIZED ({RUSHER_VS_COVERAGE})
    SELECT *,
        avg(value) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS last3,
        avg(value) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_to_date
    FROM (
        {_unpivot_metrics_sql("receiver", "targets yds_per_target catch_rate")}
        UNION ALL {_unpivot_metrics_sql("passer", "attempts yds_per_att comp_rate pass_tds interceptions")}
        UNION ALL {_unpivot_metrics_sql("rusher", "carries yds_per_carry rush_tds")})
    WINDOW series AS (PARTITION BY player_id, season, metric, {_COVERAGE_KEY} ORDER BY week)"""

RECEIVER_COVERAGE_MATCHUP = f"""
    WITH mixes AS (
        SELECT w.player_id, w.season, w.week, opponent_team, {_COVERAGE_KEY}, sum(plays) AS n
        FROM {PLAYER_WEEKS} w
        JOIN ({COVERAGE_SHARES}) d ON defteam = opponent_team AND d.season = w.season AND d.week < w.week
        GROUP BY ALL),
    records AS (
        SELECT w.player_id, w.season, w.week, {_COVERAGE_KEY}, avg(receiver_yds_per_target) AS y
        FROM {PLAYER_WEEKS} w
        JOIN ({RECEIVER_VS_COVERAGE}) r ON r.player_id = w.player_id AND r.season = w.season AND r.week < w.week
        GROUP BY ALL)
    SELECT player_id, season, week, opponent_team, count(y) AS pairs_used,
        sum(n * y) / sum(n) FILTER (y IS NOT NULL) AS expected_yds_per_target,
        sum(n) FILTER (y IS NOT NULL) / sum(n) AS covered_share
    FROM mixes LEFT JOIN records USING (player_id, season, week, {_COVERAGE_KEY})
    GROUP BY ALL HAVING count(y) > 0"""
