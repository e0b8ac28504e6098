"""DuckDB SQL for the queries that prepare model inputs. Fitted models have no SQL equivalent."""

from formbook.queries.betting_sql import MARKETS, implied_probability_sql
from formbook.queries.inputs_sql import (
    GAME_FEED,
    GAMES,
    expand_template,
    latest_by_key_sql,
)
from formbook.queries.teams_sql import GAME_OUTCOMES, MATCHUP_TABLE

_FORM_FEATURES = expand_template(
    "home_rolling_@_games away_rolling_@_games", "3 5 8", " "
)
_CONTEXT_FEATURES = f"""home_team_rest away_team_rest
    {expand_template("home_team_rolling_fantasy_points_@_weeks away_team_rolling_fantasy_points_@_weeks", "3 5 8", " ")}
    temperature wind precipitation"""
_ODDS_FEATURES = expand_template(
    "home_team_@ away_team_@", "moneyline spread_line spread_odds", " "
)
_DERIVED_FEATURES = """home_off_vs_away_def_epa_diff away_off_vs_home_def_epa_diff home_implied_moneyline_prob
    away_implied_moneyline_prob home_implied_spread_prob away_implied_spread_prob"""
_ROLLING_DIFF_TEMPLATE = "[home_rolling_@_games[i] - away_rolling_@_games[i] FOR i IN range(9, 16)] AS rolling_diff_@_games"
_INTERACTION_INPUTS = expand_template(
    "home_@, away_@",
    "team_spread_line implied_moneyline_prob rolling_8_games[8] rolling_8_games[6]",
)
_INTERACTION_TERMS = ", ".join(
    f"x[{i}] * x[{j}]" for i in range(1, 9) for j in range(i, 9)
)

# In each team's array of 15 rolling means (1-based), 6 is turnover differential, 7 is offensive EPA and 8 is EPA allowed.
MODEL_FEATURE_MATRIX = f"""
    WITH filled AS (
        SELECT game_id, o.season, o.week, o.home_win, total_over_label, home_cover_spread, {expand_template("@", _FORM_FEATURES)},
            {expand_template("coalesce(@, 0)::DOUBLE AS @", _CONTEXT_FEATURES)},
            home_rolling_5_games[7] - away_rolling_5_games[8] AS home_off_vs_away_def_epa_diff,
            away_rolling_5_games[7] - home_rolling_5_games[8] AS away_off_vs_home_def_epa_diff,
            {expand_template("coalesce(@, 0) AS @", _ODDS_FEATURES)},
            {expand_template(f"coalesce({implied_probability_sql('@_team_moneyline')}, 0) AS @_implied_moneyline_prob", "home away")},
            {expand_template(f"coalesce({implied_probability_sql('@_team_spread_odds')}, 0) AS @_implied_spread_prob", "home away")},
            {expand_template(_ROLLING_DIFF_TEMPLATE, "3 5 8")}
        FROM ({MATCHUP_TABLE}) JOIN ({GAME_OUTCOMES}) o USING (game_id))
    SELECT * EXCLUDE (x), [{_INTERACTION_TERMS}] AS products FROM (SELECT *, [{_INTERACTION_INPUTS}] AS x FROM filled)"""

WALK_FORWARD_FOLDS = f"""
    SELECT target, tested::INT AS test_season, count(*) FILTER (season < tested) AS train_rows,
        count(*) FILTER (season < tested AND label = 1) AS train_positives,
        count(*) FILTER (season < tested AND label = 0) AS train_negatives,
        count(*) FILTER (season = tested AND week <= 18) AS test_rows,
        if(train_positives = 0, 1, train_negatives / train_positives) AS positive_weight
    FROM {MARKETS} JOIN range(2009, 2025) seasons(tested) ON season <= tested
    WHERE label IS NOT NULL GROUP BY target, tested HAVING train_rows > 0 AND test_rows > 0"""

_ARRAY_FEATURES = f"{_FORM_FEATURES} rolling_diff_3_games rolling_diff_5_games rolling_diff_8_games products"
_SCALAR_FEATURES = f"{_CONTEXT_FEATURES} {_ODDS_FEATURES} {_DERIVED_FEATURES}"
FOLD_STANDARDIZED_FEATURES = f"""
    WITH labelled AS MATERIALIZED (
        SELECT * EXCLUDE (home_win, total_over_label) RENAME (home_cover_spread AS label)
        FROM ({MODEL_FEATURE_MATRIX}) WHERE home_cover_spread IS NOT NULL),
    cells AS MATERIALIZED (
        SELECT game_id, season, week, feature, generate_subscripts(elements, 1) AS place, unnest(elements) AS x FROM (
            {expand_template("SELECT game_id, season, week, '@' AS feature, @ AS elements FROM labelled", _ARRAY_FEATURES, " UNION ALL ")}
            UNION ALL {expand_template("SELECT game_id, season, week, '@', [@] FROM labelled", _SCALAR_FEATURES, " UNION ALL ")})),
    scalers AS (
        SELECT tested AS season, feature, place, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
        FROM cells JOIN range(2009, 2025) seasons(tested) ON cells.season < tested GROUP BY ALL),
    scores AS (
        SELECT game_id, map(list(feature), list(elements)) AS z FROM (
            SELECT game_id, feature, list((x - centre) / spread ORDER BY place) AS elements
            FROM cells JOIN scalers USING (season, feature, place) WHERE week <= 18 GROUP BY game_id, feature)
        GROUP BY game_id)
    SELECT labelled.* REPLACE ({expand_template("z['@'] AS @", _ARRAY_FEATURES)}, {expand_template("z['@'][1] AS @", _SCALAR_FEATURES)})
    FROM labelled JOIN scores USING (game_id)"""

# Feature names are omitted; the tests compare all other columns.
_ALL_FEATURES = f"""flatten([{expand_template("@", _FORM_FEATURES)}, [{expand_template("@", _CONTEXT_FEATURES)}, home_off_vs_away_def_epa_diff,
    away_off_vs_home_def_epa_diff, {expand_template("@", _ODDS_FEATURES)},
    {expand_template("home_implied_@_prob, away_implied_@_prob", "moneyline spread")}],
    {expand_template("rolling_diff_@_games", "3 5 8")}, products])"""
_STATISTICS_TEMPLATE = """count(*) AS @games, avg(x) AS @mean, stddev_pop(x) AS @deviation,
    avg((abs(x) <= 1e-9)::INT) AS @zero_share"""
FEATURE_DRIFT_BY_INDEX = f"""
    WITH cells AS MATERIALIZED (
        SELECT season, feature_index, if(isfinite(x), x, 0) AS x FROM (
            SELECT season, generate_subscripts(features, 1)::INT AS feature_index, unnest(features) AS x
            FROM (SELECT season, {_ALL_FEATURES} AS features FROM ({MODEL_FEATURE_MATRIX})))),
    own AS (SELECT season, feature_index, {_STATISTICS_TEMPLATE.replace("@", "")} FROM cells GROUP BY ALL),
    earlier AS (
        SELECT later.season, feature_index, {_STATISTICS_TEMPLATE.replace("@", "prior_")}
        FROM cells JOIN (SELECT DISTINCT season FROM cells) later ON cells.season < later.season GROUP BY ALL)
    SELECT *, if(prior_deviation < 1e-6, NULL, (mean - prior_mean) / prior_deviation) AS shift
    FROM own JOIN earlier USING (season, feature_index)"""

_SPREAD_COVER_LABEL = "(nullif(home_score - away_score + spread_line, 0) > 0)::INT"
CORRECTED_SPREAD_RESULTS = f"""
    WITH stored AS (SELECT game_id, season, week, {_SPREAD_COVER_LABEL} AS label FROM {GAMES}),
        fed AS (SELECT game_id, season, week, {_SPREAD_COVER_LABEL} AS label FROM {latest_by_key_sql(GAME_FEED, "game_id")}),
        corrected AS (FROM fed UNION ALL FROM stored ANTI JOIN fed USING (game_id))
    SELECT corrected.*, corrected.label IS DISTINCT FROM stored.label AS is_new
    FROM corrected LEFT JOIN stored USING (game_id) WHERE corrected.label IS NOT NULL"""
