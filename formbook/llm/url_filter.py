"""URL filtering using allow/block rules, plus trust and distrust propagated from them over the host link graph.

Trust is personalized PageRank from the trusted hosts along links (TrustRank; Gyöngyi et al., 2004). Distrust is the
same from the blocked hosts along reversed links (Krishnan and Raj, 2006), because a host controls its outbound links
but not its inbound ones. Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from formbook.llm.frames import make_temp_column_names
from formbook.operators.merge import with_lookup
from formbook.sources.scratch import checkpoint

ALLOW, BLOCK = "allow", "block"

EDGES_PER_TASK = 250_000
"""The host graph is far smaller than the page data, so it is partitioned by its own size, not the session default."""

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation and the threshold for blocking a host.

    Each seed contributes one unit of score, so the threshold is independent of graph size. A host is blocked
    if its distrust is at least ``min_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.01


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to ``/``, ``?`` or ``#``; empty if there is none."""
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule (null if none matches).

    Block rules take precedence over allow rules of the same length.
    """
    host = col("host")
    path = col("path")
    url = col(url_column)
    rule_names, verdicts = [], []
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_names.append(when(matches, str(rule)))
        verdicts.append(when(matches, rule.verdict))
    null_string = lit(None).cast("string")
    parsed_df = pages_df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    )
    return parsed_df.withColumns(
        {
            "rule": coalesce(*rule_names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def extract_linked_hosts(html: Column) -> Column:
    """Extract the distinct hosts from a page's anchor tags, without normalizing them."""
    return array_distinct(regexp_extract_all(html, lit(_LINKED_HOST_PATTERN), 1))


def extract_host_links(
    pages_df: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the ``source`` and ``target`` hosts of each page's links. Relative links are same-host and are skipped."""
    targets = extract_linked_hosts(col(html_column))
    links_df = pages_df.select(
        extract_host(col(url_column)).alias("source"), explode(targets).alias("target")
    )
    return links_df.withColumn("target", _lower_ascii(col("target")))


def seeds_from_rules(verdicts_df: DataFrame) -> DataFrame:
    """Return ``host`` and ``trusted`` by majority vote of each host's rule-matched URLs. Tied hosts are dropped."""
    votes_by_host = verdicts_df.filter(col("verdict").isNotNull()).groupBy("host")
    margins_df = votes_by_host.agg(
        F.sum(when(col("verdict") == ALLOW, 1).otherwise(-1)).alias("margin")
    )
    return margins_df.filter(col("margin") != 0).select(
        "host", (col("margin") > 0).alias("trusted")
    )


def _build_transition_weights(links_df: DataFrame, damping: float) -> DataFrame:
    """Compute the fraction of a host's score that each neighbour receives per iteration.

    Trust follows forward edges and distrust follows reverse edges.
    """
    source, target = col("source"), col("target")
    edges_df = (
        links_df.select(source, target)
        .filter((source != target) & (source != "") & (target != ""))
        .distinct()
    )
    forward_edge = struct(
        lit(True).alias("trusted"), source.alias("host"), target.alias("heir")
    )
    reverse_edge = struct(
        lit(False).alias("trusted"), target.alias("host"), source.alias("heir")
    )
    bidirectional_df = checkpoint(edges_df).select(
        inline(array(forward_edge, reverse_edge))
    )
    weights_df = bidirectional_df.groupBy("trusted", "host").agg(
        (damping / count("*")).alias("share")
    )
    return checkpoint(with_lookup(bidirectional_df, weights_df, ["trusted", "host"]))


def compute_host_reputation(
    links_df: DataFrame,
    seeds_df: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Compute ``trust``, ``distrust`` and ``blocked`` for every ``host`` that receives score from a seed.

    ``links_df`` has ``source`` and ``target`` hosts, and ``seeds_df`` has ``host`` and ``trusted``. Both are
    deduplicated; self-links and rows with a null or empty host are ignored. Dangling hosts propagate no score.
    Each iteration is one join, where adaptive query execution handles skew from hub hosts, and one sum with
    partial aggregation before the shuffle.
    """
    join_keys = ["trusted", "host"]
    transitions_df = _build_transition_weights(links_df, settings.damping)
    distinct_seeds_df = (
        seeds_df.select(*join_keys).dropna().filter(col("host") != "").distinct()
    )
    restarts_df = checkpoint(
        distinct_seeds_df.withColumn("score", lit(1.0 - settings.damping))
    )
    num_edges = transitions_df.count()
    num_partitions = max(
        math.ceil((num_edges + restarts_df.count()) / EDGES_PER_TASK), 1
    )
    transitions_df = checkpoint(transitions_df.repartition(num_partitions))
    scores_df = restarts_df = checkpoint(restarts_df.repartition(num_partitions))
    for _ in range(settings.steps if num_edges else 0):
        contributions_df = transitions_df.join(scores_df, join_keys).select(
            "trusted",
            col("heir").alias("host"),
            (col("score") * col("share")).alias("score"),
        )
        new_scores_df = (
            contributions_df.unionByName(restarts_df)
            .coalesce(num_partitions)
            .groupBy(*join_keys)
            .agg(F.sum("score").alias("score"))
        )
        scores_df = checkpoint(new_scores_df.coalesce(num_partitions))

    # Round so that floating-point summation order can't break a tie between trust and distrust.
    trust, distrust = (
        F.round(
            F.sum(when(col("trusted") == is_trusted, col("score")).otherwise(0.0)), 12
        )
        for is_trusted in (True, False)
    )
    blocked = (distrust >= settings.min_distrust) & (distrust > trust)
    return scores_df.groupBy("host").agg(
        trust.alias("trust"), distrust.alias("distrust"), blocked.alias("blocked")
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    links_df: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
    extra_seeds_df: DataFrame | None = None,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust`` to every row.

    A URL takes the verdict of its matching rule, falling back to its host's reputation. Seeds are derived from
    the rule matches and combined with ``extra_seeds_df``, such as a blocklist of any size.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed, as is any host that has no score
    or has equal trust and distrust. Duplicate rows are preserved, and each counts towards its host's seed vote.
    Existing columns with the output names are overwritten, and empty input produces empty output.
    """
    verdicts_df = apply_url_rules(pages_df, rules, url_column)
    seeds_df = seeds_from_rules(verdicts_df)
    if extra_seeds_df is not None:
        seeds_df = seeds_df.unionByName(extra_seeds_df.select("host", "trusted"))
    (reputation_column,) = make_temp_column_names("standing")
    reputation_df = compute_host_reputation(links_df, seeds_df, settings)
    lookup_df = reputation_df.select(
        "host", struct("trust", "distrust", "blocked").alias(reputation_column)
    )
    scored_df = with_lookup(verdicts_df, lookup_df, ["host"])
    verdict = coalesce(
        "verdict", when(col(reputation_column).blocked, BLOCK).otherwise(ALLOW)
    )
    score_columns = {
        name: coalesce(col(reputation_column)[name], lit(0.0))
        for name in ("trust", "distrust")
    }
    return scored_df.withColumns({"verdict": verdict, **score_columns}).drop(
        reputation_column
    )
