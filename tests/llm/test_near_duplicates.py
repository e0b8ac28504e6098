"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import minhash, near_duplicates
from formbook.llm.components import connected_components
from formbook.llm.minhash import TensoredBanding, iter_weighted_overlaps
from formbook.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from formbook.llm.queries import near_duplicate_documents
from formbook.llm.queries_sql import NEAR_DUPLICATE_DOCUMENTS
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    run_corpus_sql,
    documents,
    random_words,
    plain_shingles,
    random_text,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def make_near_duplicate_texts(num_texts, seed):
    """Generate texts that each differ from an earlier one by one or two words, giving similarities around 0.8."""
    rng = random.Random(seed)
    variants = [random_words(90, seed)]
    while len(variants) < num_texts:
        variants.append(list(rng.choice(variants)))
        for _ in range(rng.randint(1, 2)):
            variants[-1][rng.randrange(90)] = f"new{rng.random()}"
    return [" ".join(words) for words in variants]


def test_half_key_collision_rate_and_independence_match_theory():
    hashes = np.random.default_rng(0).integers(0, 2**64, (4000, 100), np.uint64)
    banding = TensoredBanding()
    offsets = 75 * np.arange(4001)
    matches = banding.half_keys(hashes[:, :75].ravel(), offsets) == banding.half_keys(
        hashes[:, 25:].ravel(), offsets
    )
    assert matches.mean() == pytest.approx(0.5**banding.rows, rel=0.05)
    assert (matches.sum(axis=1) < 2).mean() == pytest.approx(
        banding.miss_probability(0.5), rel=0.1
    )
    assert banding.miss_probability(0.8) < 2e-5


def test_overlaps_are_exact_across_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 500)
    rng = random.Random(1)
    token_sets = [
        {*rng.sample(range(-9, 0), 4), *rng.sample(range(900), i % 20)}
        for i in range(120)
    ]
    weighted = [
        [{"token": token, "weight": token % 7 + 1} for token in tokens]
        for tokens in token_sets
    ]
    expected = [
        [sum(token % 7 + 1 for token in left & right) for right in token_sets[50:]]
        for left in token_sets[:50]
    ]
    chunks = [
        overlaps
        for _, overlaps in iter_weighted_overlaps(
            pa.array(weighted[:50]), pa.array(weighted[50:])
        )
    ]
    assert len(chunks) > 1 and np.vstack(chunks).tolist() == expected


def test_connected_components_handles_path_and_star_graphs_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (900, 901),
        (901, 900),
    ]
    edges_df = session.createDataFrame(
        [*edges, (7, 7), (8, None)], "one long, other long"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(edges_df, max_tasks=3, edges_per_step=16).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "rule",
    [
        NearDuplicateConfig(),
        NearDuplicateConfig(percent=85, first_tries=0, block_tokens=1000),
    ],
    ids=["default", "tiles"],
)
def test_groups_match_all_pairs_reference(spark, rule):
    long_doc = random_words(60_000, 7)
    boundary_doc = random_words(104, 8)
    threshold_cases = [
        boundary_doc,
        boundary_doc[: rule.percent + 4],
        boundary_doc[101 - rule.percent :],
    ]
    texts = [
        " ".join(words)
        for words in (long_doc, long_doc[:58_000], long_doc[:30_000], *threshold_cases)
    ]
    texts += [*make_near_duplicate_texts(150, 1), *make_near_duplicate_texts(30, 2)]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords ",
        "É",
        "é",
        "la " * 5,
        "la " * 50,
        *[random_text(40, 9)] * 100,
    ]
    ids = random.Random(3).sample(range(-500, 500), len(texts))
    shingles = dict(zip(ids, map(plain_shingles, texts)))

    def is_near_duplicate(left_id, right_id):
        overlap = len(shingles[left_id] & shingles[right_id])
        return (
            100 * overlap
            >= rule.percent
            * (len(shingles[left_id]) + len(shingles[right_id]) - overlap)
            > 0
        )

    edges = [pair for pair in combinations(ids, 2) if is_near_duplicate(*pair)]
    expected = [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in reference_connected_components(ids, edges).items()
    ]
    assert sorted(
        find_near_duplicate_groups(documents(spark, texts, ids), rule).collect()
    ) == sorted(expected)


def test_skewed_group_and_shared_passage_skip_all_pairs_comparison(spark, monkeypatch):
    unresolved_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(unresolved_df, *args):
        unresolved_counts.append(unresolved_df.count())
        return original_tiles(unresolved_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    near_copies = [f"{random_text(200, 1)} stamp{i}" for i in range(400)]
    shared_prefix_texts = [
        f"{random_text(100, 2)} {random_text(20, 10 + i)}" for i in range(400)
    ]
    groups = (
        find_near_duplicate_groups(documents(spark, near_copies + shared_prefix_texts))
        .orderBy("doc_id")
        .toPandas()
    )
    assert groups.component_id.tolist() == [0] * 400 + list(
        range(400, 800)
    ) and unresolved_counts == [0]


def test_templated_texts_shuffle_few_tokens_without_missing_matches(spark, monkeypatch):
    shuffled_token_counts = []
    original_tile_links = near_duplicates._tile_links

    def spy_tile_links(tiles_df, config):
        shuffled_token_counts.append(
            tiles_df.selectExpr("sum(size(tokens))").first()[0]
        )
        return original_tile_links(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_tile_links", spy_tile_links)
    slot_values = np.random.default_rng(1).integers(20, size=(3000, 10))
    template = [random_text(19, slot) for slot in range(11)]
    texts = [
        " ".join(f"{prefix} value{value}" for prefix, value in zip(template, row))
        + " a b c d"
        for row in slot_values
    ]
    num_differing = 5 * (slot_values[:, None] != slot_values).sum(axis=2)
    edges = list(
        zip(
            *np.nonzero(
                np.triu(100 * (200 - num_differing) >= 80 * (200 + num_differing), 1)
            )
        )
    )
    groups = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert edges and {
        row.doc_id: row.component_id for row in groups
    } == reference_connected_components(range(3000), edges)
    assert 0 < shuffled_token_counts[0] <= 2 * 11 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = random_text(60, 1)
    text_b = random_text(60, 2)
    texts = [text_a, text_a, f"{text_a} more", text_a, text_a, text_b, None, None]
    ids = [3, 3, 4, None, None, 5, 6, 7]
    deduped_df = drop_near_duplicates(
        documents(spark, texts, ids, kept=list("aabccdef"), count=list("aabccdef"))
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "count"]
    assert sorted(row.kept for row in deduped_df.collect()) == list("accdef")


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, medium_dir):
    assert_same_rows(
        near_duplicate_documents(spark, medium_dir),
        run_corpus_sql(NEAR_DUPLICATE_DOCUMENTS, medium_dir),
    )
