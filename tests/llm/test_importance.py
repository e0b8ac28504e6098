"""Test importance resampling against a reference implementation that sorts all documents."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from formbook.llm import importance
from formbook.llm.importance import (
    ResamplingConfig,
    compute_importance_ranks,
    find_kth_smallest,
    resample,
)
from formbook.llm.ngram_buckets import hash_ngrams_to_buckets
from formbook.llm.queries import resampled_documents
from tests.llm.helpers import documents, random_text

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def hash_ngrams(text, config):
    words = tokenize(text)
    ngram_sizes = range(1, config.max_words + 1)
    ngrams = (
        words[start : start + n]
        for n in ngram_sizes
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]


def gumbel(doc_id, seed):
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def reference_ranks(ids, texts, target_texts, config=ResamplingConfig(), noise=gumbel):
    source_counts = Counter(
        bucket for text in texts for bucket in hash_ngrams(text, config)
    )
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text, config)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    rows = []
    for doc_id, text in zip(ids, texts):
        buckets = hash_ngrams(text, config)
        ratios = [
            (target_counts[b] + 1)
            * source_total
            / ((source_counts[b] + 1) * target_total)
            for b in buckets
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // max(
            len(ratios), 1
        )
        rows.append(
            [doc_id, len(ratios), weight, weight + noise(doc_id, config.seed), None]
        )
    eligible = [
        row for row, text in zip(rows, texts) if len(tokenize(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: config.percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def found(ranks_df):
    return Counter(map(tuple, ranks_df.select(*COLUMNS).collect()))


@given(st.lists(st.none() | st.text("aZ9 _\n\x00éİ漢😀", max_size=40), max_size=5))
def test_ngram_buckets_match_zlib_crc32(texts):
    texts = [*texts, f"short {'long' * 30} {'é' * 24} end"]
    buckets_by_size = list(hash_ngrams_to_buckets(pa.array(texts, pa.string()), 3, 997))
    for i, text in enumerate(texts):
        actual = [
            bucket
            for buckets, offsets in buckets_by_size
            for bucket in buckets[offsets[i] : offsets[i + 1]]
        ]
        assert actual == hash_ngrams(text, ResamplingConfig(max_words=3, buckets=997))


def test_query_matches_reference(spark, medium_dir):
    docs, benchmark = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    assert found(resampled_documents(spark, medium_dir)) == reference_ranks(
        docs["doc_id"], docs["text"], benchmark["text"]
    )


@pytest.mark.parametrize(
    "target",
    [[], [None, "", random_text(50, 1), random_text(50, 1)]],
    ids=["no target", "odd target"],
)
def test_edge_cases_match_reference(spark, target):
    texts = [
        None,
        "",
        "?!",
        "one",
        random_text(150_000, 0),
        "x" * 100_000,
        *[random_text(30, 1)] * 9,
        random_text(30, 2),
        random_text(30, 3),
    ]
    ids = [0, 1, 2, 3, -(2**63), 5, *[6] * 9, None, 2**63 - 2]
    docs_df = documents(
        spark, texts, ids, score=texts, rank=texts, own=texts
    ).repartition(3)
    config = ResamplingConfig(percent=50)
    ranks_df = compute_importance_ranks(docs_df, documents(spark, target), config)
    assert found(ranks_df) == reference_ranks(ids, texts, target, config)


def test_large_tie_at_cutoff_is_broken_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(importance, "_gumbel_noise", lambda *_: lit(0))
    texts = [
        *[random_text(25, 0)] * 200,
        *(random_text(25, seed) for seed in range(1, 21)),
    ]
    ids = [(i * 7919) % 1009 * 10**15 - 10**17 for i in range(len(texts))]
    ranks_df = compute_importance_ranks(
        documents(spark, texts, ids).repartition(5), documents(spark, texts[-10:])
    )
    assert found(ranks_df) == reference_ranks(
        ids, texts, texts[-10:], noise=lambda *_: 0
    )


def test_bisection_finds_every_order_statistic(spark):
    values = [-(2**63), -5, -5, 0, 7, 2**63 - 1]
    df = spark.createDataFrame(pa.table({"value": values}))
    for k, value in enumerate(values, 1):
        assert find_kth_smallest(df, col("value"), k) == (value, values.index(value))


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    texts = [
        random_text(40, seed, "ab" if seed % 4 == 0 else "yz") for seed in range(200)
    ]
    target_df = documents(spark, [random_text(20_000, 999, "ab")])
    sampled = resample(documents(spark, texts, rank=texts), target_df).toPandas()
    assert (
        list(sampled.columns) == ["doc_id", "text", "rank"]
        and (sampled.text == sampled["rank"]).all()
    )
    assert len(sampled) == 50 and (sampled.doc_id % 4 == 0).mean() > 2 * 0.25


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert (
        compute_importance_ranks(
            documents(spark, []), documents(spark, ["a b"])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="percent"):
        ResamplingConfig(percent=101)
