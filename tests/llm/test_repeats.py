"""Tests for duplicate substring detection against a brute-force count of all byte windows."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from formbook.llm.queries import repeated_passages
from formbook.llm.repeats import (
    RepeatSearchConfig,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from formbook.llm.stretches import TextSegmenter
from formbook.llm.suffix_sort import ByteStrings, with_common_prefix_lengths
from tests.llm.helpers import documents, random_text


def reference_repeat_spans(texts, window_size):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + window_size]
        for data in encoded
        for start in range(len(data) - window_size + 1)
    )
    spans = []
    for data in encoded:
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if counts[data[start : start + window_size]] > 1:
                mask[start : start + window_size] = b"x" * window_size
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def collect_repeat_spans(spark, texts, config):
    rows = (
        find_duplicate_spans(documents(spark, texts).repartition(4), config)
        .select("doc_id", "repeats")
        .collect()
    )
    return [list(map(tuple, row.repeats)) for row in sorted(rows)]


def make_overlapping_texts(count, window_size, seed):
    """Build texts by concatenating random substrings of three sources, most of them close to ``window_size`` long."""
    rng = random.Random(seed)
    sources = [random_text(3 * window_size, seed + i, "abcdé") for i in range(3)]

    def random_substring():
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 3 * window_size)
        return source[
            start : start
            + rng.choice(
                [
                    window_size // 2,
                    window_size - 2,
                    window_size - 1,
                    window_size,
                    window_size + 1,
                    2 * window_size,
                ]
            )
        ]

    return [
        "".join(
            random_substring() + random_text(rng.randrange(3), rng.random())
            for _ in range(3)
        )
        for _ in range(count)
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"seven b"]), max_size=9).map(
            b"".join
        ),
        max_size=30,
    )
)
def test_multikey_quicksort_order_and_common_prefix_lengths(values):
    strings = ByteStrings(pa.array(values, pa.binary()))
    order = strings.sorted_rows()
    assert [values[row] for row in order] == sorted(values)
    prefix_lengths = strings.common_prefixes(order[:-1], order[1:])
    assert list(prefix_lengths) == [
        len(commonprefix(pair)) for pair in pairwise(sorted(values))
    ]


@pytest.mark.parametrize("buckets", [7, 100])
def test_adjacent_suffixes_are_compared_across_bucket_boundaries(spark, buckets):
    values = [
        *(word.encode() for word in random_text(40, 1, "ab").split()),
        *[b"abab"] * 20,
        b"",
    ]
    suffixes_df = spark.createDataFrame(
        pa.table({"id": range(len(values)), "suffix": values})
    )
    actual = [
        (values[row.id], row.before, row.after)
        for row in with_common_prefix_lengths(suffixes_df, buckets).collect()
    ]
    prefix_lengths = [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(values))),
        0,
    ]
    assert Counter(actual) == Counter(
        zip(sorted(values), prefix_lengths, prefix_lengths[1:])
    )


def test_segments_cover_every_window_once_and_periodic_text_yields_few_segments():
    texts = [
        random_text(9_000, 1),
        None,
        "short",
        "0" * 200_000,
        "ha " * 50_000,
        "x" * 400,
        random_text(9_000, 1),
    ]
    segments_per_text = TextSegmenter(400, 100)(pa.array(texts)).to_pylist()
    for text, segments in zip(texts, segments_per_text):
        ends = [
            0,
            *(
                segment["start"] + segment["windows"] + segment["echo"]
                for segment in segments
            ),
        ]
        assert ends == [
            *(segment["start"] for segment in segments),
            max(len(text or "") - 399, 0),
        ]
    assert (
        segments_per_text[0] == segments_per_text[-1]
        and len(segments_per_text[0]) < len(texts[0]) / 100
    )
    assert len(segments_per_text[3]) + len(segments_per_text[4]) < 100


@pytest.mark.parametrize(("size", "count"), [(5, 25), (24, 25), (400, 25)])
def test_spans_match_brute_force_on_overlapping_substrings(spark, size, count):
    texts = make_overlapping_texts(count, size, seed=size)
    expected = reference_repeat_spans(texts, size)
    assert (
        0
        < sum(end - start for spans in expected for start, end in spans)
        < len("".join(texts).encode())
    )
    assert (
        collect_repeat_spans(
            spark, texts, RepeatSearchConfig(size, bucket_bytes=100 * size)
        )
        == expected
    )


def test_spans_match_brute_force_on_periodic_skewed_and_long_texts(spark):
    passage = random_text(20, 1)
    long_text = random_text(12_000, 2)
    rng = random.Random(3)
    periodic = [
        "0" * 64,
        "1" * 65,
        f"a{'xyz' * 20_000}b",
        f"{'xyz' * 21}x",
        "ab" * 40 + "c" + "ab" * 31,
        "q" * 63,
    ]
    noise = ["".join(rng.choices("01", weights=[30, 1], k=400)) for _ in range(10)]
    skewed = [
        f"{random_text(seed % 9, seed)} {passage} {random_text(seed % 7, -seed)}"
        for seed in range(300)
    ]
    texts = [
        *periodic,
        *noise,
        *skewed,
        long_text,
        f"{long_text[5:40_000]}#{long_text[40_001:]}",
        random_text(500, 4),
    ]
    assert collect_repeat_spans(
        spark, texts, RepeatSearchConfig(64, bucket_bytes=1 << 15)
    ) == reference_repeat_spans(texts, 64)


def test_query_matches_brute_force(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pydict()
    expected = []
    for doc_id, text, spans in zip(
        docs["doc_id"], docs["text"], reference_repeat_spans(docs["text"], 400)
    ):
        data, offsets = text.encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert sorted(map(tuple, repeated_passages(spark, small_dir).collect())) == sorted(
        expected
    )


def test_removal_respects_utf8_boundaries_and_handles_edge_case_rows(spark):
    # In UTF-8, é and ũ share their second byte, and é and è share their first byte.
    texts = [
        "aé, shared words, é1",
        "bũ, shared words, è2",
        None,
        "",
        "tiny",
        "tiny",
        "a whole row",
        "a whole row",
    ]
    docs_df = documents(
        spark, texts, [None] * len(texts), key=texts, spans=texts, start=texts
    ).repartition(2)
    result_df = remove_duplicate_spans(docs_df, RepeatSearchConfig(8))
    assert result_df.columns == docs_df.columns
    expected_texts = ["a1", "b2", None, "", "tiny", "tiny", "", ""]
    assert Counter((row.key, row.text) for row in result_df.collect()) == Counter(
        zip(texts, expected_texts)
    )


def test_empty_input_returns_no_rows_and_single_byte_window_is_rejected(spark):
    assert find_duplicate_spans(documents(spark, [], repeats=[])).collect() == []
    with pytest.raises(ValueError, match="2 bytes"):
        RepeatSearchConfig(1)
