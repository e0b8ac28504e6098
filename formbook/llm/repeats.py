"""Exact substring deduplication across a corpus (Lee et al., 2022), using a sparse suffix array.

In sorted order, the longest duplicate starting at a suffix is its longest common prefix with a neighbour. Shuffling
every suffix would multiply the corpus size by the match length, so only a subset is sorted, without missing matches:

1. Texts are split into segments of windows that share an anchor (minimizer). A segment with a unique anchor contains
   no duplicate window.
2. Every other segment emits the suffix at its start, truncated at the end of its last window.
3. A duplicate can also start inside a segment, where the bytes before two equal anchors (their heads) first differ.
   Sorting the reversed heads finds all such positions, and the suffixes there are emitted too.

To see why this is complete, extend two equal windows to the left until their texts differ or either segment starts.
Both suffixes at that point are emitted and reach the end of the windows, so sorting finds a match that covers them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    lpad,
    octet_length,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from formbook.llm.frames import (
    broadcast_if_small,
    let,
    map_texts,
    make_temp_column_names,
    text_hash_key,
)
from formbook.llm.sieve import might_contain, build_bloom_filter
from formbook.llm.stretches import SEGMENTS_TYPE, TextSegmenter
from formbook.llm.suffix_sort import with_common_prefix_lengths
from formbook.llm.words import LARGE_SLICE_BYTES
from formbook.operators.merge import union_by_name, with_lookup
from formbook.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BYTES = 8


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Settings for the duplicate substring search.

    A byte is a duplicate if it lies in a substring of ``min_bytes`` bytes that also occurs at another position.
    ``bucket_bytes`` is roughly how much data one task sorts in memory. It doesn't affect the result.
    """

    min_bytes: int = 400
    bucket_bytes: int = 1 << 25

    def __post_init__(self) -> None:
        if self.min_bytes < 2:
            raise ValueError("a repeat has at least 2 bytes")

    @property
    def anchor_bytes(self) -> int:
        """The anchor length: long enough to make chance matches rare, and short enough to keep segments long."""
        return math.ceil(self.min_bytes / 4)


def _sort_suffixes(suffixes: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Run ``with_common_prefix_lengths`` with a bucket count derived from the number of suffixes."""
    min_buckets = math.ceil(
        suffixes.count() * 2 * config.min_bytes / config.bucket_bytes
    )
    return with_common_prefix_lengths(
        suffixes,
        max(min_buckets, suffixes.sparkSession.sparkContext.defaultParallelism),
    )


def _collect_by_text_key(
    df: DataFrame, output_column: str, key_column: str = "key"
) -> tuple[DataFrame, Column]:
    """Collect each text key's distinct values into a sorted array, and build a Bloom filter predicate on the keys.

    Texts that fail the predicate have no match, so they don't need to be shuffled for the join with the arrays.
    """
    values = struct(*(column for column in df.columns if column != "key"))
    by_key = df.groupBy(col("key").alias(key_column))
    collected = materialize(
        by_key.agg(sort_array(collect_set(values)).alias(output_column)), "lists"
    )
    return collected, might_contain(
        build_bloom_filter(collected, xxhash64(key_column)), xxhash64(key_column)
    )


def _find_candidate_spans(segments: DataFrame) -> DataFrame:
    """Return segments whose anchor occurs at multiple positions. ``branches`` is true if the heads there differ."""
    position_hash = xxhash64("key", col("start") + col("head"))
    anchors = segments.groupBy("anchor").agg(
        (F.min(position_hash) < F.max(position_hash)).alias("recurs"),
        (F.min("head_hash") < F.max("head_hash")).alias("branches"),
    )
    return segments.join(
        broadcast_if_small(anchors.filter("recurs").drop("recurs")), "anchor"
    ).drop("head_hash")


def _with_span_bytes(
    candidates: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Deduplicate the candidate segments and add their content as a ``bytes`` column."""
    segments_by_key, might_match = _collect_by_text_key(candidates, "stretches")
    joined = (
        texts.filter(might_match).dropDuplicates(["key"]).join(segments_by_key, "key")
    )

    def extract_bytes(data: Column) -> Column:
        return transform(
            "stretches",
            lambda seg: substring(data, seg.start + 1, seg.windows + min_bytes - 1),
        )

    with_bytes = joined.withColumn(
        "bytes", let(col("text").cast("binary"), extract_bytes)
    )
    exploded = with_bytes.select("key", inline(arrays_zip("stretches", "bytes")))
    return materialize(exploded.select("key", "stretches.*", "bytes"), "suspects")


def _extract_inner_suffixes(
    branching_segments: DataFrame, config: RepeatSearchConfig
) -> DataFrame:
    """Return the suffixes inside segments where a match with another segment with the same anchor may start.

    Identical segments already match each other from their starts, so one representative of them is enough.
    """
    distinct = branching_segments.groupBy("anchor", "head", "windows", "bytes").agg(
        F.min(struct("key", "start")).alias("one")
    )
    distinct = materialize(
        distinct.select("one.*", "anchor", "head", "windows", "bytes"), "heads"
    )
    # Reversing the hex digits reverses the bytes. It also swaps each byte's nibbles, which preserves equality.
    reversed_head = reverse(F.hex(substring("bytes", 1, col("head"))))
    suffix = unhex(concat(lpad(F.hex("anchor"), 2 * _HASH_BYTES, "0"), reversed_head))
    heads = _sort_suffixes(distinct.withColumn("suffix", suffix), config)

    branch_depth = col("before") - _HASH_BYTES
    branch_depths = (
        heads.filter(branch_depth >= 0)
        .groupBy("anchor")
        .agg(collect_set(branch_depth).alias("forks"))
    )
    # No other segment matches further back than this, and the suffix at offset 0 is always emitted.
    min_offset = greatest(
        col("head") + _HASH_BYTES - greatest("before", "after"), lit(1)
    )
    offsets = F.filter(
        transform("forks", lambda depth: col("head") - depth),
        lambda offset: (offset >= min_offset) & (offset < col("windows")),
    )
    with_offsets = with_lookup(
        heads.filter(min_offset < col("windows")), branch_depths, ["anchor"]
    ).withColumn("offsets", offsets)
    with_offsets = materialize(
        with_offsets.filter(size("offsets") > 0).select(
            "key", "start", "bytes", "offsets"
        ),
        "forks",
    )
    return with_offsets.withColumn("offset", explode("offsets")).selectExpr(
        "key",
        "start + offset AS start",
        "0 AS echo",
        "substring(bytes, offset + 1) AS suffix",
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent matches into maximal byte spans."""
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = matches.withColumn("opens", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("opens").over(window)).groupBy(
        "key", "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _find_duplicate_spans(texts: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of the duplicate spans in texts of at least ``min_bytes`` bytes.

    Identical texts share a key, so their suffixes are sorted only once and the whole text is added as an extra match.
    """

    def make_segmenter() -> TextSegmenter:
        return TextSegmenter(config.min_bytes, config.anchor_bytes)

    segments = map_texts(col("text"), make_segmenter, SEGMENTS_TYPE, LARGE_SLICE_BYTES)
    segmented = materialize(
        texts.select(
            "key", octet_length("text").alias("size"), segments.alias("stretches")
        ),
        "stretches",
    )
    candidates = _with_span_bytes(
        _find_candidate_spans(segmented.select("key", inline("stretches"))),
        texts,
        config.min_bytes,
    )

    leading_suffixes = candidates.selectExpr("key", "start", "echo", "bytes AS suffix")
    suffixes = _sort_suffixes(
        leading_suffixes.union(
            _extract_inner_suffixes(candidates.filter("branches"), config)
        ),
        config,
    )
    match_length = greatest("before", "after")
    end = col("start") + match_length + col("echo")
    matches = suffixes.filter(match_length >= config.min_bytes).select(
        "key", "start", end.alias("end")
    )
    full_matches = (
        segmented.groupBy("key", "size")
        .count()
        .filter("count > 1")
        .selectExpr("key", "0 AS start", "size AS end")
    )
    return _merge_match_spans(matches.union(full_matches))


def find_duplicate_spans(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    text_column: str = "text",
    spans_column: str = "repeats",
) -> DataFrame:
    """Add a column with each text's maximal duplicate spans, as 0-based UTF-8 byte offsets ``start`` and ``end``.

    Every occurrence of a duplicate substring counts, including the first, those within one text and overlapping ones.
    Matches never cross text boundaries. They are determined by comparing bytes; hashes of 64 bits or more are used
    only to identify equal texts, equal heads and equal adjacent segments.

    Texts that are null, empty or shorter than ``min_bytes`` have no spans. Ids are ignored, so duplicate rows match
    each other. Other columns pass through; an existing ``spans_column`` is replaced. Empty input gives empty output.
    """
    temp_key, temp_spans = make_temp_column_names("key", "spans")
    text = col(text_column).cast("string")
    texts = docs.select(text_hash_key(text).alias("key"), text.alias("text"))
    spans = _find_duplicate_spans(
        texts.filter(octet_length("text") >= config.min_bytes), config
    )
    keyed, (spans_by_key, might_match) = docs.withColumn(
        temp_key, text_hash_key(text)
    ), _collect_by_text_key(spans, temp_spans, temp_key)
    with_spans = union_by_name(
        [
            with_lookup(keyed.filter(might_match), spans_by_key, [temp_key]),
            keyed.filter(~might_match),
        ]
    )
    return with_spans.withColumn(
        spans_column, coalesce(temp_spans, array().cast(SPANS_TYPE))
    ).drop(temp_key, temp_spans)


def _nearest_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``position`` in the given direction."""
    candidates = array(*(position + direction * step for step in range(4)))
    return get(
        F.filter(
            candidates,
            lambda offset: ~substring(data, offset + 1, 1).between(b"\x80", b"\xbf"),
        ),
        0,
    )


def remove_byte_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the text's bytes outside the sorted spans. ``whole_characters`` also drops partly covered characters."""

    def concat_gaps(data: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _nearest_char_boundary(data, start, 1)
                end = _nearest_char_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        gaps = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, length(data)),
            extract_gap,
        )
        return array_join(gaps, "").cast("binary")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(
        text.cast("binary")
    )


def remove_duplicate_spans(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Remove every character that overlaps a span found by ``find_duplicate_spans``. Null text stays null."""
    (temp_spans,) = make_temp_column_names("spans")
    deduplicated = remove_byte_spans(
        col(text_column).cast("string"), col(temp_spans), whole_characters=True
    ).cast("string")
    return (
        find_duplicate_spans(docs, config, text_column, temp_spans)
        .withColumn(text_column, deduplicated)
        .drop(temp_spans)
    )
