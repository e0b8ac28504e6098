"""Benchmark decontamination: find documents that contain benchmark items.

If the benchmark's index fits in one task, the benchmark is broadcast and no documents are shuffled. Larger benchmarks
are hash-partitioned into blocks. A single scan then finds the blocks that share a signature shingle with each text,
and only those pairs are compared. Both strategies return the same results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    regexp_count,
    size,
    sort_array,
    xxhash64,
)

from formbook.llm.frames import (
    Batches,
    map_batches,
    map_texts,
    make_temp_column_names,
    text_hash_key,
)
from formbook.llm.leak_finder import (
    LEAKS_TYPE,
    UNSPACED_SCRIPTS,
    LeakFinder,
    LeakSearchConfig,
    TokenizedTexts,
    iter_searchable_items,
)
from formbook.llm.sieve import build_bloom_filter, probe_bloom_filter
from formbook.llm.simhash import HammingIndex
from formbook.llm.words import SMALL_SLICE_BYTES, hash_ngrams, iter_text_slices
from formbook.operators.merge import with_lookup
from formbook.sources.scratch import materialize

BYTES_PER_BLOCK = 1 << 26
"""Approximate bytes of text that one task searches against one block of a large benchmark."""


def _compute_block_count(items: DataFrame, config: LeakSearchConfig) -> int:
    """Estimate the number of blocks needed to index the items from their total word count."""
    unspaced_chars = "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS)
    word_pattern = rf"[{unspaced_chars}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{unspaced_chars}]]+"
    num_words = (
        items.agg(F.sum(regexp_count("text", lit(word_pattern)))).first()[0] or 0
    )
    # An item has at most about one window per two words.
    return max(
        math.ceil(
            num_words
            / 2
            * HammingIndex.entries_per_fingerprint(config.radius)
            / config.index_entries
        ),
        1,
    )


def _select_signature_shingles(
    blocked_items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    """Return ``block``, ``width`` and ``shingle``. A text with none of a block's shingles can't match its items."""

    def extract_signatures(batches: Batches) -> Batches:
        for batch in batches:
            for item in iter_searchable_items(batch["text"], config):
                shingles = item.telltale_shingles(config.min_similarity).view(np.int64)
                block, width = (
                    pa.repeat(value, len(shingles))
                    for value in (batch["block"][item.row], item.width)
                )
                yield pa.record_batch(
                    {"block": block, "width": width, "shingle": shingles}
                )

    return materialize(
        map_batches(
            blocked_items, extract_signatures, "block long, width long, shingle long"
        ).distinct(),
        "telltales",
    )


def _route_texts_to_blocks(texts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return the ``key`` of each text that contains a signature shingle, and the ``blocks`` of those shingles."""
    bloom_filter = build_bloom_filter(signatures, col("shingle"))
    widths = [width for (width,) in signatures.select("width").distinct().collect()]

    def filter_shingles(batches: Batches) -> Batches:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], SMALL_SLICE_BYTES)
        ):
            tokens = TokenizedTexts(chunk["text"])
            for width in widths:
                shingles = hash_ngrams(tokens.hashes, width).view(np.int64)
                hit_indices = np.flatnonzero(
                    probe_bloom_filter(bloom_filter.value, shingles)
                )
                keys = chunk["key"].take(
                    np.searchsorted(tokens.bounds, hit_indices, "right") - 1
                )
                yield pa.record_batch({"key": keys, "shingle": shingles[hit_indices]})

    matches = map_batches(texts, filter_shingles, "key binary, shingle long").join(
        signatures, "shingle"
    )
    return materialize(
        matches.groupBy("key").agg(collect_set("block").alias("blocks")), "routes"
    )


def _find_leaks_in_blocks(
    texts: DataFrame, items: DataFrame, num_blocks: int, config: LeakSearchConfig
) -> DataFrame:
    """Return ``key`` and ``leaks`` for each distinct text with a leak. Skewed blocks are salted across tasks."""
    blocked_items = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    )
    routed = with_lookup(
        texts,
        _route_texts_to_blocks(
            texts, _select_signature_shingles(blocked_items, config)
        ),
        ["key"],
    ).filter("blocks IS NOT NULL")
    candidates = materialize(routed.dropDuplicates(["key"]), "suspects").selectExpr(
        "key", "text", "explode(blocks) AS block"
    )
    salt_counts = candidates.groupBy("block").agg(
        ceil(F.sum(octet_length("text")) / BYTES_PER_BLOCK).alias("shares")
    )
    salt_counts = broadcast(materialize(salt_counts, "loads"))
    salted_texts = candidates.join(salt_counts, "block").withColumn(
        "share", pmod(xxhash64("key"), "shares")
    )
    replicated_items = blocked_items.join(salt_counts, "block").withColumn(
        "share", explode(expr("sequence(0L, shares - 1)"))
    )

    def search_block(block_texts: pa.Table, block_items: pa.Table) -> pa.Table:
        finder = LeakFinder(block_items, config)
        batch = block_texts["text"].combine_chunks()
        leaks = [
            finder(batch[rows])
            for rows in (slice(0), *iter_text_slices(batch, SMALL_SLICE_BYTES))
        ]
        return pa.table({"key": block_texts["key"], "leaks": pa.concat_arrays(leaks)})

    group_keys = ["block", "share"]
    cogrouped = (
        salted_texts.drop("shares")
        .groupBy(*group_keys)
        .cogroup(replicated_items.drop("shares").groupBy(*group_keys))
    )
    matches = cogrouped.applyInArrow(
        search_block, f"key binary, leaks {LEAKS_TYPE}"
    ).filter(size("leaks") > 0)
    return materialize(
        matches.groupBy("key").agg(flatten(collect_list("leaks")).alias("leaks")),
        "leaks",
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
    leaks_column: str = "leaks",
) -> DataFrame:
    """Add an array column of the benchmark items found in each document's full text, sorted by ``item_id``.

    ``items`` has an integer ``item_id`` and a ``text`` column. Matching ignores case, punctuation and whitespace. Each
    leak has the item's id, its ``similarity``, and the word positions ``first_word`` and ``end_word`` of its best
    match. Ties go to the earliest match. In scripts written without spaces, each character counts as a word.

    Null or empty documents have no leaks, and items that are null or have no words never match. Duplicate items are
    counted once; items with the same text and different or null ids are all reported. Duplicate documents get identical
    results. Other columns are passed through, but an existing ``leaks_column`` is overwritten. Empty ``docs`` returns
    an empty DataFrame, and empty ``items`` yields no leaks.
    """
    key_col, matches_col = make_temp_column_names("key", "found")
    text = col(text_column).cast("string")
    distinct_items = (
        items.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = _compute_block_count(distinct_items, config)
    if num_blocks == 1:
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            distinct_items.toArrow()
        )
        leaks = map_texts(
            text,
            lambda: LeakFinder(broadcast_items.value, config),
            LEAKS_TYPE,
            SMALL_SLICE_BYTES,
        )
        return docs.withColumn(leaks_column, sort_array(leaks))
    leaks_by_key = _find_leaks_in_blocks(
        docs.select(text_hash_key(text).alias("key"), text.alias("text")),
        distinct_items,
        num_blocks,
        config,
    )
    joined = with_lookup(
        docs.withColumn(key_col, text_hash_key(text)),
        leaks_by_key.toDF(key_col, matches_col),
        [key_col],
    )
    return joined.withColumn(
        leaks_column, sort_array(coalesce(matches_col, array()))
    ).drop(key_col, matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a leak, and return the remaining rows unchanged."""
    (leaks_col,) = make_temp_column_names("leaks")
    return (
        find_leaks(docs, items, config, text_column, leaks_col)
        .filter(size(leaks_col) == 0)
        .drop(leaks_col)
    )
