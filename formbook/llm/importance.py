"""Select documents that resemble a target corpus using importance resampling (DSIR; Xie et al., 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is the mean log probability ratio of its
n-grams, looked up in a single array. Adding Gumbel noise and taking the top scores samples without replacement.
Values are stored as integer thousandths of a nat, so the sample doesn't depend on summation order.

There is no global sort of the scores. The cutoff is found by binary search with exact counts, first on score and then
on the ids tied at that score, and only the selected rows are range-partitioned for ranking. No text is shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
    xxhash64,
)

from formbook.llm.arrays import row_sums
from formbook.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    map_texts,
    make_temp_column_names,
    with_row_index,
)
from formbook.llm.ngram_buckets import hash_ngrams_to_buckets
from formbook.llm.words import SMALL_SLICE_BYTES, iter_text_slices
from formbook.sources.scratch import materialize

UNITS_PER_NAT = 1000

_LAST_ID = 2**63 - 1


@dataclass(frozen=True)
class ResamplingConfig:
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down.

    Features are n-grams of up to ``max_words`` words, hashed into ``buckets``. The broadcast is eight bytes per bucket.
    """

    percent: int = 25
    min_words: int = 20
    max_words: int = 2
    buckets: int = 10_000
    seed: int = 7

    def __post_init__(self) -> None:
        if not (
            0 <= self.percent <= 100
            and self.max_words >= 1
            and 1 <= self.buckets <= 1 << 24
        ):
            raise ValueError(
                "percent must lie from 0 to 100, max_words be positive, and buckets lie from 1 to 2^24"
            )


def count_bucket_features(
    docs: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    text_column: str = "text",
) -> np.ndarray:
    """Count n-gram occurrences per hash bucket over the full text of all documents, including duplicates."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(config.buckets, np.int64)
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], SMALL_SLICE_BYTES):
                for buckets, _ in hash_ngrams_to_buckets(
                    batch["text"][row_slice], config.max_words, config.buckets
                ):
                    np.add.at(counts, buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero_buckets, "n": counts[nonzero_buckets]})

    partial_counts = map_batches(
        docs.select(col(text_column).cast("string").alias("text")),
        count_partition,
        "bucket long, n long",
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(config.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, add-one smoothed and floored to integer units."""
    source = source_counts + 1.0
    target = target_counts + 1.0
    ratios = target * source.sum() / (source * target.sum())
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def _compute_importance_weights(
    texts: pa.Array, log_ratios: np.ndarray, max_words: int
) -> pa.Array:
    ngram_counts, log_ratio_sums = [], 0
    for buckets, bounds in hash_ngrams_to_buckets(texts, max_words, len(log_ratios)):
        ngram_counts.append(np.diff(bounds))
        log_ratio_sums += row_sums(log_ratios.take(buckets), bounds)
    num_features = sum(ngram_counts)
    columns = {
        "n_words": ngram_counts[0],
        "n_features": num_features,
        "weight": log_ratio_sums // np.maximum(num_features, 1),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _compute_scores(
    texts: DataFrame, log_ratios: np.ndarray, config: ResamplingConfig
) -> DataFrame:
    broadcast_ratios = texts.sparkSession.sparkContext.broadcast(log_ratios)
    max_words = config.max_words

    def compute_weights(batch: pa.Array) -> pa.Array:
        return _compute_importance_weights(batch, broadcast_ratios.value, max_words)

    result_type = "struct<n_words: long, n_features: long, weight: long>"
    weights = map_texts(
        col("text"), lambda: compute_weights, result_type, SMALL_SLICE_BYTES
    )
    weighted_df = texts.select(
        "doc_id", xxhash64("text").alias("text_hash"), weights.alias("own")
    )
    score = col("own.weight") + _gumbel_noise(col("doc_id"), config.seed)
    return materialize(
        weighted_df.select("doc_id", "text_hash", "own.*", score.alias("score")),
        "importance",
    )


def find_kth_smallest(rows: DataFrame, value: Column, k: int) -> tuple[int, int]:
    """Return the ``k``-th smallest integer ``value`` and the number of smaller values. Requires at least ``k`` values.

    Uses binary search with one exact count per iteration. The bounds snap to values present in the data, so gaps in
    the range add no iterations.
    """
    (low, high), num_smaller = rows.agg(F.min(value), F.max(value)).first(), 0
    while low < high:
        in_lower_half = value <= (low + high) // 2
        aggs = (
            count_if(in_lower_half),
            F.max(when(in_lower_half, value)),
            F.min(when(~in_lower_half, value)),
        )
        lower_count, lower_max, upper_min = (
            rows.filter(value.between(low, high)).agg(*aggs).first()
        )
        if num_smaller + lower_count >= k:
            high = lower_max
        else:
            low = upper_min
            num_smaller = num_smaller + lower_count
    return low, num_smaller


def _with_ranks(scores: DataFrame, config: ResamplingConfig) -> DataFrame:
    is_eligible = col("n_words") >= config.min_words
    sample_size = scores.filter(is_eligible).count() * config.percent // 100
    unranked = scores.withColumn("rank", lit(None).cast("long"))
    if not sample_size:
        return unranked
    neg_score = -col("score")
    tie_id = coalesce("doc_id", lit(_LAST_ID))
    cutoff, num_higher = find_kth_smallest(
        scores.filter(is_eligible), neg_score, sample_size
    )
    cutoff_id, _ = find_kth_smallest(
        scores.filter(is_eligible & (col("score") == -cutoff)),
        tie_id,
        sample_size - num_higher,
    )
    is_selected = is_eligible & (
        (neg_score < cutoff) | ((neg_score == cutoff) & (tie_id <= cutoff_id))
    )

    sort_keys = {"deficit": neg_score, "tie_id": tie_id}
    indexed = with_row_index(
        scores.filter(is_selected).withColumns(sort_keys),
        "place",
        [],
        [*sort_keys, "text_hash"],
    )
    ranked = indexed.select(
        *scores.columns,
        when(col("place") < sample_size, col("place") + 1).alias("rank"),
    )
    return unranked.filter(~is_selected).unionByName(ranked)


def compute_importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every document against the target corpus and rank the sampled ones.

    Returns the integer columns ``doc_id``, ``text_hash``, ``n_words``, ``n_features``, ``weight``, ``score`` and
    ``rank``. ``rank`` numbers the sampled rows from 1 by descending score, with ties broken by the smaller id, and is
    null for all other rows. Both DataFrames must have their full text in ``text_column``.

    Null or empty text has no features and a weight of 0, and an empty target gives a uniform bucket distribution.
    A null id gets the same noise as an empty id and sorts last among ties. Duplicate rows are counted each time in both
    inputs; if the cutoff falls among duplicates, only enough to fill the sample are ranked. Other columns are ignored,
    and empty ``docs`` returns an empty DataFrame.
    """
    counts = (
        count_bucket_features(corpus, config, text_column) for corpus in (docs, target)
    )
    texts = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        col(text_column).cast("string").alias("text"),
    )
    return _with_ranks(
        _compute_scores(texts, compute_log_ratios(*counts), config), config
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: ResamplingConfig = ResamplingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows sampled by ``compute_importance_ranks``, with all their columns.

    Rows with the same id and text are kept or dropped together.
    """
    id_key, hash_key = make_temp_column_names("id", "hash")
    ranks = compute_importance_ranks(
        docs, target, config, id_column, text_column
    ).filter(col("rank").isNotNull())
    sampled_keys = broadcast_if_small(
        ranks.select(col("doc_id").alias(id_key), col("text_hash").alias(hash_key))
    )
    same_id = col(id_column).cast("long").eqNullSafe(col(id_key))
    return docs.join(
        sampled_keys,
        same_id & (xxhash64(col(text_column).cast("string")) == col(hash_key)),
        "left_semi",
    )
