"""Score texts with a hashed maximum-entropy language model trained on the corpus with Spark.

A text is tokenized into ASCII-lowercased words followed by an end token. Counts of all training words are kept in a
distributed table. The most frequent words are broadcast and predicted individually. All other words, including unseen
ones, share a rare-word class, within which a word's probability comes from a join with the counts table. Counts use
add-one smoothing, so the initial model is exactly the unigram baseline and any improvement comes from context.

Training uses iterative parameter mixing (McDonald et al., 2010): in each step, every shard of that step's texts runs
gradient descent from the shared weights, and the weight deltas are averaged. Together, the steps make up one epoch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from formbook.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    row_sums,
    to_binary,
    to_bytes,
    to_lists,
)
from formbook.llm.frames import map_batches, sum_over_partitions
from formbook.llm.maxent import MaxEnt
from formbook.llm.word_classes import (
    BRANCHING_FACTOR,
    PROFILE_SIZE,
    WordClasses,
    sum_token_profiles,
    build_word_classes,
)
from formbook.llm.words import (
    LARGE_SLICE_BYTES,
    count_words,
    split_words,
    iter_text_slices,
)
from formbook.sources.scratch import materialize

END, RARE, FIRST_WORD = 0, 1, 2
"""Token IDs of the end token, the rare-word class and the most frequent word."""

MAX_FREQUENT_WORD_LENGTH = 64
"""Words longer than this many bytes are treated as rare regardless of frequency, which bounds the broadcast size."""

_MIN_TABLE_BITS = 18
_SCORE_FIELDS = (
    "n_tokens long, n_known long, base_score double, score double, rare array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``frequent_words`` and the ``2 ** max_table_bits`` rows of 64 bytes bound the broadcast size.

    A word is predicted individually if it occurs at least ``min_count`` times and is among the top ``frequent_words``,
    with ties broken by byte order. The weight table grows with the corpus up to its limit, unless ``table_bits`` fixes
    its size. Each step uses one shard per ``shard_tokens`` tokens; once ``max_shards`` is reached, shards grow instead.
    """

    frequent_words: int = 1 << 18
    table_bits: int | None = None
    rate: float = 0.1
    steps: int = 4
    shard_tokens: int = 5_000_000
    max_shards: int = 8192
    max_table_bits: int = 20
    min_count: int = 2

    def table_rows(self, n_tokens: int) -> int:
        """Return a power-of-two table size targeting one row per token, so hash collisions don't grow with the corpus."""
        target_bits = max((n_tokens - 1).bit_length(), _MIN_TABLE_BITS)
        return 1 << (
            min(target_bits, self.max_table_bits)
            if self.table_bits is None
            else self.table_bits
        )


@dataclass(frozen=True)
class Vocabulary:
    """Training word statistics. ``word_counts`` has ``word`` and ``n`` for every word; ``counts`` is by token ID.

    ``distinct`` is the number of distinct tokens, including the end token.
    """

    word_counts: DataFrame
    frequent: pa.Array
    counts: np.ndarray
    distinct: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts.sum())

    def smoothed_counts(self) -> np.ndarray:
        """Return counts with add-one smoothing per word. The rare class also gets the pseudocount for unseen words."""
        smoothed = self.counts + 1
        smoothed[RARE] += max(self.distinct - 1 - len(self.frequent), 0)
        return smoothed


@dataclass(frozen=True)
class TextModel:
    """A trained model."""

    vocabulary: Vocabulary
    classes: WordClasses
    weights: np.ndarray


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, words, counts in count_words(("", batch["text"]) for batch in batches):
        yield pa.record_batch({"word": words, "n": counts})


def _get_most_frequent_words(
    word_counts: DataFrame, config: TrainingConfig
) -> pa.Table:
    eligible_df = word_counts.where(
        (col("n") >= config.min_count)
        & (octet_length("word") <= MAX_FREQUENT_WORD_LENGTH)
    )
    # There are at most about sqrt(2 * tokens) distinct counts, so their histogram is cheap to collect. It gives the
    # cutoff count, and only the words tied at the cutoff need to be sorted in Spark.
    histogram = (
        eligible_df.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    frequencies = [*histogram["n"].to_pylist(), 0]
    cum_words = lengths_to_offsets(histogram["count"].to_numpy())
    cutoff_idx = int(np.searchsorted(cum_words, config.frequent_words, "right")) - 1
    remaining_slots = config.frequent_words - int(cum_words[cutoff_idx])
    tied_df = (
        eligible_df.where(col("n") == frequencies[cutoff_idx])
        .orderBy("word")
        .limit(remaining_slots)
    )
    top_words_df = eligible_df.where(col("n") > frequencies[cutoff_idx]).union(tied_df)
    return top_words_df.toArrow().sort_by([("n", "descending"), ("word", "ascending")])


def _build_vocabulary(texts: DataFrame, config: TrainingConfig) -> Vocabulary:
    partial_counts_df = map_batches(
        texts.select("text"), _count_tokens, "word string, n long"
    )
    word_counts = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    n_distinct, n_words = word_counts.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    n_texts = texts.count()
    top_words = _get_most_frequent_words(word_counts, config)
    counts = np.concatenate(
        [
            [n_texts, n_words - top_words["n"].to_numpy().sum()],
            top_words["n"].to_numpy(),
        ]
    )
    return Vocabulary(
        word_counts,
        top_words["word"].combine_chunks(),
        counts,
        n_distinct + (n_texts > 0),
    )


def _encode(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the flat token IDs, each text's offsets into them, and each text's list of rare words."""
    words, offsets = split_words(pc.ascii_lower(texts))
    token_ids = (
        pc.index_in(words, frequent_words).fill_null(RARE - FIRST_WORD).to_numpy()
        + FIRST_WORD
    )
    is_rare = token_ids == RARE
    rare_words = to_lists(words.filter(is_rare), lengths_to_offsets(is_rare)[offsets])
    return (
        np.insert(token_ids, offsets[1:], END),
        offsets + np.arange(len(offsets)),
        rare_words,
    )


def _build_training_examples(
    texts: DataFrame, frequent_words_bc: Broadcast, steps: int
) -> DataFrame:
    """Materialize each text's token IDs (``codes``) with a pseudo-random ``order``, partitioned by training ``step``."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Salt duplicate rows with their occurrence number to spread them across shards.
            seeds = batch["seed"].to_pandas()
            order = (
                splitmix64(
                    (seeds ^ seeds.groupby(seeds).cumcount()).to_numpy().view(np.uint64)
                )
                >> 1
            )
            for chunk in iter_text_slices(batch["text"], LARGE_SLICE_BYTES):
                token_ids, offsets, _ = _encode(
                    batch["text"][chunk], frequent_words_bc.value
                )
                yield pa.record_batch(
                    {
                        "order": order[chunk].view(np.int64),
                        "codes": to_binary(token_ids, offsets),
                    }
                )

    encoded_df = map_batches(texts, encode_batches, "order long, codes binary")
    return materialize(
        encoded_df.withColumn("step", shiftright("order", 32) % steps),
        "lessons",
        ["step"],
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in iter_text_slices(batch["codes"], LARGE_SLICE_BYTES // 2):
            data, offsets = to_bytes(batch["codes"][chunk])
            yield data.view(np.int32), offsets // 4


def _classes(examples: DataFrame, vocabulary: Vocabulary) -> WordClasses:
    shape = (len(vocabulary.counts), PROFILE_SIZE)

    def sum_profiles(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (
                sum_token_profiles(ids, offsets, shape[0])
                for ids, offsets in _decode_batches(batches)
            ),
            np.zeros(shape),
        )

    profiles = (
        sum_over_partitions(examples.select("codes"), sum_profiles, shape)
        / np.maximum(vocabulary.counts, 1)[:, None]
    )
    return build_word_classes(vocabulary.smoothed_counts(), profiles, FIRST_WORD)


def _run_parameter_mixing_step(
    examples: DataFrame,
    classes_bc: Broadcast,
    weights: np.ndarray,
    n_shards: int,
    learning_rate: float,
) -> np.ndarray:
    weights_bc = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        model = MaxEnt(WordClasses(*classes_bc.value), weights_bc.value)
        for token_ids, offsets in _decode_batches(batches):
            model.learn(token_ids, offsets, learning_rate)
        return model.weights - weights_bc.value

    sharded_df = examples.repartitionById(
        n_shards, (col("order") % n_shards).cast("int")
    ).sortWithinPartitions("order")
    delta = sum_over_partitions(sharded_df, train_shard, weights.shape, np.float16)
    weights_bc.destroy()
    delta /= n_shards
    return np.add(delta, weights, out=delta)


def train_text_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextModel:
    """Build the vocabulary and train a model on every text in full. IDs only affect training order and may be null.

    Null texts are treated as empty, duplicate rows are counted each time, and empty input gives an empty vocabulary.
    """
    sc = docs.sparkSession.sparkContext
    text = col(text_column).cast("string")
    texts = docs.select(xxhash64(id_column, text).alias("seed"), text.alias("text"))
    vocabulary = _build_vocabulary(texts, config)
    examples = _build_training_examples(
        texts, sc.broadcast(vocabulary.frequent), config.steps
    )
    classes = _classes(examples, vocabulary)

    n_shards = min(
        math.ceil(vocabulary.tokens / config.steps / config.shard_tokens),
        config.max_shards,
    )
    weights = np.zeros(
        (config.table_rows(vocabulary.tokens), BRANCHING_FACTOR), np.float32
    )
    classes_bc = sc.broadcast(tuple(classes))
    for step in range(config.steps if n_shards else 0):
        learning_rate = config.rate * (1 - step / config.steps)
        weights = _run_parameter_mixing_step(
            examples.where(col("step") == step),
            classes_bc,
            weights,
            n_shards,
            learning_rate,
        )
    return TextModel(vocabulary, classes, weights)


def score_texts(
    docs: DataFrame,
    model: TextModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    Both scores are log10 probabilities of the whole text: ``base_score`` under the add-one unigram baseline and
    ``score`` under the model. A null or empty text consists of just the end token. Rows are scored independently, even
    with null or duplicate IDs, and identical texts get identical scores. Other columns are ignored, and empty input
    gives empty output.
    """
    vocabulary = model.vocabulary
    smoothed = model.vocabulary.smoothed_counts()
    log_unigrams = np.log10(smoothed / (vocabulary.tokens + vocabulary.distinct + 1))
    sc = docs.sparkSession.sparkContext
    model_bc = sc.broadcast(
        (vocabulary.frequent, log_unigrams, tuple(model.classes), model.weights)
    )
    n_unknown_end_tokens = int(vocabulary.counts[END] == 0)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, unigram_scores, classes, weights = model_bc.value
        maxent = MaxEnt(WordClasses(*classes), weights)
        for batch in batches:
            for chunk in iter_text_slices(batch["text"], LARGE_SLICE_BYTES):
                token_ids, offsets, rare_words = _encode(
                    batch["text"][chunk], frequent_words
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": np.diff(offsets),
                        "n_known": np.diff(offsets)
                        - rare_words.value_lengths().to_numpy()
                        - n_unknown_end_tokens,
                        "base_score": row_sums(unigram_scores[token_ids], offsets),
                        "score": row_sums(
                            maxent.log10_probabilities(token_ids, offsets), offsets
                        ),
                        "rare": rare_words,
                    }
                )

    texts = docs.select(
        col(id_column).alias("doc_id"), col(text_column).cast("string").alias("text")
    )
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_SCORE_FIELDS)])
    scores_df = materialize(
        map_batches(texts, score_batches, schema).withColumn(
            "row", monotonically_increasing_id()
        ),
        "scores",
    )

    known_rare_df = scores_df.select("row", explode("rare").alias("word")).join(
        vocabulary.word_counts, "word"
    )
    rare_stats_df = known_rare_df.groupBy("row").agg(
        count("*").alias("seen"), F.sum(log10(col("n") + 1)).alias("log_counts")
    )
    within_class_score = coalesce("log_counts", lit(0.0)) - col("rare") * math.log10(
        smoothed[RARE]
    )
    return (
        scores_df.withColumn("rare", size("rare"))
        .join(rare_stats_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + coalesce("seen", lit(0))).alias("n_known"),
            (col("base_score") + within_class_score).alias("base_score"),
            (col("score") + within_class_score).alias("score"),
        )
    )
