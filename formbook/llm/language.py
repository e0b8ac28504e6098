"""Language identification with unigram models over a fixed vocabulary, marginalized over all segmentations.

Each language has its own probability for every piece of a shared, public byte-level vocabulary, learned by
expectation-maximization (EM). Text is split into lowercased words, each with a leading space. Pieces never cross word
boundaries, so the likelihood of a text is the product of the likelihoods of its words. Training therefore runs the
forward algorithm only once per distinct word, and prediction runs it only for words missing from the task's cache.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from formbook.llm.arrays import row_sums
from formbook.llm.frames import (
    Batches,
    TextKernel,
    map_batches,
    map_texts,
    make_temp_column_names,
)
from formbook.llm.lattice import Lattice, build_trie
from formbook.llm.vocabularies import read_pieces
from formbook.llm.words import (
    SMALL_SLICE_BYTES,
    DirectMappedWordCache,
    count_words,
    split_words,
    iter_text_slices,
)
from formbook.sources.scratch import checkpoint

UNDETERMINED = "und"

SMOOTHING = 1e-3
"""Fraction of each language's probability mass that is spread uniformly over the vocabulary."""

BACKGROUND_PRIOR = 0.01
"""Prior probability, used when filtering, that a text is in none of the trained languages."""

MAX_CACHED_SCORES = 1 << 22
"""Maximum number of (word, language) scores cached per task."""

_LATTICE_BYTES = 1 << 16
_SCORES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages sorted by name, each with a column of piece log probabilities and a log prior."""

    languages: list[str]
    pieces: list[bytes]
    log_pieces: np.ndarray
    log_priors: np.ndarray

    def with_background(self) -> "LanguageModel":
        """Return a copy with an extra background language, ``und``, that is uniform over all pieces.

        The background outscores the trained languages on text whose pieces were rarely seen in training.
        """
        log_pieces = np.column_stack(
            [self.log_pieces, np.full(len(self.pieces), -np.log(len(self.pieces)))]
        )
        log_priors = np.append(
            self.log_priors + np.log1p(-BACKGROUND_PRIOR), np.log(BACKGROUND_PRIOR)
        )
        return LanguageModel(
            [*self.languages, UNDETERMINED], self.pieces, log_pieces, log_priors
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _split_by_language(batches: Batches) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_by_language(batches: Batches) -> Batches:
    for language, words, counts in count_words(
        (lang, batch["text"]) for lang, batch in _split_by_language(batches)
    ):
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(words)),
                "word": _normalize_words(words),
                "n": counts,
            }
        )


def _run_em_step(
    word_counts: DataFrame,
    languages: list[str],
    trie_bc: Broadcast,
    log_pieces: np.ndarray,
) -> np.ndarray:
    """Run one EM iteration over all words. Only one expected count per (piece, language) is collected to the driver."""
    log_pieces_bc = word_counts.sparkSession.sparkContext.broadcast(log_pieces)

    def compute_expected_counts(batches: Batches) -> Batches:
        piece_counts = np.zeros(log_pieces_bc.value.shape)
        for language, batch in _split_by_language(batches):
            language_idx = languages.index(language)
            log_probs = np.ascontiguousarray(log_pieces_bc.value[:, language_idx])
            for chunk in iter_text_slices(batch["word"], _LATTICE_BYTES):
                lattice = Lattice(batch["word"][chunk], trie_bc.value)
                piece_counts[:, language_idx] += lattice.expected_counts(
                    log_probs, batch["n"][chunk].to_numpy()
                )
        nonzero_idx = np.flatnonzero(piece_counts)
        yield pa.record_batch(
            {"cell": nonzero_idx, "uses": piece_counts.flat[nonzero_idx]}
        )

    partial_counts_df = map_batches(
        word_counts, compute_expected_counts, "cell long, uses double"
    )
    total_counts = (
        partial_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    log_pieces_bc.unpersist()
    piece_counts = np.zeros(log_pieces.shape)
    piece_counts.flat[total_counts["cell"].to_numpy()] = total_counts["uses"].to_numpy()
    return np.log(
        (1 - SMOOTHING) * piece_counts / piece_counts.sum(axis=0)
        + SMOOTHING / len(piece_counts)
    )


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    iterations: int = 4,
    max_languages: int = 512,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on all words of all labelled rows. Texts are scanned once, and EM iterates over the word counts.

    Rows with no label or no words are ignored, and duplicate rows are counted each time. Without training data, the
    model has no languages. The model is broadcast and takes 8 bytes per piece and language, so a label column with
    more than ``max_languages`` distinct values raises ``ValueError``.
    """
    pieces = read_pieces(vocabulary_path)
    labelled_df = docs.select(
        col(label_column).cast("string").alias("language"),
        col(text_column).cast("string").alias("text"),
    ).dropna()
    partial_counts_df = map_batches(
        labelled_df, _count_by_language, "language string, word string, n long"
    )
    word_counts = checkpoint(
        partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))
    )
    language_totals = dict(
        word_counts.groupBy("language")
        .agg(F.sum("n"))
        .orderBy("language")
        .take(max_languages + 1)
    )
    if len(language_totals) > max_languages:
        raise ValueError(
            f"{label_column} has more than {max_languages} values; raise max_languages if that is meant"
        )

    languages = list(language_totals)
    totals = np.array(list(language_totals.values()), float)
    trie_bc = docs.sparkSession.sparkContext.broadcast(build_trie(pieces))
    log_pieces = np.full((len(pieces), len(languages)), -np.log(len(pieces)))
    for _ in range(iterations if languages else 0):
        log_pieces = _run_em_step(word_counts, languages, trie_bc, log_pieces)
    return LanguageModel(languages, pieces, log_pieces, np.log(totals / totals.sum()))


def _score_words(words: pa.Array, trie: tuple, log_pieces: np.ndarray) -> np.ndarray:
    """Return log likelihoods with one row per word and one column per language."""
    words = _normalize_words(words)
    lattices = (
        Lattice(words[chunk], trie) for chunk in iter_text_slices(words, _LATTICE_BYTES)
    )
    return np.concatenate([lattice.log_likelihoods(log_pieces) for lattice in lattices])


def _predict(
    texts: pa.Array,
    cache: DirectMappedWordCache,
    languages: list[str],
    log_priors: np.ndarray,
) -> pa.Array:
    words, offsets = split_words(texts)
    log_joint = np.tile(log_priors, (len(texts), 1))
    batch_size = math.ceil(_SCORES_PER_BATCH / len(languages))
    for start in range(0, len(words), batch_size):
        word_scores = cache.look_up(words[start : start + batch_size])
        log_joint += row_sums(
            word_scores, np.clip(offsets - start, 0, len(word_scores))
        )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    predicted = pc.if_else(
        has_letter, pa.array(languages).take(log_joint.argmax(axis=1)), UNDETERMINED
    )
    return pa.StructArray.from_arrays(
        [predicted, pc.if_else(has_letter, posterior, 0.0)], ["lang_pred", "score"]
    )


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score``. See ``identify_languages`` for details."""
    if not model.languages:
        return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    model_bc = spark.sparkContext.broadcast(
        (build_trie(model.pieces), model.log_pieces)
    )
    languages = model.languages
    log_priors = model.log_priors

    def make_kernel() -> TextKernel:
        n_langs = len(languages)
        cache = DirectMappedWordCache(
            lambda words: _score_words(words, *model_bc.value),
            MAX_CACHED_SCORES // n_langs,
            n_langs,
        )
        return lambda texts: _predict(texts, cache, languages, log_priors)

    return map_texts(
        text, make_kernel, "struct<lang_pred: string, score: double>", SMALL_SLICE_BYTES
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Predictions depend only on the text and require no shuffle. Texts that are null or contain no letters get ``und``
    and 0, as do all texts if the model has no languages. Ties are broken by language name. Duplicate rows get the
    same prediction, existing ``lang_pred`` and ``score`` columns are overwritten, and empty input gives empty output.
    """
    (pred_col,) = make_temp_column_names("guess")
    pred_df = docs.withColumn(
        pred_col, predict_language(docs.sparkSession, col(text_column), model)
    )
    return pred_df.withColumns(
        {name: col(pred_col)[name] for name in ("lang_pred", "score")}
    ).drop(pred_col)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, that are predicted to be in a trained language with a score of at least ``min_score``.

    A background model is scored too, so gibberish and unseen scripts are dropped, as are texts with no letters.
    """
    (pred_col,) = make_temp_column_names("guess")
    pred_df = docs.withColumn(
        pred_col,
        predict_language(docs.sparkSession, col(text_column), model.with_background()),
    )
    return pred_df.filter(
        (col(pred_col).lang_pred != UNDETERMINED) & (col(pred_col).score >= min_score)
    ).drop(pred_col)
