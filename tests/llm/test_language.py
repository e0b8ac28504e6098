"""Test the forward algorithm against brute-force enumeration of segmentations, and check held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from formbook.llm.lattice import Lattice, build_trie
from formbook.llm.queries import LANGUAGE_VOCABULARY, document_languages
from formbook.llm.vocabularies import get_tokenizer_path
from formbook.llm.words import DirectMappedWordCache
from tests.llm.helpers import documents, random_text

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b"ab",
    b"aa",
    b"bab",
    b"abab",
    "é".encode(),
    "aéb".encode(),
]


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@given(st.lists(st.text("abé", max_size=7), min_size=1, max_size=4))
@settings(deadline=None, max_examples=40)
def test_likelihoods_and_expected_counts_match_brute_force(words):
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), size=2).T
    likelihoods, counts = [], np.zeros(len(PIECES))
    for word in words:
        segmentations = [
            (ids, piece_probs[ids].prod(axis=0))
            for ids in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentations))
        for ids, prob in segmentations:
            np.add.at(counts, ids, 3 * prob[0] / likelihoods[-1][0])
    lattice = Lattice(pa.array(words), build_trie(PIECES))
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods)
    )
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(piece_probs[:, 0]), np.full(len(words), 3)),
        counts,
    )


@pytest.mark.parametrize("rarest", [-8, -60, -900])
def test_low_probability_words_do_not_underflow(rarest):
    log_probs = np.random.default_rng(2).uniform(rarest, -1, len(PIECES))
    words = ["ab", "abaébab" * 200, "bab" * 5]
    expected = []
    for word in map(str.encode, words):
        forward = [0.0]
        for end in range(1, len(word) + 1):
            suffixes = [
                (piece, log_prob)
                for piece, log_prob in zip(PIECES, log_probs)
                if word.endswith(piece, 0, end)
            ]
            forward.append(
                np.logaddexp.reduce(
                    [
                        forward[end - len(piece)] + log_prob
                        for piece, log_prob in suffixes
                    ]
                )
            )
        expected.append(forward[-1])
    lattice = Lattice(pa.array(words), build_trie(PIECES))
    np.testing.assert_allclose(
        lattice.log_likelihoods(log_probs[:, None])[:, 0], expected
    )
    total_bytes = lattice.expected_counts(log_probs, np.ones(3)) @ [
        len(piece) for piece in PIECES
    ]
    assert total_bytes == pytest.approx(len("".join(words).encode()))


@given(
    st.lists(
        st.lists(st.text("abé", min_size=1, max_size=10), max_size=12), max_size=4
    ),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=40)
def test_cache_returns_correct_scores_on_slot_collisions(batches, num_slots):
    def score_words(words):
        return np.array(
            [[len(word), zlib.crc32(word.encode())] for word in words.to_pylist()],
            float,
        ).reshape(-1, 2)

    cache = DirectMappedWordCache(score_words, num_slots, 2)
    for words in (pa.array(batch, pa.string()) for batch in batches * 2):
        np.testing.assert_array_equal(cache.look_up(words), score_words(words))


def test_rejects_vocabulary_without_full_byte_coverage():
    with pytest.raises(ValueError, match="256 single bytes"):
        build_trie(PIECES[1:])


def fitted(spark, texts, labels, **options):
    docs_df = documents(spark, texts, lang=labels)
    return fit_language_model(
        docs_df, get_tokenizer_path(LANGUAGE_VOCABULARY), iterations=1, **options
    )


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    low_alphabet, high_alphabet = "abcdeé", "uvwxyž"
    model = fitted(
        spark,
        [
            random_text(300, 1, low_alphabet),
            random_text(300, 2, high_alphabet),
            None,
            " ",
            "x",
        ],
        ["low", "high", "a", "b", None],
    )
    mixed_text = (
        f"{random_text(2000, 3, low_alphabet)} {random_text(30_000, 4, high_alphabet)}"
    )
    texts = [
        random_text(9, 5, low_alphabet).upper(),
        random_text(9, 5, low_alphabet).upper(),
        mixed_text,
        "uvw" * 3000,
        None,
        "",
        "12 ?! 3",
    ]
    docs_df = documents(spark, texts, score=list("abcdefg"), guess=list("abcdefg"))
    predictions = identify_languages(docs_df, model).orderBy("doc_id").toPandas()
    assert (
        model.languages == ["high", "low"] and "".join(predictions.guess) == "abcdefg"
    )
    assert predictions.lang_pred.tolist() == [
        "low",
        "low",
        "high",
        "high",
        "und",
        "und",
        "und",
    ]
    assert predictions.score.tolist() == pytest.approx([1, 1, 1, 1, 0, 0, 0])
    assert sorted(filter_by_language_score(docs_df, model).collect()) == sorted(
        docs_df.where("doc_id < 4").collect()
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_score_matches_posterior_from_reference_forward_algorithm(spark):
    model = fitted(
        spark,
        [random_text(300, 1, "abcd"), random_text(200, 2, "abce")],
        ["one", "other"],
    )
    piece_ids = {piece: i for i, piece in enumerate(model.pieces)}
    encoded_words = [b" abc", b" cab"]
    joint_probs = np.exp(model.log_priors)
    for word in encoded_words:
        forward = [np.ones(2)]
        for end in range(1, len(word) + 1):
            starts = [start for start in range(end) if word[start:end] in piece_ids]
            forward.append(
                sum(
                    forward[start]
                    * np.exp(model.log_pieces[piece_ids[word[start:end]]])
                    for start in starts
                )
            )
        joint_probs = joint_probs * forward[-1]
    prediction = identify_languages(documents(spark, ["ABC\ncab"]), model).first()
    assert prediction.lang_pred == model.languages[joint_probs.argmax()]
    assert prediction.score == pytest.approx(
        joint_probs.max() / joint_probs.sum(), rel=1e-9
    )


def test_filter_drops_gibberish_and_unseen_scripts_and_keeps_good_documents(
    spark, medium_dir
):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_language_model(docs_df, get_tokenizer_path(LANGUAGE_VOCABULARY))
    # Synthetic test data: gibberish, and sentences in scripts absent from the training table.
    unseen_texts = [
        "qxzv kkjw zzqp xxvq wqkz jjjj",
        "Это предложение написано по-русски.",
        "这句话是用中文写的。",
    ]
    good_df = docs_df.join(labels_df.where("quality = 1"), "doc_id", "left_semi")
    assert (
        filter_by_language_score(documents(spark, unseen_texts), model).collect() == []
    )
    assert filter_by_language_score(good_df, model).count() == good_df.count() > 0


def test_ties_are_broken_by_language_name(spark):
    model = fitted(spark, ["same", "same"], ["second", "first"])
    (prediction,) = identify_languages(documents(spark, ["same"]), model).collect()
    assert (prediction.lang_pred, prediction.score) == ("first", 0.5)


def test_empty_training_set_predicts_undetermined_and_too_many_labels_raises(spark):
    assert identify_languages(
        documents(spark, ["word"]), fitted(spark, [], [])
    ).collect() == [(0, "word", "und", 0.0)]
    with pytest.raises(ValueError, match="more than 2 values"):
        fitted(spark, "abc", list("abc"), max_languages=2)


def test_accuracy_on_held_out_documents(spark, medium_dir):
    labels_df = spark.read.parquet(f"{medium_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        document_languages(spark, medium_dir)
        .join(labels_df, "doc_id", "full")
        .toPandas()
    )
    assert (
        predictions.score.between(0, 1).all()
        and 0.25 < predictions.held_out.mean() < 0.4
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
