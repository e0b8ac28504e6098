"""Tests for sequence packing, comparing reassembled chunks with the tokenizer's token IDs."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formbook.llm import tokens
from formbook.llm.packing import (
    split_power_of_two_lengths,
    decompose_documents,
    assign_sequence_ids,
    write_buckets,
)
from formbook.llm.queries import PACKING_TOKENIZER, packed_pieces
from formbook.llm.tokens import TextEncoder
from formbook.llm.vocabularies import get_tokenizer_path
from tests.llm.helpers import documents, random_text

EDGE_CASE_TOKENS = "a It É ÿß é ̸ İ ΟΣ 's ' . < = 7 中 🙂 <|endoftext|>".split()
SEPARATORS = [" ", "\n", "\x0b", "\x1c", "\x85", "\xa0", "\x00"]


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def plain_ids(text, name=PACKING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def make_encoder():
    return TextEncoder(
        Path(get_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )


@pytest.fixture(scope="module")
def encoder():
    return make_encoder()


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@given(
    texts=st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_TOKENS + SEPARATORS)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_latin_characters_match_tokenizer_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    encoder = make_encoder()
    for texts in (
        [f"{char} a{char} {char}b. c{char}!"] for char in map(chr, range(400))
    ):
        assert encode_texts(encoder, texts) == list(map(plain_ids, texts))


def test_lengths_split_into_full_chunks_and_power_of_two_remainders():
    doc_indices, lengths = split_power_of_two_lengths(np.array([1, 8, 21, 7]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
        (3, 4),
        (3, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_written_buckets_round_trip_all_tokens(spark, tmp_path, name):
    texts = [
        None,
        "",
        "one",
        random_text(20_000, 1),
        random_text(70, 2),
        random_text(70, 2),
    ]
    docs_df = documents(spark, texts, length=texts)
    write_buckets(
        decompose_documents(docs_df, get_tokenizer_path(name), end_id=2, max_length=64),
        str(tmp_path / "t"),
    )
    chunks = spark.read.parquet(str(tmp_path / "t")).orderBy("start").toPandas()
    assert (
        set(chunks.length) <= {1, 2, 4, 8, 16, 32, 64}
        and (chunks.ids.map(len) == 4 * chunks.length).all()
    )
    restored = [
        np.frombuffer(b"".join(group.ids), "<u4").tolist()
        for _, group in chunks.groupby("doc_id")
    ]
    assert restored == [[*plain_ids(text, name), 2] for text in texts]


def test_handles_null_and_duplicate_ids_empty_input_and_invalid_max_length(spark):
    path = get_tokenizer_path(PACKING_TOKENIZER)
    sequences_df = assign_sequence_ids(
        decompose_documents(
            documents(spark, ["a", "a", "a", None], [7, 7, None, None]), path, 2
        )
    )
    actual = sequences_df.select("sequence_id", "doc_id", "length", "offset").collect()
    assert sorted(actual) == [
        (0, None, 1, 0),
        (1, None, 2, 0),
        (2, 7, 2, 0),
        (3, 7, 2, 0),
    ]
    assert (
        assign_sequence_ids(
            decompose_documents(documents(spark, []), path, 2)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), path, 2, max_length=100)


def test_manifest_covers_every_token_exactly_once(spark, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    ids_by_doc = {
        doc["doc_id"]: np.array([*plain_ids(doc["text"]), 2], "<u4") for doc in docs
    }
    end_offsets = {}
    chunks = packed_pieces(spark, small_dir).orderBy("start").collect()
    for chunk in chunks:
        assert (chunk.start, chunk.doc_tokens) == (
            end_offsets.get(chunk.doc_id, 0),
            len(ids_by_doc[chunk.doc_id]),
        )
        end_offsets[chunk.doc_id] = chunk.start + chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : end_offsets[chunk.doc_id]]
        )
    assert end_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert sorted(chunk.sequence_id for chunk in chunks) == list(range(len(chunks)))
