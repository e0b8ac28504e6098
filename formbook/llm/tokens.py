"""Encode batches of texts as token ids using a ``tokenizers`` definition.

That library spends most of its time on normalization and pre-tokenization rather than vocabulary lookup. For the
common kind of tokenizer that lowercases, drops whitespace and splits off punctuation, both steps are trivial on a
plain word. In that case a fast path passes each distinct word directly to the tokenizer's model and caches the
result. Both paths produce the same ids.
"""

import json
import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formbook.llm.arrays import lengths_to_offsets, to_binary, to_bytes, to_lists
from formbook.llm.words import WordMemo, index_words, iter_text_slices

REMEMBERED_WORDS = 1_000_000
"""Number of words whose token ids a task caches before the cache is cleared."""

# The normalizer and pre-tokenizer for which word-by-word encoding is known to be exact.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_BYTES_PER_CALL = 1 << 16
_NO_LISTS = pa.array([], pa.list_(pa.uint32()))


def _tokenize_to_id_lists(
    texts: pa.Array, tokenize: Callable[[list[str]], Iterable[list[int]]]
) -> pa.Array:
    chunks = [_NO_LISTS]
    for text_slice in iter_text_slices(texts, _BYTES_PER_CALL):
        ids = list(tokenize(texts[text_slice].to_numpy(zero_copy_only=False).tolist()))
        chunks.append(
            to_lists(
                np.fromiter(chain.from_iterable(ids), np.uint32),
                lengths_to_offsets(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(chunks)


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split each word into a stem of plain letters and its trailing punctuation.

    A word that doesn't have this form is split into an empty stem and the whole word.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    stem_lengths = pc.if_else(
        pc.match_substring_regex(stems, _PLAIN_WORD), pc.binary_length(stems), 0
    ).to_numpy()
    data, offsets = to_bytes(words)
    split_offsets = np.append(
        np.column_stack([offsets[:-1], offsets[:-1] + stem_lengths]), offsets[-1]
    )
    interleaved = to_binary(data, split_offsets).view(pa.string())
    return interleaved[0::2], interleaved[1::2]


class TextEncoder:
    """Encodes full texts without adding special tokens, truncating or padding."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        use_fast_path = (
            config["normalizer"]
            == {"type": "Sequence", "normalizers": _WORDWISE_NORMALIZERS}
            and config["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _WORDWISE_SPLITTERS}
            and all(
                token["content"].startswith("<") and " " not in token["content"]
                for token in config["added_tokens"]
            )
        )
        self._stems = (
            WordMemo(self._tokenize_stems, REMEMBERED_WORDS) if use_fast_path else None
        )

    def _tokenize(self, texts: list[str]) -> Iterable[list[int]]:
        return (
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _tokenize_stems(self, stems: pa.Array) -> pa.Array:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        byte_level_table = [chr(code) for code in range(192)] + [
            pre_tokenize(chr(code))[0][0] for code in range(192, 256)
        ]

        def encode_stem(stem: str) -> list[int]:
            return [token.id for token in tokenize(stem.translate(byte_level_table))]

        return _tokenize_to_id_lists(stems, lambda batch: map(encode_stem, batch))

    def _word_ids(self, words: pa.Array) -> pa.Array:
        stems, remainders = _split_trailing_punctuation(words)
        stem_ids, stem_indices = self._stems.look_up(pc.utf8_lower(stems))
        remainders = remainders.dictionary_encode()
        indices = np.column_stack(
            [stem_indices, remainders.indices.to_numpy() + len(stem_ids)]
        ).ravel()
        interleaved = pa.concat_arrays(
            [stem_ids, _tokenize_to_id_lists(remainders.dictionary, self._tokenize)]
        ).take(indices)
        return to_lists(interleaved.values, interleaved.offsets.to_numpy()[::2])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offsets into them. Null texts are treated as empty."""
        if self._stems:
            words, indices, offsets = index_words(texts)
            id_lists = self._word_ids(words).take(indices) if len(words) else _NO_LISTS
        else:
            id_lists = _tokenize_to_id_lists(texts.fill_null(""), self._tokenize)
            offsets = np.arange(len(texts) + 1)
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[offsets].astype(
            np.int64
        )
