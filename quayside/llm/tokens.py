"""Encode batches of texts as little-endian uint32 token IDs."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quayside.llm.words import to_binary_array, flatten_to_bytes, split_words

TOKEN_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 48 * 2**20

_WORD_BATCH_SIZE = 256
_MAX_CHUNKS = 100
_PROBE_TEXT = " It's\ta  Test,\n\n(é) 12 \r\n... "
_LATIN_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,]?)")


class Encoder:
    """Caching encoder that produces the same IDs as the tokenizer with `add_special_tokens=False`.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a text's IDs are the concatenated IDs of its
    words. Each word is then tokenized once and cached, which is several times faster than encoding full texts.
    Plain Latin words go directly to the tokenizer's model if a probe confirms that this fast path gives the same IDs.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        has_word_suffix = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        )
        self._by_word = has_word_suffix and self._whole(_PROBE_TEXT) == b"".join(
            map(self._whole, _PROBE_TEXT.split())
        )
        self._marks = {mark: self._whole(mark) for mark in ("", ".", ",")}
        self._spellings = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._skips_steps = self._by_word and all(
            self._plain(_LATIN_LETTERS, mark) == self._whole(_LATIN_LETTERS + mark)
            for mark in self._marks
        )
        self._words = self._ids = pa.chunked_array([], pa.large_binary())
        self._used_again = np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the packed token IDs of each text. Null texts produce no tokens."""
        if not self._by_word:
            return pa.array(
                [self._whole(text or "") for text in texts.to_pylist()],
                pa.large_binary(),
            )
        words = split_words(texts, fold_case=False)
        data, offsets = flatten_to_bytes(self._recall(words.vocabulary).take(words.ids))
        return to_binary_array(data, offsets[words.offsets])

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        ).tobytes()

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if splitter is None
            else "".join(part for part, _ in splitter.pre_tokenize_str(normalized))
        )

    def _plain(self, letters: str, mark: str) -> bytes:
        ids = [
            token.id
            for token in self._tokenizer.model.tokenize(
                letters.translate(self._spellings)
            )
        ]
        return struct.pack(f"<{len(ids)}I", *ids) + self._marks[mark]

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. When the cache is full, evict entries that were not reused."""
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES and len(
            self._words
        ):
            self._words, self._ids = self._words.filter(
                self._used_again
            ), self._ids.filter(self._used_again)
            self._used_again = np.zeros(len(self._words), bool)
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        is_hit = vocab_indices >= 0
        is_miss = np.ones(len(vocabulary), bool)
        is_miss[vocab_indices[is_hit]] = False
        misses = vocabulary.filter(is_miss)
        cached_ids = self._ids.filter(is_hit)
        batches = [
            self._each(misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        ]
        new_ids = pa.chunked_array(batches, pa.large_binary()).combine_chunks()
        self._used_again = np.append(
            self._used_again | is_hit, np.zeros(len(misses), bool)
        )
        self._words, self._ids = _append_chunk(self._words, misses), _append_chunk(
            self._ids, new_ids
        )
        vocab_order = np.argsort(
            np.append(vocab_indices[is_hit], np.flatnonzero(is_miss))
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(vocab_order)

    def _each(self, words: pa.Array) -> pa.Array:
        decoded = words.cast(pa.large_string()).to_pylist()
        matches = [
            self._skips_steps and _PLAIN_WORD.fullmatch(word) for word in decoded
        ]
        fallback_ids = iter(
            self._in_full([word for word, match in zip(decoded, matches) if not match])
        )
        ids = [
            self._plain(*match.groups()) if match else next(fallback_ids)
            for match in matches
        ]
        return pa.array(ids, pa.large_binary())

    def _in_full(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(
            np.array(encoding.ids, TOKEN_DTYPE), offsets * TOKEN_DTYPE.itemsize
        ).to_pylist()


def _append_chunk(values: pa.ChunkedArray, chunk: pa.Array) -> pa.ChunkedArray:
    """Append a chunk without copying, except to compact the existing chunks once they reach `_MAX_CHUNKS`."""
    chunks = (
        values.chunks if values.num_chunks < _MAX_CHUNKS else [values.combine_chunks()]
    )
    return pa.chunked_array([*chunks, chunk])


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return Encoder(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
