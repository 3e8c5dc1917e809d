"""Dictionary-encode texts as arrays of word IDs for vectorized batch processing."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Byte classes that define word characters. Bytes from 0x80 up cover all non-ASCII characters.
NON_SPACE = rb"[^\x20\x09-\x0D]"
ALPHANUMERIC = rb"[0-9A-Za-z\x80-\xFF]"
ALPHABETIC = rb"[A-Za-z\x80-\xFF]"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text `i` consists of the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def blocks(texts: pa.Array, size: int = 2**20) -> Iterator[slice]:
    """Split `texts` into even slices of roughly `size` bytes. A slice exceeds its share by at most its first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    total_bytes = end_offsets.max(initial=1)
    boundaries = (
        np.flatnonzero(
            np.diff(
                (end_offsets - 1) * max(round(total_bytes / size), 1) // total_bytes
            )
        )
        + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if len(values) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets without copying. Inverse of `flatten_to_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, char_class: bytes = NON_SPACE, fold_case: bool = True
) -> Words:
    """Split texts into runs of bytes matching `char_class` and assign each distinct word a unique ID.

    `fold_case` lowercases ASCII letters only.
    """
    data, offsets = flatten_to_bytes(pc.ascii_lower(texts) if fold_case else texts)
    in_word = np.frombuffer(data.tobytes().translate(byte_table(char_class)), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    encoded = to_binary_array(
        data[in_word], np.append(0, np.cumsum(ends + 1 - starts))
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


@cache
def byte_table(*char_classes: bytes) -> bytes:
    """Build a `bytes.translate` table mapping each byte to the 1-based index of its first matching class, or 0."""
    return bytes(
        next(
            (
                index
                for index, pattern in enumerate(char_classes, 1)
                if re.fullmatch(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )
