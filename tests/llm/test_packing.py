from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm import tokens
from quayside.llm.packing import (
    OpenSequences,
    DocumentChunk,
    assemble_sequences,
    pack_documents,
)
from quayside.llm.queries import TOKENIZER
from quayside.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file
from quayside.sources.inputs import read_input
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "it",
    "'S",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\u00a0",
    "\u0301",
    "É",
    "ΟΣ",
    "12",
    "...",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def both_encoders(request):
    tokenizer_json = Path(tokenizer_file(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def ids_of(token_bytes):
    return np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()


def count_tokens_per_sequence(chunks):
    """Return the sorted per-sequence token counts, asserting that each sequence's chunks are contiguous."""
    by_sequence = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        by_sequence[chunk.sequence_id].append(chunk)
    for sequence_chunks in by_sequence.values():
        assert [chunk.offset for chunk in sequence_chunks] == [
            0,
            *accumulate(chunk.length for chunk in sequence_chunks[:-1]),
        ]
    return sorted(
        sequence_chunks[-1].offset + sequence_chunks[-1].length
        for sequence_chunks in by_sequence.values()
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join),
        max_size=4,
    )
)
def test_encoder_matches_tokenizer_under_cache_eviction(both_encoders, texts):
    encoder, reference_tokenizer = both_encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_BYTES", 500)
        encoded = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_of, encoded)) == [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_uses_best_fit_and_emits_fullest_sequence_when_none_fits():
    def get_packed_lengths(max_padding):
        chunks = [
            DocumentChunk(0, 0, length, memoryview(bytes(4 * length)))
            for length in (5, 7, 2, 6, 5)
        ]
        return [
            [chunk.length for chunk in sequence]
            for sequence in OpenSequences(10, 2, max_padding).place(chunks)
        ]

    assert get_packed_lengths(max_padding=1) == [[7, 2], [5, 5]]
    assert get_packed_lengths(max_padding=0) == [[7, 2, 1], [5, 5]]


def test_packing_many_partitions_is_lossless_with_little_padding(
    spark, small_tables, tokenizer
):
    docs = read_input(spark, small_tables, "documents")
    packed_df = pack_documents(
        docs.repartition(40),
        tokenizer_file(TOKENIZER),
        end_id=1,
        capacity=512,
        open_windows=3,
    )
    chunks = packed_df.orderBy("start").collect()
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(ids_of(chunk.ids)),
        )
        tokens_by_doc[chunk.doc_id] += ids_of(chunk.ids)
    assert tokens_by_doc == {
        row.doc_id: [*tokenizer.encode(row.text).ids, 1] for row in docs.collect()
    }
    assert all(
        chunk.length > 0 and chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id])
        for chunk in chunks
    )
    token_counts = count_tokens_per_sequence(chunks)
    assert 512 - 32 <= token_counts[2] and token_counts[-1] <= 512


def test_packs_all_edge_case_rows(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "no id"),
        (4, "twice"),
        (4, "twice"),
        (5, generate_text(1, 50_000)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    chunks = pack_documents(docs, tokenizer_file(TOKENIZER), end_id=1).collect()
    expected = Counter(
        (doc_id, token)
        for doc_id, text in rows
        for token in [*tokenizer.encode(text or "").ids, 1]
    )
    assert (
        Counter(
            (chunk.doc_id, token) for chunk in chunks for token in ids_of(chunk.ids)
        )
        == expected
    )
    assert count_tokens_per_sequence(chunks)[-1] == 2048


@pytest.mark.parametrize(("texts", "padding"), [(["a b", None], 0), (["a b", "c"], 3)])
def test_sequences_are_padded_unless_their_length_is_a_power_of_two(
    spark, tokenizer, texts, padding
):
    packed_df = pack_documents(
        make_numbered_documents(spark, texts),
        tokenizer_file(TOKENIZER),
        end_id=1,
        capacity=8,
        max_padding=0,
    )
    (sequence,) = assemble_sequences(packed_df, pad_id=0, capacity=8).collect()
    expected = [
        token for text in texts for token in [*tokenizer.encode(text or "").ids, 1]
    ]
    assert (sequence.input_ids, sequence.boundaries) == (
        expected + [0] * padding,
        [0, 3],
    )
