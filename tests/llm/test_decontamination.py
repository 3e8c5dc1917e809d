import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import decontamination
from quayside.llm.decontamination import drop_contaminated, find_contamination
from quayside.llm.suffix_array import SuffixArray, build_suffix_array
from quayside.llm.words import split_words
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_numbered_documents,
    generate_text,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import make_df

ITEM_SCHEMA = "item_id long, text string"
WORD_LISTS = st.lists(
    st.lists(st.sampled_from("aab"), max_size=10), min_size=1, max_size=4
)
THOROUGH_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@THOROUGH_SETTINGS
@given(tokens=st.lists(st.integers(0, 2), max_size=40))
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 9]
    assert build_suffix_array(np.array(tokens)).tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@THOROUGH_SETTINGS
@given(docs=WORD_LISTS, items=WORD_LISTS, window=st.integers(1, 4))
def test_search_returns_exactly_the_maximal_matches(docs, items, window):
    expected = [
        (doc_index, start, item_index, item_start, length)
        for doc_index, doc_words in enumerate(docs)
        for item_index, item_words in enumerate(items)
        for start in range(len(doc_words))
        for item_start in range(len(item_words))
        if (
            length := len(
                os.path.commonprefix([doc_words[start:], item_words[item_start:]])
            )
        )
        >= min(window, len(item_words))
        and not (
            start and item_start and doc_words[start - 1] == item_words[item_start - 1]
        )
    ]
    tokenized_docs, tokenized_items = (
        split_words(pa.array(map(" ".join, word_lists))) for word_lists in (docs, items)
    )
    assert sorted(
        SuffixArray(tokenized_docs).matches(tokenized_items, window)
    ) == sorted(expected)


def test_finds_longest_match_regardless_of_benchmark_partitioning(spark, monkeypatch):
    first = generate_text("first", 40).split()
    second = generate_text("second", 20).split()
    text = " ".join(
        [
            *first[:10],
            "gap",
            *first[20:35],
            *second[:12],
            generate_text("rest", 100_000),
            *first[:9],
        ]
    )
    items = [
        (1, " ".join(first)),
        (2, " ".join([*first[30:35], *second])),
        *((item_id, generate_text(item_id, 20)) for item_id in (3, 4)),
    ]
    expected = [
        (0, 100_047, 37, [("1", 15, 11, 20), ("2", 17, 21, 0)], True),
        (1, 0, 0, [], False),
    ]
    for part_bytes in (10_000, 150):
        monkeypatch.setattr(decontamination, "BENCHMARK_PART_BYTES", part_bytes)
        result_df = find_contamination(
            make_numbered_documents(spark, [text, None]),
            make_df(spark, ITEM_SCHEMA, items),
        )
        assert result_df.orderBy("doc_id").collect() == expected


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(spark):
    benchmark_text = generate_text("item", 12)
    clean_rows = [
        (1, "fine"),
        (1, "fine"),
        (None, "fine"),
        (2, None),
        (3, ""),
        (4, benchmark_text.rsplit(" ", 3)[0]),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *clean_rows,
                (1, benchmark_text),
                (None, benchmark_text.upper()),
                (5, "So: tiny, ITEM!"),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs,
        make_df(
            spark,
            ITEM_SCHEMA,
            [(None, benchmark_text), (1, "tiny item"), (2, None), (3, "?")],
        ),
    )
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    assert get_preserved_columns(clean_df) == set(CLASHING_NAMES)
