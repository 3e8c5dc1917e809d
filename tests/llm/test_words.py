import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.words import ALPHANUMERIC, NON_SPACE, blocks, split_words

TEXTS = st.lists(
    st.none() | st.text("aAb1 \t\n\x0b.é😀\x00\u00a0", max_size=12), max_size=6
)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS, letters=st.sampled_from([NON_SPACE, ALPHANUMERIC]))
def test_split_words_matches_regex_tokenization(texts, letters):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:], letters)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    expected = [
        re.findall(letters + b"+", (text or "").encode().lower()) for text in texts
    ]
    assert [tokens[start:end] for start, end in pairwise(words.offsets)] == expected
    assert len(words.vocabulary) == len(set(tokens))


def test_blocks_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * 50, None, "y", "z" * 7, "", "w" * 7])
    text_blocks = [texts[block].to_pylist() for block in blocks(texts, size=10)]
    assert sum(text_blocks, []) == texts.to_pylist()
    assert len(text_blocks) > 1 and all(text_blocks)
