import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quayside.llm.tokens import TOKEN_DTYPE, Encoder, tokenizer_file


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_ascii_and_unicode_text(name, medium_tables):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    rng = random.Random(1)
    fragments = [
        *map(chr, range(384)),
        *" ., " * 30,
        "'s",
        "̌",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    synthetic_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(3000)]
    corpus_texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")["text"]
        .drop_null()
        .to_pylist()
    )
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for texts in (["Only plain Words."], ["1 ?"], synthetic_texts, corpus_texts):
        actual_ids = [
            np.frombuffer(token_bytes, TOKEN_DTYPE).tolist()
            for token_bytes in encoder.encode(pa.array(texts)).to_pylist()
        ]
        assert actual_ids == [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
