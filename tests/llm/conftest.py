from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import replace_words, generate_text

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}


def write_corpus(output_dir, **tables) -> str:
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write an edge-case corpus: nulls, blanks, unusual whitespace and Unicode, long text, duplicates and benchmark overlap."""
    long_text = generate_text("long", 40_000)
    benchmark_text = generate_text("item", 30)
    texts = [
        None,
        None,
        "",
        " ",
        "\t\n",
        "a",
        "A",
        " a",
        "É",
        "é",
        "a\u00a0b",
        "a\x0bb",
        "a b",
        "😀 \x00 x",
        "a " * 500,
    ]
    texts += [
        long_text,
        long_text + " ",
        replace_words(long_text, 39_999),
        long_text.replace(" ", "\r\n"),
        benchmark_text.upper(),
        f"{benchmark_text}, {benchmark_text}",
    ]
    texts += [f" Home \r\n{generate_text(seed, 60)}\n\nHome" for seed in range(12)]
    sources = ["a", None]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=[
            (7 - i, text, None, sources[i % 2], None) for i, text in enumerate(texts)
        ],
        labels=[(7, 0), (6, None), (5, 0), (-20, 1), (-21, 1), (-22, 1), (99, 1)],
        benchmark=[
            (10, benchmark_text),
            (9, benchmark_text),
            (9, benchmark_text),
            (1, None),
            (2, ""),
            (3, "a b"),
            (4, "a " * 12),
        ],
        pages=[
            (1, None, None),
            (2, "", ""),
            (3, "://", "<p>a</p>"),
            (4, "http://a.org/", None),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
