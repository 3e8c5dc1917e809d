from quayside.llm.line_dedup import remove_boilerplate
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import make_df

SCHEMA = "doc_id long, source string, text string"


def test_removes_line_only_from_sites_where_it_exceeds_ratio(spark):
    pages = [("small", "Menu\none"), ("small", "two\n  Menu\r"), ("small", "three")]
    pages += [
        ("large", "Menu\none"),
        ("large", "Menu\nMenu\nMenu"),
        ("large", "two"),
        ("large", "three"),
    ]
    pages += [("single", "Menu")]
    docs = make_df(
        spark, SCHEMA, [(doc_id, *page) for doc_id, page in enumerate(pages)]
    )
    cleaned_df = remove_boilerplate(docs, ratio=0.5, min_pages=2)
    unchanged_rows = [(doc_id, *page, 0) for doc_id, page in enumerate(pages)][2:]
    assert_rows(
        cleaned_df, [(0, "small", "one", 1), (1, "small", "two", 1), *unchanged_rows]
    )


def test_handles_nulls_blank_lines_and_duplicate_rows(spark):
    rows = [
        (1, None, "Menu\n\na\na\n"),
        (1, None, "b\nMenu\n\nMenu"),
        (None, None, "Menu\n\nc"),
        (2, None, None),
    ]
    rows += [(3, None, ""), (4, None, "Menu"), (4, None, "Menu")]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(make_df(spark, SCHEMA, rows)), min_pages=3
    )
    expected = [
        (1, "\na\na\n", 1),
        (1, "b\n", 2),
        (None, "\nc", 1),
        (2, None, 0),
        (3, "", 0),
        (4, "", 1),
        (4, "", 1),
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "removed_lines"), expected)
    assert get_preserved_columns(cleaned_df) == set(CLASHING_NAMES)


def test_duplicate_pages_count_once_and_keep_their_content(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    bodies = ["An article\nin two lines"] * 3000 + [f"page {i}" for i in range(9)]
    docs = make_df(
        spark,
        SCHEMA,
        [(doc_id, "site", f"Menu\n{body}") for doc_id, body in enumerate(bodies)],
    )
    assert_rows(
        remove_boilerplate(docs).select("text", "removed_lines"),
        [(body, 1) for body in bodies],
    )


def test_duplicate_pages_do_not_mask_boilerplate_on_other_pages(spark):
    texts = ["Not found"] * 1000 + [f"Menu\npage {i}" for i in range(5)]
    cleaned_df = remove_boilerplate(
        make_df(
            spark, SCHEMA, [(doc_id, "site", text) for doc_id, text in enumerate(texts)]
        )
    )
    assert_rows(
        cleaned_df.select("text"), [(text.removeprefix("Menu\n"),) for text in texts]
    )


def test_handles_very_long_pages_of_mostly_boilerplate(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    boilerplate = "\n".join(map(str, range(100_000)))
    docs = make_df(
        spark,
        SCHEMA,
        [(doc_id, "site", f"{boilerplate}\nown {doc_id}") for doc_id in range(2)],
    )
    cleaned_df = remove_boilerplate(docs, min_pages=2).select("text", "removed_lines")
    assert_rows(cleaned_df, [("own 0", 100_000), ("own 1", 100_000)])
