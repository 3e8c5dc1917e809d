"""Test CSV parsing from files and uploads. All malformed text is synthetic test data."""

import itertools

import pytest

from quayside.plans.shop import ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.sources.csv_files import CsvFormat, write_csv
from quayside.sources.csv_lines import SchemaMismatchError
from quayside.sources.inputs import UPLOAD_SCHEMA
from quayside.sources.uploads import check_headers, find_malformed_lines, read_uploads
from tests.comparison import assert_rows
from tests.rows import NAN, make_df

HEADER = "product_id,department_id,department,product_name"

LINES = {
    "1,2,Tea,Sieve": (1, 2, "Tea", "Sieve"),
    '"1","+2","Plants, Seeds","12\\" pot"': (1, 2, "Plants, Seeds", '12" pot'),
    "1,2, Tea ,\U0001f33f": (1, 2, " Tea ", "\U0001f33f"),
    '7.0, 7,"",NULL': (None, None, None, "NULL"),
    "9223372036854775808,-9223372036854775808,,": (None, -(2**63), None, None),
    "1,2": (1, 2, None, None),
    "1,2,Tea,Sieve,extra": (1, 2, "Tea", "Sieve"),
    "1;2;Tea;Sieve": (None, None, None, None),
}


def uploads(spark, *contents, dataset="products"):
    rows = [
        (upload_id, f"raw/{dataset}/a.csv", None, content)
        for upload_id, content in enumerate(contents)
    ]
    return make_df(spark, UPLOAD_SCHEMA, rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_and_uploads_parse_identically(spark, tmp_path, end):
    text = end.join(["", "  ", HEADER, *LINES, "", " "])
    (tmp_path / "a [1].csv").write_bytes(text.encode())
    assert_rows(
        CsvFormat().read(spark, str(tmp_path / "a [1].csv"), PRODUCTS.schema),
        LINES.values(),
    )
    assert_rows(
        CsvFormat().parse(spark, str(tmp_path / "a [1].csv"), PRODUCTS.schema),
        LINES.values(),
    )
    assert_rows(
        read_uploads(uploads(spark, text), PRODUCTS).drop("upload_id"), LINES.values()
    )


def test_malformed_lines_are_counted_and_numbered_across_file_splits(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        *[" " * 30] * 100,
        HEADER.upper(),
        *["1,,Tea,Sieve"] * 800,
        "",
        "7.0,2,Tea,Sieve",
        HEADER,
        "1,2",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with pytest.raises(SchemaMismatchError) as exc_info:
        CsvFormat(strict=True).parse(spark, str(tmp_path / "a.csv"), PRODUCTS.schema)
    assert (
        exc_info.value.status,
        exc_info.value.bad_lines,
        exc_info.value.first_bad_line,
    ) == ("malformed", 3, 903)


def test_first_line_of_upload_is_always_skipped(spark):
    parsed_df = read_uploads(uploads(spark, "", HEADER, "1,1,a,b\n2,2,c,d"), PRODUCTS)
    assert_rows(parsed_df, [(2, 2, 2, "c", "d")])


def test_amounts_accept_only_decimals_or_nan(spark):
    amounts = {
        "9.5": 9.5,
        "-.5": -0.5,
        "7.": 7.0,
        "+1E2": 100.0,
        "NaN": NAN,
        "$9.50": None,
        " 7": None,
        "7d": None,
    }
    text = "\n".join(
        ["header", *(f",{order_id},,,{cell}," for order_id, cell in enumerate(amounts))]
    )
    parsed_df = read_uploads(uploads(spark, text, dataset="orders"), ORDERS)
    assert_rows(
        parsed_df.select("order_id", "total_amount"), enumerate(amounts.values())
    )


def test_long_quoted_cell_is_not_truncated(spark):
    content = "\n" * 50_000 + HEADER + '\n1,2,Tea,"' + 'a,\\"' * 50_000 + '"'
    assert (
        read_uploads(uploads(spark, content), PRODUCTS).first().product_name
        == 'a,"' * 50_000
    )


def test_malformed_lines_are_reported_with_line_number_and_reason(spark):
    text = f'\n{HEADER}\r\n1,2,"a,b",c\n\n1,2\r\n1,2,a,b,\nx,y,a,b\n,7.0,,\n'
    assert_rows(
        find_malformed_lines(uploads(spark, text), SHOP_DATASETS).drop(
            "upload_id", "dataset"
        ),
        [
            (5, "too_few_cells", None, "1,2"),
            (6, "too_many_cells", None, "1,2,a,b,"),
            (7, "bad_type", "product_id", "x,y,a,b"),
            (8, "bad_type", "department_id", ",7.0,,"),
        ],
    )


def test_headers_are_validated_against_schema(spark):
    cases = {
        f"\ufeff\r\n{HEADER.upper()}\r\n1": ("match", "", 0),
        '"department_id","product_id",department,product_name': ("reordered", "", 0),
        "product_id, department,product_name,": (
            "mismatch",
            "department_id,department",
            2,
        ),
        f"{HEADER},department": ("mismatch", "", 0),
        "\ufeff \n ": ("empty", None, None),
    }
    expected = [
        (upload_id, "products", *result)
        for upload_id, result in enumerate(cases.values())
    ]
    assert_rows(check_headers(uploads(spark, *cases), SHOP_DATASETS), expected)


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, tmp_path):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(4)
            for chars in itertools.product('a\\",\n\r ', repeat=length)
        ),
    ]
    rows = [(product_id, None, text, text) for product_id, text in enumerate(texts)]
    write_csv(make_df(spark, PRODUCTS.schema, rows), str(tmp_path / "out"))
    lossless_format = CsvFormat(multiline=True, null_text="\\N")
    assert_rows(
        lossless_format.read(spark, str(tmp_path / "out"), PRODUCTS.schema), rows
    )
