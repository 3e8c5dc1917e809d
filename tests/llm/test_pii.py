"""All addresses, numbers and credentials in this module are synthetic test data."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.pii import PiiModel
from quayside.llm.pii_candidates import RULE_KINDS, find_rule_spans
from quayside.llm.pii_examples import made_up_example, generate_synthetic_examples
from quayside.llm.queries import personal_data
from quayside.sources.inputs import read_input
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    generate_text,
    get_preserved_columns,
    with_clashing_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1",
    "255.",
    "256.",
    "+",
    " ",
    "-",
    "(",
    "\n",
    "0000",
    "4111 1111 ",
    "é😀",
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.train(generate_synthetic_examples(spark))


def find_spans_with_reference_regexes(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_card_number(value):
        doubled = [
            digit * 2 - 9 * (digit > 4) for digit in extract_digits(value)[-2::-2]
        ]
        return (
            12 <= len(extract_digits(value)) <= 19
            and sum(extract_digits(value)[::-2] + doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None, derandomize=True, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference_regexes(text):
    assert sorted(find_rule_spans(text)) == sorted(
        find_spans_with_reference_regexes(text)
    )


def test_keeps_rule_spans_and_adds_only_secrets_and_cards_adjacent_to_numbers(
    spark, medium_tables
):
    result_df = personal_data(spark, medium_tables).join(
        read_input(spark, medium_tables, "documents"), "doc_id"
    )
    for row in result_df.collect():
        rule_spans = [
            ":".join(map(str, span))
            for span in find_spans_with_reference_regexes(row.text)
        ]
        secret_spans = [
            "secret:%d:%d" % match.span(1)
            for match in re.finditer(r'token = "(\w+)"', row.text)
        ]
        card_matches = [
            match
            for match in re.finditer(r"\b\d{16}\b", row.text)
            if find_spans_with_reference_regexes(match[0])
        ]
        account_spans = [
            "account:%d:%d" % match.span()
            for match in card_matches
            if "card:%d:%d" % match.span() not in rule_spans
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in RULE_KINDS) == len(rule_spans)
        assert set(filter(None, row.spans.split(","))) == {
            *rule_spans,
            *secret_spans,
            *account_spans,
        }


def test_high_recall_and_low_false_positive_rate_on_held_out_examples(model):
    texts, ground_truth = zip(*map(made_up_example, range(100_000, 102_000)))
    predictions = model.find_spans(pa.array(texts)).to_pylist()
    true_positives = [
        any(
            span["start"] <= true_spans[0].start and true_spans[0].end <= span["end"]
            for span in spans
        )
        for spans, true_spans in zip(predictions, ground_truth)
        if true_spans
    ]
    false_positives = [
        any(span["kind"] not in RULE_KINDS for span in spans)
        for spans, true_spans in zip(predictions, ground_truth)
        if not true_spans
    ]
    assert sum(true_positives) / len(true_positives) > 0.97
    assert sum(false_positives) / len(false_positives) < 0.02


def test_redaction_uses_context_and_handles_edge_case_rows(spark, model):
    long_text = (
        f"{generate_text(1, 100_000)} {'a' * 300_000} {'7' * 300_000} {'1-' * 3_000} "
    )
    cases = {
        "Her SSN is 219099999 now": "Her SSN is <IDENTITY> now",
        "Her order is 219099999 now": "Her order is 219099999 now",
        'api_key = "0f3a9c77b21d4e56a8b90c1d2e3f4a5b"': 'api_key = "<SECRET>"',
        "commit 0f3a9c77b21d4e56a8b90c1d2e3f4a5b": "commit 0f3a9c77b21d4e56a8b90c1d2e3f4a5b",
        "😀 (212) 555-0147 or pat [at] example [dot] org": "😀 <CONTACT> or <CONTACT>",
        "pay 4111 1111 1111 1111 12/31 today": "pay <ACCOUNT> 12/31 today",
        "pat@192.0.2.1 wrote on 2026-02-09 at 18:04:51": "<EMAIL> wrote on 2026-02-09 at 18:04:51",
        long_text + "pat@example.org": long_text + "<EMAIL>",
        "": "",
        None: None,
    }
    redacted_df = model.redact(
        with_clashing_columns(documents(spark, [(None, text) for text in [*cases, ""]]))
    )
    assert_rows(
        redacted_df.select("redacted"), [(text,) for text in [*cases.values(), ""]]
    )
    assert get_preserved_columns(redacted_df) == set(CLASHING_NAMES) - {"spans"}


def test_untrained_model_returns_only_rule_spans(spark):
    untrained_model = PiiModel.train(generate_synthetic_examples(spark, count=0))
    (spans,) = untrained_model.find_spans(
        pa.array(["pat@example.org, ssn 219-09-9999"])
    ).to_pylist()
    assert [span["kind"] for span in spans] == ["email"]
