"""Synthetic labelled sentences for training the PII span model when no annotated data is available.

All values are randomly generated. Half of the sentences contain PII and the rest contain similar non-PII
values. Some sentences in each class omit the context keyword so that the model also learns formats.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quayside.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)
from quayside.llm.tasks import ship_library

# In a format, <d3> expands to three characters from alphabet d, and <l3-9> to between three and nine from l.
_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "a": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*",
}

# Formats that are identifiable as PII without context.
_UNAMBIGUOUS_FORMATS = {
    "contact": (
        *(
            "(<n1><d2>) <d3>-<d4>",
            "<n1><d2>-<d3>-<d4>",
            "<n1><d2>.<d3>.<d4>",
            "0<n1> <d2> <d2> <d2> <d2>",
        ),
        *(
            "0<n1><d1> <d4> <d4>",
            "0<n1><d1-3>/<d6-7>",
            "<l3-9> [at] <l4-9> [dot] <l2-3>",
        ),
        *(
            "<l3-6>.<l3-9>(at)<l4-9>.<l2-3>",
            "<l3-9> at <l4-9> dot <l2-3>",
            "<l3-9><d2> @ <l4-9>.<l2-3>",
        ),
    ),
    "device": (
        "2<h3>:<h3-4>:<h4>:<h4>:<h4>:<h1-4>:<h4>:<h4>",
        "fe80::<h4>:<h3-4>:<h4>",
        ":".join(["<h2>"] * 6),
    ),
    "account": (
        *(
            "4<d3> <d4> <d4> <d3>~",
            "5<d3>-<d4>-<d4>-<d3>~",
            "4<d14>~",
            "<n1><d14>~",
            "37<d2> <d6> <d4>~",
        ),
        *(
            "DE~~<d18>",
            "GB~~ <u4> <d4> <d4> <d4> <d2>",
            "FR~~ <d4> <d4> <d4> <d4> <d4> <d3>",
        ),
    ),
    "identity": ("<d3>-<d2>-<d4>",),
    "secret": (
        "AKIA<U15><d1>",
        "ghp_<a35><d1>",
        "sk-<d1><a31-47>",
        "xoxb-<d11>-<a24>",
        "AIza<a34><d1>",
    ),
}

# Formats that count as PII only when preceded by a PII keyword.
_AMBIGUOUS_FORMATS = {
    "contact": ("<n1><d9>", "<d3>-<d4>", "<d3> <d3> <d3-4>", "0<d9-10>"),
    "account": ("4<d3> <d4> <d4> <d3>^", "<d15>^"),
    "identity": ("<d9>", "<d3> <d2> <d4>", "<u1-2><d7-8>"),
    "secret": (
        "<h32>",
        "<h40>",
        "<h64>",
        "<d1><a19-43>",
        "<p7-15><d1>",
        "<l5-9><d2-4>",
    ),
}

_NON_PII_FORMATS = (
    *(
        "20<d2>-0<n1>-1<d1>",
        "1<d1>/0<n1>/19<d2>",
        "19<d2>-20<d2>",
        "1<d1>:<n1><d1>:<n1><d1>",
        "<d1-2>.<d2>.<d2-4>",
    ),
    *(
        "20<d2>-0<n1>-2<d1> 0<d1>:<d2>:<d2>",
        "$<d1-4>.<d2>",
        "<d2-3>-<d2-3>",
        "<n1> <d3> <d3>",
        "<d1-2>.<d4-8>",
    ),
    *(
        "978-<d1>-<d3>-<d5>-<d1>",
        "#<d7-12>",
        "<d7-13>",
        "<d2> <d2> <d2>",
        "<n3>.<n3>.<d3>.<d2-3>",
    ),
    *(
        "<h8>-<h4>-<h4>-<h4>-<h12>",
        "<l4-9>_<l4-9>_<l4-9>_<d1-4>",
        "https://<l5-9>.example/<l4-9>/<d4>/<l6-12>",
    ),
    *("<l6-14>", "<u1><l5-12>", "<l3-9> at <l4-9>.<l2-3>", "<l3-8>.<l3-8>(<l1-5>)"),
)

# Unrelated numbers adjacent to a value, which the strict rules mistakenly match as part of it.
_ADJACENT_NUMBER_TEMPLATES = (
    "{} <d2>/<d2>",
    "{} <d5-16>",
    "<d1-16> {}",
    "<d2>.<d2>.<d2>.<d2> {}",
)

_KEYWORD_TEMPLATES = (
    "{} {}",
    "{}: {}",
    "{} is {}",
    "{} number {}",
    "{} me on {}",
    '{} = "{}"',
    "{}={}",
    '"my_{}": "{}"',
)


def generate_synthetic_examples(spark: SparkSession, count: int = 8_000) -> DataFrame:
    """Generate `count` rows of `text` with labelled PII `spans`. Each row is deterministic, seeded by its index."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        )
        for batch in batches:
            texts, spans = zip(*map(made_up_example, batch["id"].to_pylist()))
            yield pa.record_batch(
                {"text": pa.array(texts), "spans": pa.array(spans, spans_type)}
            )

    ship_library(spark)
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return spark.range(count).mapInArrow(generate_batches, schema)


def made_up_example(seed: int) -> tuple[str, list[Span]]:
    rng = random.Random(seed)
    is_pii = rng.random() < 0.5
    is_ambiguous = rng.random() < 0.45
    formats = (
        _AMBIGUOUS_FORMATS
        if is_ambiguous
        else _UNAMBIGUOUS_FORMATS if is_pii else {"": _NON_PII_FORMATS}
    )
    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in formats.items()
            for template in templates
        ]
    )
    value = phrase = _filled(template, rng)
    if (is_pii and is_ambiguous) or rng.random() < 0.6:
        keywords = (
            PII_KEYWORDS[kind]
            if is_pii
            else rng.choice([NON_PII_KEYWORDS, [_filled("<l2-9>", rng)]])
        )
        phrase = rng.choice(_KEYWORD_TEMPLATES).format(rng.choice(keywords), value)
    if kind in ("account", "secret") and rng.random() < 0.4:
        phrase = _filled(rng.choice(_ADJACENT_NUMBER_TEMPLATES), rng).format(phrase)
    prefix = "".join(_filled("<l1-9> ", rng) for _ in range(rng.randrange(6)))
    text = (
        prefix
        + phrase
        + rng.choice(["", ".", ","])
        + _filled(" <l1-9>" * rng.randrange(4), rng)
    )
    start = text.index(value, len(prefix))
    return text, [Span(kind, start, start + len(value))] if is_pii else []


def _filled(template: str, rng: random.Random) -> str:
    """Fill `template` randomly. `~` becomes a valid Luhn check digit, `^` an invalid one, `~~` IBAN check digits."""

    def expand_field(field: re.Match) -> str:
        return "".join(
            rng.choices(
                _ALPHABETS[field[1]],
                k=rng.randint(int(field[2]), int(field[3] or field[2])),
            )
        )

    value = re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_field, template)
    if "~~" in value:
        return value.replace(
            "~~", f"{98 - iban_remainder(value.replace('~~', '00')):02}"
        )
    if value.endswith(("~", "^")):
        candidates = (value[:-1] + digit for digit in rng.sample(string.digits, 10))
        return next(
            number
            for number in candidates
            if passes_luhn(re.sub(r"\D", "", number)) == value.endswith("~")
        )
    return value
