"""PII span detection: strict rules whose matches are always accepted, and loose patterns that generate candidates."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("contact", "device", "account", "identity", "secret")
KINDS = (*RULE_KINDS, *LEARNED_KINDS)

# Any line containing a span matches this pattern, and spans never cross line boundaries.
PREFILTER_PATTERN = r"[0-9@=:]|dot|at[\])]"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_LOCAL_PART}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Anchoring to the start of a run of local-part characters finds the same matches in linear time on very long runs.
_EMAIL_FROM_RUN_START = re.compile(rf"(?<!{_LOCAL_PART}){_EMAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?[\[(]at[\])] ?| at | @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_CANDIDATE_PATTERNS = (
    (
        "contact",
        rf"(?<![.+-])(?=([\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}\w{{2,24}}){{1,3}}))",
    ),
    ("contact", r"(?=(\(?\d{1,5}\)?(?:[ ./-]\(?\d{2,8}\)?){1,4}(?<!\))|\d{7,13})\b)"),
    (
        "device",
        r"(?<!:)(?=([0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})\b)",
    ),
    ("account", r"(?=(\d{4}([ -]?)\d{4}\2\d{4}\2\d{4}|\d{4}[ -]?\d{6}[ -]?\d{5})\b)"),
    ("account", r"(?=([A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?)\b)"),
    ("identity", r"(?=(\d{3}([ -]?)\d{2}\2\d{4}|[A-Z]{1,2}\d{7,8})\b)"),
    ("secret", r"(?<![+/-])(?=[A-Za-z_+/-]*\d)([\w+/-]{16,}=*)"),
    ("secret", r"[A-Za-z_]{2,40}[\"']? ?[=:] ?[\"']?([^\s\"']{5,}[^\s\"'.,;)])"),
    ("secret", r"(?<!\S)(?=[^\s\d]{1,16}\d)([\w!#$%&*]{6,20})(?=[.,]?(?!\S))"),
)
_CANDIDATE_REGEXES = [
    (kind, re.compile(rf"(?<!\w){pattern}", re.ASCII))
    for kind, pattern in _CANDIDATE_PATTERNS
]

# Context keywords that typically precede each kind of PII, and those that precede similar non-PII values.
PII_KEYWORDS = {
    "contact": (
        "call",
        "phone",
        "tel",
        "telephone",
        "mobile",
        "cell",
        "fax",
        "email",
        "mail",
        "write",
        "contact",
    ),
    "device": ("ip", "ipv", "mac", "address", "host", "client", "inet"),
    "account": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "iban",
        "account",
        "credit",
        "debit",
    ),
    "identity": ("ssn", "social", "security", "passport", "taxpayer", "insurance"),
    "secret": (
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
        "auth",
        "credential",
    ),
}
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "ticket",
        "serial",
        "part",
        "model",
        "sku",
        "isbn",
        "doi",
        "tracking",
        "ref",
        "id",
    ),
    *("version", "build", "commit", "sha", "md", "hash", "checksum", "digest", "uuid"),
    *("date", "time", "total", "price", "page", "pages", "population", "score", "size"),
)

_CONTEXT_CHARS = 48
_CONTEXT_WORDS = 4
_KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "gho_", "sk-", "sk_live_", "xoxb-", "eyJ")


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    span: Span
    features: list[float]


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each strict rule's leftmost matches that pass validation. Spans of different kinds may overlap."""
    for start, end in _find_candidate_lines(text):
        position = start
        while match := _EMAIL.match(
            text, position, end
        ) or _EMAIL_FROM_RUN_START.search(text, position, end):
            position = match.end()
            yield Span("email", *match.span())
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
                if is_valid(match[0])
            )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield all candidate pattern matches, including overlapping ones, with their format and context features."""
    for start, end in _find_candidate_lines(text):
        for pattern_index, (kind, pattern) in enumerate(_CANDIDATE_REGEXES):
            for match in pattern.finditer(text, start, end):
                span = Span(kind, *match.span(1))
                before = text[max(start, span.start - _CONTEXT_CHARS) : span.start]
                context = _context_features(
                    kind, before, after=text[span.end : span.end + 2]
                )
                pattern_one_hot = [
                    pattern_index == i for i in range(len(_CANDIDATE_REGEXES))
                ]
                yield Candidate(
                    span, [*pattern_one_hot, *_format_features(match[1]), *context]
                )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    for match in re.finditer(rf"(?:{PREFILTER_PATTERN})[^\n]*", text):
        yield text.rfind("\n", 0, match.start()) + 1, match.end()


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip(value: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    return 12 <= len(digits := _extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _format_features(value: str) -> list[float]:
    length = len(value)
    num_digits = len(_extract_digits(value))
    run_sizes = [len(run) for run in re.findall("[0-9A-Za-z]+", value)] or [0]
    return [
        *(min(length, 64), min(num_digits, 32), num_digits / length),
        *(sum(map(str.isupper, value)) / length, sum(map(str.islower, value)) / length),
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(
            min(n, 16)
            for n in (
                len(run_sizes),
                run_sizes[0],
                run_sizes[len(run_sizes) // 2],
                run_sizes[-1],
                max(run_sizes),
            )
        ),
        *(
            separator in value
            for separator in (" ", "-", ".", "/", "(", "_", "::", "dot", " at ")
        ),
        *(value[0] == "0", value[0] in "3456", value.startswith(_KEY_PREFIXES)),
        bool(re.fullmatch("[0-9a-fA-F]+", value)),
        bool(
            re.match(
                r"(19|20)\d\d[./-](\d\d[./-]|19|20)\d\d\b|\d\d[./-]\d\d[./-](19|20)\d\d\b",
                value,
            )
        ),
        _is_card(value)
        or bool(
            re.fullmatch("[A-Z]{2}[0-9A-Z ]{12,40}", value)
            and iban_remainder(value) == 1
        ),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words = re.findall(r"[^\W\d_]+", before.lower())[-_CONTEXT_WORDS:]

    def score_proximity(keywords: tuple[str, ...]) -> float:
        return max(
            (1 / (len(words) - i) for i, word in enumerate(words) if word in keywords),
            default=0,
        )

    return [
        *(score_proximity(PII_KEYWORDS[kind]), score_proximity(NON_PII_KEYWORDS)),
        *(
            bool(re.search(suffix, before))
            for suffix in (
                r"[=:] ?[\"']?\Z",
                r"\d\)?[ .,/:-]\(?\Z",
                r"[#$/-]\Z",
                r"\(\Z",
            )
        ),
        bool(re.match(r"[.,/:-]\w", after)),
    ]
