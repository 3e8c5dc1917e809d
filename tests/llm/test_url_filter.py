import math
import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from quayside.llm.queries import URL_RULES
from quayside.llm.segmentation import find_best_segmentation, count_words
from quayside.llm.url_filter import classify_urls
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    make_numbered_documents,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import make_df

WORDS = "free lucky bonus win garden news roads ro daily example net com org"


def run_url_filter(spark, urls, **options):
    pages_df = with_clashing_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )
    return classify_urls(
        pages_df, count_words(make_numbered_documents(spark, [WORDS] * 3)), **options
    ).orderBy("page_id")


def test_counts_words_across_documents(spark):
    counts_df = count_words(
        make_numbered_documents(
            spark, ["The cat; the café", None, "", "cat9the " + "x" * 99]
        )
    )
    assert_rows(counts_df, [("the", 3), ("cat", 2)])


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    for _ in range(100):
        word_probs = {
            "".join(rng.choices("ab", k=rng.randint(1, 3))): rng.random() / 5
            for _ in range(5)
        }
        name = "".join(rng.choices("abc", k=rng.randint(1, 8)))

        def compute_cost(words):
            return sum(
                (
                    -math.log(word_probs[word])
                    if word in word_probs
                    else 4 + math.log(10) * len(word)
                )
                for word in words
            )

        split_points = [
            points
            for count in range(len(name))
            for points in combinations(range(1, len(name)), count)
        ]
        candidates = [
            [name[start:end] for start, end in pairwise([0, *points, len(name)])]
            for points in split_points
        ]
        actual = find_best_segmentation(name, word_probs, unknown_cost=4)
        assert actual in candidates and compute_cost(actual) == pytest.approx(
            min(map(compute_cost, candidates))
        )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "HTTP://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/", "block"),
        "http://É.telecom/de/": ("É.telecom", "/de/", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://1.2/" + "x" * 5000: ("1.2", "/" + "x" * 5000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = run_url_filter(spark, [*cases, *cases], rules=URL_RULES)
    assert [
        tuple(row)
        for row in result_df.select("host", "path", "rule", "verdict").collect()
    ] == [*cases.values()] * 2
    assert get_preserved_columns(result_df) == set(CLASHING_NAMES) - {"rule", "verdict"}


def test_naive_bayes_learns_words_that_cooccur_with_blocked_words(spark):
    # All sites are fictional.
    blocked_urls = [
        f"http://{name}.example/{page}"
        for name in ("luckycasinobonus", "luckybonusbets")
        for page in range(8)
    ]
    allowed_urls = [
        f"http://{name}.example/{page}"
        for name in ("gardennews", "dailyroads")
        for page in range(12)
    ]
    unseen_urls = ["http://luckybonus.example/", "http://1.example/luckycasino"]
    rows = run_url_filter(spark, [*blocked_urls, *allowed_urls, *unseen_urls]).collect()
    assert [row.verdict for row in rows] == ["block"] * len(blocked_urls) + [
        "allow"
    ] * len(allowed_urls) + ["block", "block"]
    assert rows[0].words == ["lucky", "casino", "bonus", "example"]
    assert rows[-3].words == ["daily", "roads", "example"]

    examples_by_class = [rows[: len(blocked_urls)], rows[len(blocked_urls) : -1]]
    counts_by_class = [
        Counter(word for row in examples for word in row.words)
        for examples in examples_by_class
    ]
    vocab_size = len(counts_by_class[0] | counts_by_class[1])
    for row in rows:
        block_score, allow_score = (
            len(examples)
            * math.prod(
                (counts[word] + 0.1) / (counts.total() + 0.1 * vocab_size)
                for word in row.words
            )
            for examples, counts in zip(examples_by_class, counts_by_class)
        )
        assert row.block_probability == pytest.approx(
            block_score / (block_score + allow_score), abs=1e-8
        )
