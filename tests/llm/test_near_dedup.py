import random
from fractions import Fraction
from itertools import combinations

import pytest

from quayside.llm import verification
from quayside.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from quayside.llm.verification import verify_links
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    replace_words,
    make_numbered_documents,
    generate_text,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import make_df


def brute_force_dedup(texts, threshold):
    def get_shingles(text):
        words = text.encode().lower().split()
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles, components = list(map(get_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and components[a] != components[b]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            min_id, max_id = sorted([components[a], components[b]])
            components = [
                min_id if component_id == max_id else component_id
                for component_id in components
            ]
    return [
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(components)
    ]


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = generate_text("edge", 104).split()
    chain = [
        replace_words(generate_text("chain", 100), *range(0, 10 * step, 10))
        for step in range(9)
    ]
    other_words = generate_text("below", 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:89]),
        " ".join(other_words),
        " ".join(other_words[:88]),
        *chain[::-1],
    ]
    result_rows = (
        find_near_duplicates(
            make_numbered_documents(spark, texts), SimilarityConfig(0.85)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result_rows] == [0, 0, 2, 3, *[4] * 9]


@pytest.mark.parametrize("threshold", ["0.8", "0.85"])
def test_large_clusters_spanning_many_blocks_match_brute_force(
    spark, settings, monkeypatch, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(verification, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(verification, "TILED_BLOCK_DOCUMENTS", 16)
    rng = random.Random(threshold)
    base_text = generate_text("base", 150)
    passage = generate_text("passage", 70)
    texts = [
        replace_words(base_text, *rng.sample(range(150), rng.randint(1, 6)), mark=i)
        for i in range(150)
    ]
    texts += [
        replace_words(text, rng.randrange(150), mark="again") for text in texts[:60]
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(0, 40))}" for seed in range(150)
    ]
    texts += [generate_text(seed, rng.randint(1, 80)) for seed in range(200, 260)] + [
        generate_text("copy", 30)
    ] * 200
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), SimilarityConfig(float(threshold))
    )
    assert_rows(result_df, brute_force_dedup(texts, Fraction(threshold)))


def test_edge_count_is_linear_in_cluster_size(spark):
    base_text = generate_text("base", 200)
    rows = [
        (0, doc_id, replace_words(base_text, doc_id % 200, mark=doc_id))
        for doc_id in range(1000)
    ]
    edges = verify_links(
        make_df(spark, "hub long, id long, text string", rows), 5, Fraction(4, 5)
    ).collect()
    assert {edge.anchor for edge in edges} == {0}
    assert len(edges) < 1020


def test_clusters_sharing_a_template_are_resolved_per_candidate_group(
    spark, monkeypatch
):
    captured_dfs = []
    original_compare = verification._compare_across_blocks
    monkeypatch.setattr(
        verification,
        "_compare_across_blocks",
        lambda *args: captured_dfs.append(args[0]) or original_compare(*args),
    )
    base_texts = [
        replace_words(
            generate_text("template", 300), *range(offset, 300, 60), mark=offset
        )
        for offset in (10, 25, 40)
    ]
    texts = [replace_words(base_texts[i % 3], i % 300, mark=i) for i in range(450)]
    hybrid_text = replace_words(
        replace_words(generate_text("template", 300), 10, 70, 130, mark=10),
        205,
        265,
        mark=25,
    )
    assert_rows(
        find_near_duplicates(make_numbered_documents(spark, [*texts, hybrid_text])),
        brute_force_dedup([*texts, hybrid_text], Fraction(4, 5)),
    )
    captured_dfs.clear()
    assert_rows(
        find_near_duplicates(make_numbered_documents(spark, texts)),
        brute_force_dedup(texts, Fraction(4, 5)),
    )
    assert captured_dfs and all(
        members_df.filter("NOT tied").isEmpty() for members_df in captured_dfs
    )


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    retained_rows = [
        (1, text),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, " "),
        (6, "Two words"),
        (8, other_text),
    ]
    rows = [
        *retained_rows,
        (1, text),
        (2, replace_words(text, 50)),
        (7, "two\tWORDS"),
        (8, "short"),
        (9, "Short"),
    ]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert_rows(deduped_df.select("doc_id", "text"), [*retained_rows, (8, "short")])
    assert get_preserved_columns(deduped_df) == set(CLASHING_NAMES)


def test_duplicate_id_merges_components_of_its_texts(spark):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    result_df = find_near_duplicates(
        documents(spark, [(3, first), (8, first), (8, second), (5, second)])
    )
    assert_rows(
        result_df.select("doc_id", "component_id"), [(3, 3), (8, 3), (8, 3), (5, 3)]
    )


@pytest.mark.parametrize(
    "settings_given", [{"threshold": 0}, {"threshold": 1.1}, {"sketch_size": 4}]
)
def test_rejects_config_that_would_miss_similar_pairs(settings_given):
    with pytest.raises(ValueError, match="can't find"):
        SimilarityConfig(**settings_given)
