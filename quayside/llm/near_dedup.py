"""Near-duplicate detection with bottom-k MinHash.

1. Sketch each document as the k smallest hashes of its shingles. Identical sets share one representative.
2. Build an inverted index on the sketch values to find overlapping sketches. Similar sketches share many
   values, so each can omit its most frequent ones (prefix filtering). This keeps boilerplate out of the index.
3. Filter pairs from short posting lists by the similarity estimated from their union sketch. A long posting
   list is a cluster of similar documents; it is verified as a group and never expanded into pairs.
4. Confirm links on the full shingle sets with `verification`, then group documents by connected components.

There are no false positive links. A true link is missed only through sketch sampling error, with a
probability below `MISS_RATE`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    sort_array,
    struct,
)
from xxhash import xxh3_128_digest

from quayside.llm.selection import filter_kept_documents, row_key, split_by_bloom_filter
from quayside.llm.shingles import Shingles
from quayside.llm.tasks import prepare_for_python
from quayside.llm.verification import verify_links
from quayside.llm.words import blocks
from quayside.operators.components import connected_components
from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

MISS_RATE = 1e-9
MAX_SHORT_LIST_LENGTH = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.least_overlap == 0:
            raise ValueError(
                f"sketches of {self.sketch_size} values can't find a similarity of {self.threshold}"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def least_overlap(self) -> int:
        """Minimum overlap of linked documents in a full union sketch, ignoring a binomial tail of up to `MISS_RATE`."""
        size, threshold = self.sketch_size, self.fraction
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        return sum(tail <= MISS_RATE for tail in accumulate(pmf))

    def needed_overlap(self, sketch_length: Column) -> Column:
        """Return the minimum overlap for a sketch of any length.

        A sketch shorter than `sketch_size` holds the entire shingle set, so it has no sampling error.
        """
        exact_overlap = ceil(
            sketch_length * self.fraction.numerator / self.fraction.denominator
        )
        return least(exact_overlap, lit(self.least_overlap))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words
    than a shingle yields a single shingle. A row with no words, text or id is never linked and is kept.
    Rows that share an id are treated as one document with the links of all their texts, and get the same result.
    """
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    sketched = materialize(_sketch(texts, similarity))
    is_eligible = col("id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets = materialize(
        sketched.filter(is_eligible)
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            first("n_shingles").alias("size"),
            first("sketch").alias("sketch"),
        )
    )
    inverted_index = materialize(_build_inverted_index(distinct_sets, similarity))
    pairs = _find_candidate_pairs(
        inverted_index.filter(col("length") <= MAX_SHORT_LIST_LENGTH),
        distinct_sets,
        similarity,
    )
    clusters = _group_long_lists(
        inverted_index.filter(col("length") > MAX_SHORT_LIST_LENGTH)
    )
    candidates = materialize(
        _group_pairs_by_hub(pairs).unionByName(clusters).distinct()
    )

    candidate_texts, _ = split_by_bloom_filter(
        texts, col("id"), candidates.select("id")
    )
    links = verify_links(
        candidate_texts.join(candidates, "id"),
        similarity.shingle_words,
        similarity.fraction,
    )
    links = links.unionByName(
        _link_repeated_ids(sketched.filter(is_eligible), distinct_sets)
    )
    components = connected_components(links, "id", "anchor").withColumnRenamed(
        "node", "id"
    )

    groups = distinct_sets.join(components, "id", "left").select(
        "fingerprint", coalesce("component", "id").alias("component_id")
    )
    grouped = lookup_join(sketched.filter(is_eligible), groups, "fingerprint")
    singletons = sketched.filter(~is_eligible).withColumn("component_id", col("id"))
    is_kept = col("id").eqNullSafe(col("component_id")).alias("kept")
    return grouped.unionByName(singletons).select(
        col("id").alias(id_column), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, unchanged. Repeated rows are deduplicated."""
    keep_flags = find_near_duplicates(
        docs, similarity, id_column=id_column, text_column=text_column
    )
    return filter_kept_documents(
        docs,
        keep_flags.select(col(id_column).alias("id"), "kept"),
        id_column,
        row_key(text_column),
    )


def _sketch(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `id`, `n_shingles`, a `fingerprint` of its full shingle set, and its `sketch`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                shingle_sets = Shingles.of(
                    batch["text"][block], similarity.shingle_words
                ).hashed_sets()
                columns = {
                    "id": batch["id"][block],
                    "n_shingles": np.array(
                        [len(hashes) for hashes in shingle_sets], np.int64
                    ),
                    "fingerprint": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "sketch": pa.array(
                        [hashes[: similarity.sketch_size] for hashes in shingle_sets],
                        pa.list_(pa.int64()),
                    ),
                }
                yield pa.record_batch(columns)

    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, n_shingles long, fingerprint binary, sketch array<long>"
    return prepare_for_python(texts).mapInArrow(sketch_batches, schema)


def _link_repeated_ids(sketched: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Link each id that has multiple texts to the representative document of each text."""
    repeated_ids = sketched.groupBy("id").count().filter("count > 1").select("id")
    fingerprints = lookup_join(
        sketched.select("id", "fingerprint"), repeated_ids, "id", "left_semi"
    ).distinct()
    return lookup_join(
        fingerprints,
        distinct_sets.selectExpr("fingerprint", "id AS anchor"),
        "fingerprint",
    ).select("id", "anchor")


def _build_inverted_index(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per shared sketch `value` and `id`, with the posting list's `length` and `head`.

    The head is the document with the highest `typicality`, the summed frequency of its shared sketch values.
    Prefix filtering is safe: two sketches that share n values still overlap after each omits its n - 1 most
    frequent ones.
    """
    min_overlap = similarity.needed_overlap(F.size("sketch")).alias("needed")
    postings = distinct_sets.select("id", "sketch", min_overlap).select(
        "id", "needed", explode("sketch").alias("value")
    )
    frequencies = postings.groupBy("value").count().filter("count > 1")
    doc_window = Window.partitionBy("id")
    filtered_postings = materialize(
        lookup_join(postings, frequencies, "value")
        .withColumn(
            "rank", row_number().over(doc_window.orderBy(desc("count"), "value"))
        )
        .withColumn("typicality", F.sum("count").over(doc_window))
        .filter("rank >= needed")
        .select("value", "id", "typicality")
    )
    head = F.max(struct("typicality", "id")).alias("head")
    list_stats = (
        filtered_postings.groupBy("value")
        .agg(count("*").alias("length"), head)
        .filter("length > 1")
    )
    return lookup_join(filtered_postings.drop("typicality"), list_stats, "value")


def _group_long_lists(long_lists: DataFrame) -> DataFrame:
    """Assign each posting list to a `hub`: the highest-typicality head among the lists containing its own head.

    This merges the posting lists of a cluster into one group, in which each text is compared once.
    """
    hubs = long_lists.groupBy(col("id").alias("head_id")).agg(
        F.max("head")["id"].alias("hub")
    )
    members = long_lists.select(col("head.id").alias("head_id"), "id").distinct()
    return lookup_join(members, hubs, "head_id").select(
        "hub", explode(array("id", "hub")).alias("id")
    )


def _find_candidate_pairs(
    short_lists: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the id pairs `low` < `high` that share a posting list and pass the set size and union sketch filters."""
    pairs = (
        short_lists.groupBy("value")
        .agg(sort_array(collect_set("id")).alias("ids"))
        .select("ids", explode("ids").alias("low"))
        .select("low", explode(expr("filter(ids, id -> id > low)")).alias("high"))
        .distinct()
    )
    for side in ("low", "high"):
        sketches = distinct_sets.selectExpr(
            f"id AS {side}", f"size AS {side}_size", f"sketch AS {side}_sketch"
        )
        pairs = pairs.join(sketches, side)
    union_sketch = F.slice(
        sort_array(array_union("low_sketch", "high_sketch")), 1, similarity.sketch_size
    )
    shared_values = array_intersect(
        union_sketch, array_intersect("low_sketch", "high_sketch")
    )
    min_size = least("low_size", "high_size")
    max_size = greatest("low_size", "high_size")
    return (
        pairs.filter(
            min_size * similarity.fraction.denominator
            >= max_size * similarity.fraction.numerator
        )
        .filter(
            F.size(shared_values) >= similarity.needed_overlap(F.size(union_sketch))
        )
        .select("low", "high")
    )


def _group_pairs_by_hub(pairs: DataFrame) -> DataFrame:
    """Group each document with its lower-id neighbours, using the smallest id as the `hub`.

    This shuffles a text once per hub rather than once per pair. A document has at most
    `MAX_SHORT_LIST_LENGTH` neighbours per sketch value.
    """
    neighbours = pairs.groupBy("high").agg(collect_list("low").alias("lower"))
    return neighbours.selectExpr(
        "array_min(lower) AS hub", "explode(array_append(lower, high)) AS id"
    )
