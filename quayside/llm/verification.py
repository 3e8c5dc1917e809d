"""Verify near-duplicate links by exact Jaccard similarity of shingle sets, for candidate groups of any size.

Each group is partitioned into blocks that fit in a task, and documents are compared within their block and with
the group's hub. This resolves small groups and links most members of a large near-duplicate group to the hub in
linear time. Members linked to the hub need not be compared with each other. Unlinked members with too many unique
shingles to match anything are pruned, and if the rest contain another duplicate cluster, it gets its own hub.
Only members that are still unresolved are compared with every other block in their group. Each task returns one
link per document rather than the pairs it compared.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from quayside.llm.shingles import Shingles, cluster_by_jaccard
from quayside.llm.tasks import ship_library
from quayside.operators.joins import lookup_join, union_all
from quayside.scratch import materialize

BLOCK_BYTES = 2**21
# Small blocks distribute a large group evenly and are cheap to compare. Large ones are replicated to fewer tiles.
BLOCK_DOCUMENTS = 64
TILED_BLOCK_DOCUMENTS = 512

_HUBS_PER_GROUP = 8
_MIN_CLUSTER_SHARE = 1 / 8


def verify_links(
    members: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return `id`-to-`anchor` links with the same connected components as all similar pairs within the groups.

    `members` has one (`hub`, `id`, `text`) row per member of a hub's group, including the hub itself.
    """
    ship_library(members.sparkSession)
    links = []
    for remaining_hubs in reversed(range(_HUBS_PER_GROUP)):
        compared = materialize(
            _compare_within_blocks(
                materialize(members.distinct()), shingle_size, threshold
            )
        )
        links.append(compared.select("id", "anchor"))
        large_groups = compared.filter("text IS NOT NULL AND id != hub")
        if large_groups.filter("NOT tied").isEmpty():
            break
        candidates = materialize(_prune_unmatchable(large_groups, threshold))
        next_hubs = materialize(
            _select_next_hubs(candidates).filter(lit(remaining_hubs > 0))
        )
        candidates = candidates.join(next_hubs, "hub", "left")
        unresolved = candidates.filter("tied OR may_reach_tied OR next_hub IS NULL")
        links.append(_compare_across_blocks(unresolved, shingle_size, threshold))
        if next_hubs.isEmpty():
            break
        members = candidates.filter("NOT tied AND next_hub IS NOT NULL").selectExpr(
            "next_hub AS hub", "id", "text"
        )
    return union_all(links)


def _count_blocks(condition: Column, documents: int) -> Column:
    """Return an aggregate counting the blocks of up to `documents` rows needed for the rows matching `condition`."""
    row_bytes = greatest(octet_length("text"), lit(BLOCK_BYTES // documents))
    return ceil(F.sum(when(condition, row_bytes).otherwise(0)) / BLOCK_BYTES)


def _compare_within_blocks(
    members: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Cluster each block and link every member to its cluster's `anchor`.

    `family` is the cluster's share of the block, and `tied` flags members of the hub's cluster. Members of
    multi-block groups also keep their `text` and, in `beyond_hub`, the hashes of their shingles that the hub lacks.
    """

    def compare_block(block: pa.Table) -> pa.Table:
        ids = block["id"].combine_chunks()
        texts = block["text"].combine_chunks()
        shingles = Shingles.of(texts, shingle_size)
        shingle_sets = shingles.exact_sets()
        hub_index = pc.index(ids, block["hub"][0]).as_py()
        cluster_ids = cluster_by_jaccard(shingle_sets, threshold)
        non_hub_hashes = [None] * len(ids)
        if block["blocks"][0].is_valid:
            hash_sets = shingles.hashed_sets()
            non_hub_hashes = [
                np.setdiff1d(hashes, hash_sets[hub_index], assume_unique=True)
                for hashes in hash_sets
            ]
        else:
            texts = pa.nulls(len(ids), texts.type)
        columns = {
            "hub": block["hub"],
            "id": ids,
            "anchor": ids.take(cluster_ids),
            "tied": cluster_ids == cluster_ids[hub_index],
            "family": np.bincount(cluster_ids)[cluster_ids] / len(cluster_ids),
            "size": [len(shingle_set) for shingle_set in shingle_sets],
            "text": texts,
            "beyond_hub": pa.array(non_hub_hashes, pa.list_(pa.int64())),
        }
        return pa.table(columns)

    members = members.filter(col("text").rlike(r"\S"))
    large_groups = (
        members.groupBy("hub")
        .agg(_count_blocks(lit(True), BLOCK_DOCUMENTS).alias("blocks"))
        .filter("blocks > 1")
    )
    block_ids = expr(
        "CASE WHEN blocks IS NULL THEN array(0L) WHEN id = hub THEN sequence(0L, blocks - 1) "
        "ELSE array(pmod(xxhash64(id, text), blocks)) END"
    )
    id_type = members.schema["id"].dataType.simpleString()
    schema = (
        f"hub {id_type}, id {id_type}, anchor {id_type}, tied boolean, family double, size long, text string, "
        "beyond_hub array<long>"
    )
    assigned = members.join(materialize(large_groups), "hub", "left").withColumn(
        "block", explode(block_ids)
    )
    return assigned.groupBy("hub", "block").applyInArrow(
        lambda block: compare_block(block.sort_by("id")), schema
    )


def _prune_unmatchable(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Drop members that share too few shingles to reach `threshold` even against the group's smallest set.

    `may_reach_tied` applies the same upper bound to the shingles in the hub's cluster, flagging members that
    could still match a document in that cluster.
    """
    members = members.withColumn("member", xxhash64("id", "text"))
    shingles = members.select(
        "hub", "member", "tied", explode("beyond_hub").alias("shingle")
    )
    shingles = shingles.withColumn("shingle", struct("hub", "shingle"))
    doc_freqs = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), bool_or("tied").alias("held_by_tied")
    )
    unshared_counts = (
        lookup_join(shingles, doc_freqs, "shingle")
        .groupBy("hub", "member")
        .agg(
            expr("count_if(holders = 1) AS own"),
            expr("count_if(NOT held_by_tied) AS apart"),
        )
    )

    def can_meet_threshold(unshared_column: str) -> Column:
        unshared = coalesce(unshared_column, lit(0))
        shared = col("size") - unshared
        return (
            shared * threshold.denominator
            >= (unshared + greatest(shared, "smallest")) * threshold.numerator
        )

    min_sizes = members.groupBy("hub").agg(F.min("size").alias("smallest"))
    return (
        lookup_join(
            members.join(unshared_counts, ["hub", "member"], "left"), min_sizes, "hub"
        )
        .filter(can_meet_threshold("own"))
        .select(
            "hub",
            "id",
            "text",
            "tied",
            "family",
            can_meet_threshold("apart").alias("may_reach_tied"),
        )
    )


def _select_next_hubs(candidates: DataFrame) -> DataFrame:
    """Select a `next_hub` for groups where members that can't match the hub's cluster are mostly in large clusters."""
    unmatched = candidates.filter("NOT tied AND NOT may_reach_tied").groupBy("hub")
    stats = unmatched.agg(
        avg("family").alias("usual"),
        F.max(struct("family", "id"))["id"].alias("next_hub"),
    )
    return stats.filter(col("usual") >= _MIN_CLUSTER_SHARE).drop("usual")


def _compare_across_blocks(
    members: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Assign unlinked members to a group's first blocks and compare each of these with itself and all later blocks."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        cluster_ids = cluster_by_jaccard(
            Shingles.of(tile["text"].combine_chunks(), shingle_size).exact_sets(),
            threshold,
        )
        links = pa.table({"id": tile["id"], "anchor": tile["id"].take(cluster_ids)})
        return links.filter(cluster_ids != np.arange(len(cluster_ids)))

    block_counts = members.groupBy("hub").agg(
        _count_blocks(~col("tied"), TILED_BLOCK_DOCUMENTS).alias("loose_blocks"),
        _count_blocks(col("tied"), TILED_BLOCK_DOCUMENTS).alias("tied_blocks"),
    )
    block_sql = "if(tied, loose_blocks + pmod(xxhash64(id, text), tied_blocks), pmod(xxhash64(id, text), loose_blocks))"
    id_type = members.schema["id"].dataType.simpleString()
    return (
        lookup_join(members, block_counts.filter("loose_blocks > 0"), "hub")
        .withColumn("block", expr(block_sql))
        .withColumn(
            "other",
            explode(expr("sequence(0L, loose_blocks + if(tied, 0, tied_blocks) - 1)")),
        )
        .selectExpr(
            "hub",
            "least(block, other) AS first",
            "greatest(block, other) AS second",
            "id",
            "text",
        )
        .groupBy("hub", "first", "second")
        .applyInArrow(compare_tile, f"id {id_type}, anchor {id_type}")
    )
