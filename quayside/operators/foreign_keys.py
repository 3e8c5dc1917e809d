"""Foreign-key checks that mark orphan rows in place, so the child rows are read only once.

Integer keys are packed map-side into a bitmap, 64 consecutive values per word, which compresses
sequential IDs by up to 64x. If the bitmap is under the session's broadcast threshold, the child rows
aren't shuffled at all; otherwise they are shuffle-joined on the word index.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quayside.functions.sql_text import literal, quoted
from quayside.operators.bitmaps import is_integral_column, build_bitmap, word_and_bit
from quayside.operators.joins import lookup_join, prefilter_if_large
from quayside.operators.rules import REJECT_REASONS, mark_rejected
from quayside.scratch import materialize
from quayside.session import is_small

log = logging.getLogger(__name__)

_BEFORE_ANY_FILE = -(2**63)


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that the child's `column` references `parent_column` in the table `parent`."""

    column: str
    parent: str
    parent_column: str

    @property
    def reason(self) -> str:
        """The reject reason for an orphan row."""
        return f"unknown_{self.column}"

    def needed_by(self, child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Prefilter a stored parent table to the keys that `child_df` references, if it is much larger."""
        return prefilter_if_large(
            parent_df, child_df.select(col(self.column).alias(self.parent_column))
        )


@dataclass(frozen=True, eq=False)
class ParentKeys:
    """A parent table's keys and the condition under which they are visible to a child row.

    Attributes:
        words: The bitmap, as rows of `_word` and `_bits`. Each key appears in only one row.
        packed: Whether the keys are bit-packed integers. Other key types use one word per key.
        passes: A SQL predicate on a child row joined to its bitmap row; true unless the row is an orphan.
    """

    words: DataFrame
    packed: bool
    passes: str = "_bits IS NOT NULL"

    @classmethod
    def of(cls, parent_df: DataFrame, column: str) -> ParentKeys:
        """Build the keys of a parent that is fully loaded before any child row is checked.

        Spark can't estimate the bitmap size of a large parent, so that bitmap is materialized first.
        """
        bitmap = build_bitmap(parent_df, column)
        return cls(
            bitmap if is_small(bitmap) else materialize(bitmap),
            is_integral_column(parent_df, column),
        )

    @classmethod
    def unless_empty(cls, parent_df: DataFrame, column: str) -> ParentKeys | None:
        """Like `of`, but return None for an empty parent, treating it as a missing table."""
        bitmap = materialize(build_bitmap(parent_df, column))
        return (
            None
            if bitmap.isEmpty()
            else cls(bitmap, is_integral_column(parent_df, column))
        )

    @classmethod
    def arriving(
        cls,
        parent_df: DataFrame,
        column: str,
        file: str,
        stored_df: DataFrame | None = None,
    ) -> ParentKeys | None:
        """Build point-in-time keys for a parent whose files arrive interleaved with the child's.

        The `file` column numbers parent and child files in one sequence. A child row is checked
        against the keys in `stored_df` and in earlier files. Until there are any, the parent table
        doesn't exist yet and the check is skipped. A single join thus gives the same results as
        loading the files sequentially.
        """
        packed = is_integral_column(parent_df, column)
        is_visible = f"_since < {quoted(file)}"
        bitmap = build_bitmap(
            parent_df.groupBy(column).agg(F.min(file).alias("_since")), column, "_since"
        )
        if stored_df is not None:
            return cls(
                materialize(
                    _merge_key_bitmaps(build_bitmap(stored_df, column), bitmap)
                ),
                packed,
                is_visible,
            )
        bitmap = materialize(bitmap)
        earliest = bitmap.select("_since").orderBy("_since").first()
        return (
            cls(
                bitmap,
                packed,
                f"{is_visible} OR {quoted(file)} <= {earliest['_since']}",
            )
            if earliest
            else None
        )


def check_parents(
    df: DataFrame, parents: Mapping[ForeignKey, ParentKeys | None]
) -> DataFrame:
    """Mark each orphan row with the reject reason of its first violated foreign key, keeping all rows.

    A value of None means that the parent table doesn't exist. Its check is skipped with a warning,
    to avoid rejecting every row of an initial load.
    """
    validated_df = (
        df
        if REJECT_REASONS in df.columns
        else mark_rejected(df, "cast(NULL AS string)")
    )
    for fk, parent in parents.items():
        if parent is None:
            log.warning(
                "table %s doesn't exist yet: %s is not checked", fk.parent, fk.column
            )
            continue
        word, bit = word_and_bit(fk.column, parent.packed)
        joined = lookup_join(
            validated_df.withColumn("_word", expr(word)),
            parent.words,
            "_word",
            "left",
            f"_bits & {bit} != 0",
        )
        validated_df = mark_rejected(
            joined, f"if({parent.passes}, NULL, {literal(fk.reason)})"
        ).drop(*parent.words.columns)
    return validated_df


def _merge_key_bitmaps(
    stored_bitmap: DataFrame, incoming_bitmap: DataFrame
) -> DataFrame:
    """Merge two bitmaps so that stored keys predate every file, even if they also appear in incoming files."""
    new_keys = incoming_bitmap.join(
        stored_bitmap.toDF("_word", "_stored"), "_word", "left"
    )
    new_keys = new_keys.selectExpr(
        "_word", "_since", "_bits & ~coalesce(_stored, 0) AS _bits"
    )
    return new_keys.unionByName(
        stored_bitmap.withColumn("_since", lit(_BEFORE_ANY_FILE))
    )
