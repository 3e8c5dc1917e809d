"""Online, bounded-space bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of sequences open and places each document by best fit. If a document
fits in none, the fullest sequence is emitted to free a slot. Sequences still open at the end of a partition are
merged with the leftovers of a fixed number of other partitions. Only these leftovers are shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.llm.tasks import prepare_for_python, ship_library
from quayside.llm.tokens import TOKEN_DTYPE, encoder_for
from quayside.llm.words import blocks, flatten_to_bytes
from quayside.scratch import materialize

MERGED_PARTITIONS = 32

_TOKENIZED_BYTES = 2**22
_IDS_PER_PARTITION = 2**32


class DocumentChunk(NamedTuple):
    """A contiguous slice of a document's token `ids`, beginning at token offset `start`."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // TOKEN_DTYPE.itemsize

    def cut(self, length: int) -> tuple[DocumentChunk, DocumentChunk]:
        byte_offset = length * TOKEN_DTYPE.itemsize
        return self._replace(ids=self.ids[:byte_offset]), self._replace(
            start=self.start + length, ids=self.ids[byte_offset:]
        )


class OpenSequences:
    """A pool of at most `limit` unfinished sequences of `capacity` tokens, sorted by remaining capacity."""

    def __init__(self, capacity: int, limit: int, max_padding: int):
        self._capacity = capacity
        self._limit = limit
        self._max_padding = max_padding
        self._open: list[tuple[int, int, list[DocumentChunk]]] = []
        self._ages = count()

    def place(self, chunks: Iterable[DocumentChunk]) -> Iterator[list[DocumentChunk]]:
        """Place chunks by best fit and yield finished sequences, each with at most `max_padding` free tokens."""
        for chunk in chunks:
            while (best_fit_index := bisect_left(self._open, (chunk.length,))) == len(
                self._open
            ):
                if chunk.length > self._capacity:
                    head, chunk = chunk.cut(self._capacity)
                    yield [head]
                elif len(self._open) < self._limit:
                    self._open.append((self._capacity, next(self._ages), []))
                else:
                    free_tokens, _, fullest = self._open.pop(0)
                    if free_tokens > self._max_padding:
                        head, chunk = chunk.cut(free_tokens)
                        fullest.append(head)
                    yield fullest
            free_tokens, creation_order, sequence = self._open.pop(best_fit_index)
            # Copy the ids so that a buffered chunk doesn't keep a long document's entire buffer in memory.
            sequence.append(chunk._replace(ids=memoryview(bytes(chunk.ids))))
            if free_tokens == chunk.length:
                yield sequence
            else:
                insort(
                    self._open, (free_tokens - chunk.length, creation_order, sequence)
                )

    def close(self) -> tuple[list[list[DocumentChunk]], list[list[DocumentChunk]]]:
        """Empty the pool and return two lists: the sequences full enough to emit, and the underfilled ones."""
        split_index = bisect_left(self._open, (self._max_padding + 1,))
        sequences, self._open = [sequence for _, _, sequence in self._open], []
        return sequences[:split_index], sequences[split_index:]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per document chunk.

    Each row has the document id, `start`, `length`, `ids`, `doc_tokens`, `sequence_id` and `offset`.

    `tokenizer_path` points to a `tokenizers` JSON file on the driver. A document is encoded as its token ids
    followed by `end_id`, stored in `ids` as little-endian unsigned 32-bit integers. A document is split only
    if it exceeds `capacity`, or to fill a sequence that would be emitted with more than `max_padding` free
    tokens. At most one sequence per `MERGED_PARTITIONS` partitions has more padding than that. Sequence
    ids are unique, but not consecutive.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and null ids.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = StructType.fromDDL(
        f"doc_id {docs.select(id_column).schema[0].dataType.simpleString()}, start long, length long, ids binary, "
        "doc_tokens long, sequence_id long, offset long, leftover boolean"
    )
    arrow_schema = to_arrow_schema(schema)
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_json.value)
        open_sequences = OpenSequences(capacity, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() * _IDS_PER_PARTITION)
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in blocks(batch[1], _TOKENIZED_BYTES)
        ):
            doc_ids, encoded = block[0].to_pylist(), (
                ids + end_token for ids in encoder.encode(block[1]).to_pylist()
            )
            documents = (
                DocumentChunk(
                    doc_id, 0, len(ids) // TOKEN_DTYPE.itemsize, memoryview(ids)
                )
                for doc_id, ids in zip(doc_ids, encoded)
            )
            yield _to_record_batch(
                open_sequences.place(documents), sequence_ids, arrow_schema
            )
        finished, leftovers = open_sequences.close()
        yield _to_record_batch(finished, sequence_ids, arrow_schema)
        yield _to_record_batch(leftovers, sequence_ids, arrow_schema, leftover=True)

    def merge_leftovers(group_key: tuple, leftovers: pa.Table) -> pa.Table:
        sorted_leftovers = leftovers.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        rows = sorted_leftovers.to_pylist()
        chunks = (
            DocumentChunk(
                row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"])
            )
            for row in rows
        )
        sequences = _repack_leftovers(
            chunks, capacity, open_windows * MERGED_PARTITIONS, max_padding
        )
        sequence_ids = count(
            group_key[0].as_py() * _IDS_PER_PARTITION + _IDS_PER_PARTITION // 2
        )
        return pa.table(_to_record_batch(sequences, sequence_ids, arrow_schema))

    packed = materialize(
        prepare_for_python(docs.select(id_column, text_column)).mapInArrow(
            pack_partition, schema
        )
    )
    partition_group = expr(f"sequence_id div {_IDS_PER_PARTITION * MERGED_PARTITIONS}")
    merged = (
        packed.where("leftover")
        .groupBy(partition_group)
        .applyInArrow(merge_leftovers, schema)
    )
    return (
        packed.where("NOT leftover")
        .unionByName(merged)
        .drop("leftover")
        .withColumnRenamed("doc_id", id_column)
    )


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with its `input_ids` and the start offsets of its chunks in `boundaries`.

    A sequence is padded to `capacity`, unless its length is a power of two.
    """

    def unpack_token_ids(ids: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(ids)
        return pa.ListArray.from_arrays(
            (offsets // TOKEN_DTYPE.itemsize).astype(np.int32),
            data.view(TOKEN_DTYPE).astype(np.int32),
        )

    ship_library(chunks.sparkSession)
    sequences = chunks.groupBy("sequence_id").agg(
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    token_bytes = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_length = (
        when(bit_count("length") == 1, 0)
        .otherwise(capacity - col("length"))
        .cast("int")
    )
    input_ids = concat(
        arrow_udf(unpack_token_ids, "array<int>")(token_bytes),
        array_repeat(lit(pad_id), pad_length),
    )
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        col("pieces.offset").alias("boundaries"),
    )


def _repack_leftovers(
    sorted_chunks: Iterable[DocumentChunk], capacity: int, limit: int, max_padding: int
) -> Iterator[list[DocumentChunk]]:
    """Repack chunks, which must be sorted by descending length, in two passes.

    The first pass uses best fit to avoid splits. The second repacks the underfilled sequences with only one
    sequence open at a time, splitting chunks as needed.
    """
    chunks = sorted_chunks
    for open_sequences in (
        OpenSequences(capacity, limit, max_padding),
        OpenSequences(capacity, 1, max_padding),
    ):
        yield from open_sequences.place(chunks)
        finished, unfinished = open_sequences.close()
        yield from finished
        chunks = [chunk for sequence in unfinished for chunk in sequence]
    yield from unfinished


def _to_record_batch(
    sequences: Iterable[list[DocumentChunk]],
    sequence_ids: Iterator[int],
    schema: pa.Schema,
    leftover: bool = False,
) -> pa.RecordBatch:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for chunk in sequence:
            placement = (sequence_id, offset, leftover)
            # Copy to bytes because PyArrow never releases a memoryview that it has converted.
            rows.append(
                (
                    chunk.doc_id,
                    chunk.start,
                    chunk.length,
                    bytes(chunk.ids),
                    chunk.doc_tokens,
                    *placement,
                )
            )
            offset += chunk.length
    return pa.record_batch(list(zip(*rows)) or [[]] * len(schema), schema=schema)
