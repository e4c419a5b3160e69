"""Scatter-gather exchange of requests and responses between document chunks and shards, in compressed blocks.

Shuffling one row per word would cost several times the size of the corpus. Instead, a task sends all its rows
for one destination as a single Parquet block. Blocks would become tiny if every task sent to every shard, so
each sends to at most `FAN_OUT` tasks: with more shards, blocks go to an intermediate task near their shard,
which regroups and forwards the rows. Every hop is a regular shuffle, so lost partitions are recomputed as usual.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.arrays import chained, iter_group_indices
from casebook.llm.texts import text_chunks, text_or_empty

FAN_OUT = 512

_BLOCKS = "task int, note_of long, block binary"
_BLOCK_TYPE = pa.struct(
    {"task": pa.int32(), "note_of": pa.int64(), "block": pa.binary()}
)
_ENCODINGS = {pa.int64(): "DELTA_BINARY_PACKED", pa.int32(): "BYTE_STREAM_SPLIT"}


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of all texts in bytes, including one terminator byte per text."""
    return documents.agg(F.sum(F.octet_length(text_or_empty()) + 1)).first()[0] or 0


def shard_count(df: DataFrame, total_size: float, shard_size: int) -> int:
    """Return the number of shards needed to keep each within `shard_size` and to use every core."""
    return max(
        math.ceil(total_size / shard_size),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _serialize_block(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        use_dictionary=[
            field.name for field in rows.schema if field.type == pa.binary()
        ],
        column_encoding={
            field.name: _ENCODINGS[field.type]
            for field in rows.schema
            if field.type in _ENCODINGS
        },
        compression="zstd",
        compression_level=3,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: pa.BinaryScalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(use_threads=False)


def _to_block_batch(rows: list[tuple[int, int | None, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, _BLOCK_TYPE))


def _route_rows(rows: pa.Table, stride: int, sender: int) -> pa.RecordBatch:
    """Group `rows` by `to` into one block per range of `stride` tasks; `sender` selects the task in each range."""
    groups = rows["to"].to_numpy() // stride
    by_group = iter_group_indices(
        groups.astype(np.min_scalar_type(groups.max(initial=0)))
    )
    return _to_block_batch(
        [
            (group * stride + sender % stride, None, _serialize_block(rows.take(idx)))
            for group, idx in by_group
        ]
    )


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[pa.RecordBatch], pa.Table | None]:
    """Return the still-serialized chunk state blocks and the deserialized rows of all other blocks."""
    state_batches, tables = [], []
    for batch in batches:
        state_batches.append(batch.filter(batch["note_of"].is_valid()))
        tables += map(
            _deserialize_block, batch["block"].filter(batch["note_of"].is_null())
        )
    return state_batches, pa.concat_tables(tables).combine_chunks() if tables else None


def _shuffle_blocks(
    blocks: DataFrame,
    num_tasks: int,
    stride: int,
    transform: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    def forward_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_batches, rows = _read_blocks(batches)
        yield from state_batches
        if rows is not None:
            # The per-block tables are already freed, but Arrow's pool would keep that memory unavailable to NumPy.
            pa.default_memory_pool().release_unused()
            yield _route_rows(transform(rows), stride, TaskContext.get().partitionId())

    return blocks.repartitionById(num_tasks, "task").mapInArrow(forward_blocks, _BLOCKS)


@dataclass(frozen=True)
class ScatterGather:
    """One request-response round between text chunks of `chunk_bytes` and `shards` shards.

    `ask(chunk)` returns the chunk's state and its requests, with the target shard in `to`. `answer(requests)`
    receives all requests for one shard, tagged with their `chunk`, and returns rows with a `chunk` column.
    `conclude(state, responses)` builds the chunk's result; `responses` is None if there were none.
    """

    shards: int
    chunk_bytes: int
    ask: Callable[[pa.RecordBatch], tuple[pa.Table, pa.Table]]
    answer: Callable[[pa.Table], pa.Table]
    conclude: Callable[[pa.Table, pa.Table | None], pa.Table]

    def _homes(self, chunk_ids: np.ndarray) -> np.ndarray:
        return (chained(chunk_ids.view(np.uint64), 1) % np.uint64(self.shards)).view(
            np.int64
        )

    def _answered(self, requests: pa.Table) -> pa.Table:
        responses = self.answer(requests).combine_chunks()
        return responses.append_column(
            "to", pa.array(self._homes(responses["chunk"].to_numpy()))
        )

    def _concluded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state_batches, responses = _read_blocks(batches)
        indices_by_chunk = (
            dict(iter_group_indices(responses["chunk"].to_numpy())) if responses else {}
        )
        for batch in state_batches:
            for chunk_id, state_block in zip(
                batch["note_of"].to_pylist(), batch["block"]
            ):
                chunk_responses = (
                    responses.take(indices_by_chunk[chunk_id])
                    if chunk_id in indices_by_chunk
                    else None
                )
                yield from self.conclude(
                    _deserialize_block(state_block), chunk_responses
                ).to_batches()

    def run(self, documents: DataFrame, schema: str) -> DataFrame:
        """Run the exchange on `documents`, whose `text` must not be null, and return the results with `schema`.

        Rows are sorted before chunking, so a retried task produces the same chunks.
        """
        num_hops = max(math.ceil(math.log(self.shards, FAN_OUT)), 1)
        strides = [
            math.ceil(self.shards ** (1 / num_hops)) ** hop
            for hop in reversed(range(num_hops))
        ]
        num_tasks = math.ceil(self.shards / strides[0]) * strides[0]

        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_chunk_id = TaskContext.get().partitionId() << 32
            for chunk_id, batch in enumerate(
                text_chunks(batches, self.chunk_bytes), first_chunk_id
            ):
                (state, requests), gather_task = (
                    self.ask(batch),
                    self._homes(np.array([chunk_id])).item(),
                )
                yield _to_block_batch(
                    [(gather_task, chunk_id, _serialize_block(state))]
                )
                yield _route_rows(
                    requests.append_column("chunk", pa.repeat(chunk_id, len(requests))),
                    strides[0],
                    gather_task,
                )

        def route_remaining_hops(blocks: DataFrame) -> DataFrame:
            for stride in strides[1:]:
                blocks = _shuffle_blocks(blocks, num_tasks, stride, lambda rows: rows)
            return blocks

        requests = route_remaining_hops(
            documents.sortWithinPartitions(*documents.columns).mapInArrow(
                scatter, _BLOCKS
            )
        )
        responses = route_remaining_hops(
            _shuffle_blocks(requests, num_tasks, strides[0], self._answered)
        )
        return responses.repartitionById(num_tasks, "task").mapInArrow(
            self._concluded, schema
        )
