"""Exact deduplication using Grace hash partitioning.

Spark's shuffle is the first partitioning step. A task whose partition exceeds its memory budget splits it
further into spill files, recursively and with a new hash seed at each level, until the distinct texts of a
bucket fit in an open-addressing hash table. Hashes only select buckets and slots: equality is always
checked on the full text.
"""

import contextlib
import functools
import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm import task_files
from casebook.llm.arrays import iter_group_indices
from casebook.llm.texts import text_or_empty
from casebook.operators.sizing import broadcast_if_small
from casebook.operators.skew import find_hot_keys, with_salt
from casebook.session import checkpoint, new_work_dir
from casebook.sources import files

MEMORY_BYTES = 48 * 2**20

_FAN_OUT = 16
_ENTRY_BYTES = 320
_VERDICT = ("keep_id", "group_size", "kept")


@dataclass
class _Entry:
    text: bytes
    text_hash: int
    group: int
    size: int = 0
    best: tuple = ()


class ContentHashTable:
    """An open-addressing hash table with linear probing that holds one entry per distinct text."""

    def __init__(
        self,
        group_ids: Iterator[int],
        hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
    ):
        self._group_ids = group_ids
        self._hash_of = hash_of
        self._slots: list[_Entry | None] = [None] * 64
        self.entries = self.used_bytes = 0

    def _slot(self, text: bytes, text_hash: int) -> int:
        slot = text_hash % len(self._slots)
        while (entry := self._slots[slot]) and (
            entry.text_hash != text_hash or entry.text != text
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def entry(self, text: bytes) -> _Entry:
        """Return the entry for `text`, inserting one if it is missing."""
        if 2 * self.entries >= len(self._slots):
            old_entries, self._slots = filter(None, self._slots), [None] * (
                2 * len(self._slots)
            )
            for entry in old_entries:
                self._slots[self._slot(entry.text, entry.text_hash)] = entry
        text_hash = self._hash_of(text)
        slot = self._slot(text, text_hash)
        if not self._slots[slot]:
            self._slots[slot] = _Entry(text, text_hash, next(self._group_ids))
            self.entries += 1
            self.used_bytes += len(text) + _ENTRY_BYTES
        return self._slots[slot]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()


def _read_spill(location: str) -> Iterator[pa.RecordBatch]:
    with task_files.open_mapped(location) as source:
        yield from pa.ipc.open_stream(source)


def _judged(
    batches: Iterable[pa.RecordBatch], table: ContentHashTable
) -> Iterator[pa.RecordBatch]:
    positions = itertools.count()
    for batch in batches:
        entries = [table.entry(text) for text in _texts(batch)]
        updates = {
            "group": [entry.group for entry in entries],
            "keep_id": [entry.best[1] for entry in entries],
            "group_size": [entry.size for entry in entries],
            "kept": [
                entry.best[-1] == position
                for entry, position in zip(entries, positions)
            ],
        }
        yield pa.record_batch(
            [updates.get(name, batch[name]) for name in batch.schema.names],
            schema=batch.schema,
        )


@dataclass
class _GraceHashTask:
    spill_stem: str
    memory_bytes: int
    group_ids: Iterator[int]

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, buffered_bytes = [], 0
        for batch in batches:
            buffered.append(batch)
            if (buffered_bytes := buffered_bytes + batch.nbytes) > self.memory_bytes:
                return self._partition(itertools.chain(buffered, batches), level=1)
        return self._bucket(lambda: buffered, level=0)

    def _bucket(
        self, read_batches: Callable[[], Iterable[pa.RecordBatch]], level: int
    ) -> Iterator[pa.RecordBatch]:
        """Scan a bucket to build the hash table, then rescan it to mark duplicates or, on overflow, repartition."""
        table = ContentHashTable(self.group_ids)
        positions = itertools.count()
        for batch in read_batches():
            doc_ids, tiebreakers, sizes = (
                batch[name].to_pylist() for name in ("keep_id", "tie", "group_size")
            )
            for text, doc_id, tiebreaker, size, position in zip(
                _texts(batch), doc_ids, tiebreakers, sizes, positions
            ):
                entry = table.entry(text)
                entry.size += size
                entry.best = max(
                    entry.best, (doc_id is not None, doc_id, tiebreaker, position)
                )
                if table.used_bytes > self.memory_bytes and table.entries > 1:
                    return self._partition(read_batches(), level + 1)
        return _judged(read_batches(), table)

    def _partition(
        self, batches: Iterable[pa.RecordBatch], level: int
    ) -> Iterator[pa.RecordBatch]:
        with task_files.own_folder(self.spill_stem) as spill_dir:
            writers = {}
            with contextlib.ExitStack() as stack:
                for batch in batches:
                    buckets = np.array(
                        [
                            xxhash.xxh3_64_intdigest(text, level) % _FAN_OUT
                            for text in _texts(batch)
                        ]
                    )
                    for bucket, row_indices in iter_group_indices(buckets):
                        if bucket not in writers:
                            sink = stack.enter_context(
                                task_files.create(f"{spill_dir}/{bucket}")
                            )
                            writers[bucket] = stack.enter_context(
                                pa.ipc.new_stream(sink, batch.schema)
                            )
                        writers[bucket].write_batch(batch.take(row_indices))
            for bucket in writers:
                yield from self._bucket(
                    functools.partial(_read_spill, f"{spill_dir}/{bucket}"), level
                )


def _merge_duplicates(
    records: DataFrame, keys: list[str], memory_bytes: int
) -> DataFrame:
    """Repartition `records` by `keys` and update the deduplication result columns within each partition."""
    spill_prefix = files.qualify_path(
        records.sparkSession, new_work_dir(records.sparkSession, "spill")
    )

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_ids = itertools.count(TaskContext.get().partitionId() << 36)
        return _GraceHashTask(spill_prefix, memory_bytes, group_ids).run(batches)

    return records.repartition(*keys).mapInArrow(deduplicate, records.schema)


def mark_exact_duplicates(
    documents: DataFrame, memory_bytes: int = MEMORY_BYTES
) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept` to every row, marking the largest `doc_id` of each text as kept.

    Null text is treated as the empty string, and null ids rank lowest. Exactly one row per group is `kept`,
    even among fully duplicated rows; a hash of the other columns breaks ties on the id. A task holds at most
    `memory_bytes` of distinct texts, or a single text if that is larger. To handle skew, heavily duplicated
    texts are salted and deduplicated across many tasks first, and only the rows kept there are merged.

    Empty input gives empty output. Other columns are preserved, unless an added column of the same name
    overwrites them.
    """
    documents = documents.drop(*_VERDICT)
    aliases = [
        name if name in ("doc_id", "text") else f"column_{i}"
        for i, name in enumerate(documents.columns)
    ]
    tiebreak_struct = F.struct(
        F.isnull("text"), *(name for name in aliases if name != "text")
    )
    records = documents.toDF(*aliases).withColumns(
        {
            "text": F.col("text").cast("string"),
            "text_hash": F.xxhash64(text_or_empty()),
            "tie": F.xxhash64(tiebreak_struct.cast("string")),
            "group": F.lit(0).cast("long"),
            "keep_id": F.col("doc_id").cast("long"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    hot_keys = find_hot_keys(records, "text_hash")
    marked = _merge_duplicates(
        records.join(F.broadcast(hot_keys), "text_hash", "anti"),
        ["text_hash"],
        memory_bytes,
    )
    if not hot_keys.isEmpty():
        salted = with_salt(records, hot_keys, "text_hash", F.col("tie")).filter(
            F.col("salts").isNotNull()
        )
        partials = checkpoint(
            _merge_duplicates(salted, ["text_hash", "salt"], memory_bytes).drop(
                "salts", "salt"
            )
        )
        partials = partials.withColumn("share", F.col("group"))
        merged = _merge_duplicates(partials.filter("kept"), ["text_hash"], memory_bytes)
        merged = checkpoint(
            merged.select("share", "keep_id", "group_size", F.col("kept").alias("won"))
        )
        partials = partials.drop("keep_id", "group_size").join(
            broadcast_if_small(merged), "share"
        )
        marked = marked.unionByName(
            partials.withColumn("kept", F.col("kept") & F.col("won")).drop(
                "won", "share"
            )
        )
    return marked.select(*aliases, *_VERDICT).toDF(*documents.columns, *_VERDICT)
