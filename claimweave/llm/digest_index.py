"""Exact copies of texts, found through an index of live digests.

The index is a cuckoo filter: one byte for each digest, in one of two buckets
of four slots, with the stored entry beside it.  A byte that matches is only a
hint; the entry in its slot decides.  Digests can be taken out again, and a
full filter is rebuilt with twice the buckets from the entries it stores.

Spark deals the digests to shards of bounded size, and each shard is one
filter.  Every task first merges the copies among its own rows, also through a
filter, so a text that makes up a third of the corpus reaches its shard as a
few rows.

Texts are equal if they agree after lower-casing A-Z.  Of equal texts the row
with the largest document id stays, then the one read last; rows without an id
come after all others.  A null text is an empty one, and empty texts are copies
of each other.  Of repeated rows exactly one stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, text_or_empty, written

#: Digests that one shard, and one task's own filter, may hold.
SHARD_DIGESTS = 1 << 18
SLOTS = 4
MOST_MOVES = 200
#: Stands for a missing document id, below all others.
NO_ID = -(1 << 63)
#: Order in which a shard takes its rows: what is stored, what leaves, what arrives.
STORED, LEAVES, ARRIVES = 0, 1, 2


class CuckooFilter:
    """Entries (lists that begin with a digest) in buckets, each marked by one byte of its digest."""

    def __init__(self, buckets: int = 64):
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        self.mask, self.size = buckets - 1, 0
        self.marks = bytearray(buckets * SLOTS)  # 0: free
        self.entries: list[list | None] = [None] * (buckets * SLOTS)

    def _other(self, bucket: int, mark: int) -> int:
        """The second bucket of a mark, from either of them."""
        return bucket ^ mark * 0x5BD1E995 & self.mask

    def _place(self, digest: bytes) -> tuple[int, int]:
        return digest[0] or 1, int.from_bytes(digest[1:5], "little") & self.mask

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._place(digest)
        for at in (bucket, self._other(bucket, mark)):
            slot = self.marks.find(mark, at * SLOTS, at * SLOTS + SLOTS)
            while slot >= 0:
                if self.entries[slot][0] == digest:
                    return slot
                slot = self.marks.find(mark, slot + 1, at * SLOTS + SLOTS)
        return -1

    def find(self, digest: bytes) -> list | None:
        slot = self._slot(digest)
        return self.entries[slot] if slot >= 0 else None

    def insert(self, entry: list) -> None:
        """Adds an entry whose digest isn't in the filter yet."""
        mark, bucket = self._place(entry[0])
        other = self._other(bucket, mark)
        if self.marks.find(0, bucket * SLOTS, bucket * SLOTS + SLOTS) < 0:
            bucket = other
        for move in range(MOST_MOVES):
            slot = self.marks.find(0, bucket * SLOTS, bucket * SLOTS + SLOTS)
            free = slot >= 0
            if not free:  # take the place of another entry, which moves to its second bucket
                slot = bucket * SLOTS + move % SLOTS
            mark, self.marks[slot] = self.marks[slot], mark
            entry, self.entries[slot] = self.entries[slot], entry
            if free:
                self.size += 1
                return
            bucket = self._other(bucket, mark)
        stored = [*self, entry]
        self._resize(2 * (self.mask + 1))
        for entry in stored:
            self.insert(entry)

    def delete(self, digest: bytes) -> bool:
        slot = self._slot(digest)
        if slot < 0:
            return False
        self.marks[slot], self.entries[slot] = 0, None
        self.size -= 1
        return True

    def __iter__(self) -> Iterator[list]:
        return (entry for entry in self.entries if entry is not None)

    def __len__(self) -> int:
        return self.size


GROUPS = "digest binary, keep_id long, keep_row long, group_size long"
ARROW_GROUPS = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("keep_row", pa.int64()),
                          ("group_size", pa.int64())])


def _groups(entries: Iterable[list]) -> pa.RecordBatch:
    columns = list(zip(*entries)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_GROUPS)], schema=ARROW_GROUPS)


def _take(live: CuckooFilter, digest: bytes, keep_id: int, keep_row: int, size: int) -> None:
    entry = live.find(digest)
    if entry is None:
        live.insert([digest, keep_id, keep_row, size])
        return
    if (keep_id, keep_row) > (entry[1], entry[2]):
        entry[1:3] = keep_id, keep_row
    entry[3] += size


def _merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges the copies among a task's own rows, as far as a bounded filter sees them."""
    live = CuckooFilter()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            _take(live, *row)
        if len(live) >= SHARD_DIGESTS:
            yield _groups(live)
            live = CuckooFilter()
    yield _groups(live)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One filter for each shard; a partition arrives sorted by shard and step."""
    live, current = CuckooFilter(), None
    for batch in batches:
        for shard, step, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if shard != current:
                yield _groups(live)
                live, current = CuckooFilter(), shard
            if step == LEAVES:
                live.delete(row[0])
            else:
                _take(live, *row)
    yield _groups(live)


def text_digests(docs: DataFrame) -> DataFrame:
    """``row`` (a number), ``doc_id`` and ``digest`` (SHA-256 of the text in lower case) of each row, written once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.sha256(text.as_py().lower()).digest() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], names=["doc_id", "digest"])

    found = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        text_or_empty().cast("binary").alias("text")).mapInArrow(run, "doc_id long, digest binary")
    return written(found.withColumn("row", F.monotonically_increasing_id()), "text-digests")


def update(live: DataFrame | None = None, arrives: DataFrame | None = None, leaves: DataFrame | None = None) -> DataFrame:
    """The live digests after a change: ``digest``, ``keep_id``, ``keep_row`` and ``group_size``.

    ``live`` is the result of an earlier call (write it as a table between calls).
    ``arrives`` and ``leaves`` come from ``text_digests``: a text that leaves is
    taken out with all its copies, and counts as new when it arrives again.
    """
    def step(frame: DataFrame, number: int) -> DataFrame:
        if number != STORED:
            frame = frame.select("digest", "doc_id", "row", F.lit(1).cast("long")).mapInArrow(_merge_rows, GROUPS)
        return frame.select(F.lit(number).alias("step"), *ARROW_GROUPS.names)

    changes = ((live, STORED), (leaves, LEAVES), (arrives, ARRIVES))
    every = reduce(DataFrame.union, [step(frame, number) for frame, number in changes if frame is not None])
    total = sum(frame.count() for frame in (live, arrives) if frame is not None)
    shard = F.pmod(F.xxhash64("digest"), F.lit(total // SHARD_DIGESTS + 1)).alias("shard")
    return every.select(shard, "*").repartition("shard").sortWithinPartitions("shard", "step").mapInArrow(_merge_shards, GROUPS)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of each row.

    Only texts with copies take part in the join; adaptive execution splits the
    rows of one that is very frequent.
    """
    rows = text_digests(docs)
    groups = update(arrives=rows).where("group_size > 1")
    named = lambda column: F.when(F.col(column) != NO_ID, F.col(column))
    return rows.join(groups, "digest", "left").select(
        named("doc_id").alias("doc_id"),
        F.when(F.col("keep_row").isNull(), named("doc_id")).otherwise(named("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row"), F.lit(True)).alias("kept"), "digest")


def exact_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_copies(read_table(spark, folder, "documents")).withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
