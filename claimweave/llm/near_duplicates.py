"""Near-duplicate documents: SimHash fingerprints linked through Golay codewords.

A fingerprint is a majority vote of the 64 bits of its word shingles' hashes.
Two fingerprints are linked if at most ``MAX_BITS`` = 4 bits differ.  The links
are found without comparing all pairs:

* The 64 bits are cut into three segments.  Four differing bits leave two
  segments with at most two between them, whichever they are.
* Two such pairs of segments have a point between them that is one bit from
  either.  Each fingerprint therefore issues, for each pair of segments, the
  codeword indices of itself and of all points one bit away (about ten
  distinct keys of 24 bits): linked fingerprints share a key for certain.
* Fingerprints that share a key are compared bit by bit.

Equal fingerprints are merged before all that.  A key with more than
``BLOCK`` fingerprints is dealt out as pairs of blocks, and each group reports
the links of a spanning forest instead of all its pairs.

A null text is an empty one; a text without words has fingerprint zero and is
linked like any other.  Repeated rows share their fingerprint.  A document
without an id takes part, but never gives its component a name unless no
member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.components import components
from claimweave.llm.golay import nearest_codeword
from claimweave.llm.shared import read_table, text_or_empty, written

MAX_BITS = 4
SHINGLE_WORDS = 4
HASH_SEED = 42
#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
BLOCK = 2048
#: Groups up to this size are compared pair by pair in one vectorised pass.
SMALL_GROUP = 12
VOTES_AT_ONCE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, as an unsigned 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle_words + 1)
    hash_of = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((hash_of(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, VOTES_AT_ONCE):
        part = hashes[at:at + VOTES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id long, bits long")


def fuzzy_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint: positions in ``bits`` and keys, without repeats."""
    near = []
    for low, width in SEGMENTS:
        part = (bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.uint32)
        flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.uint32)
        near.append(nearest_codeword(part[:, None] ^ flips).astype(np.int32))
    rows, keys = [], []
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        pairs = np.concatenate([near[a] << 12 | near[b][:, :1], near[a][:, :1] << 12 | near[b]], axis=1)
        pairs.sort(axis=1)
        new = np.ones(pairs.shape, bool)
        new[:, 1:] = pairs[:, 1:] != pairs[:, :-1]
        row, column = np.nonzero(new)
        rows.append(row)
        keys.append(pairs[row, column] | number << 24)
    return np.concatenate(rows), np.concatenate(keys)


def _issue_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = fuzzy_keys(bits.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(bits[rows])],
                                         names=["key", "bits"])


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS


def forest(bits: np.ndarray) -> list[tuple[int, int]]:
    """Links of a spanning forest over the fingerprints of one group."""
    links, rest = [], bits
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            centre = queue.pop()
            linked = _close(rest, centre)
            found = rest[linked]
            if len(found):
                links += [(int(centre), int(x)) for x in found]
                queue += list(found)
                rest = rest[~linked]
    return links


def group_links(groups: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Links within runs of equal ``groups``: all of a small run, a spanning forest of a large one."""
    edges = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1], [True]]))
    sizes = np.diff(edges)
    found = [np.array(forest(bits[a:a + n]), np.int64).reshape(-1, 2)
             for a, n in zip(edges[:-1][sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP])]
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    groups, bits = groups[small], bits[small]
    for step in range(1, SMALL_GROUP):
        left, right = bits[:-step], bits[step:]
        hit = (groups[:-step] == groups[step:]) & _close(left, right)
        found.append(np.stack([left[hit], right[hit]], axis=1))
    return np.concatenate(found)


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the members of each group; a partition arrives sorted by group."""
    kept_groups, kept_bits = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def linked(groups, bits):
        links = np.unique(group_links(groups, bits), axis=0) if len(groups) > 1 else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    for batch in batches:
        groups = np.concatenate([kept_groups, batch.column(0).to_numpy(zero_copy_only=False)])
        bits = np.concatenate([kept_bits, batch.column(1).to_numpy(zero_copy_only=False)])
        if not len(groups):
            continue
        last = np.searchsorted(groups, groups[-1])  # the last group may go on in the next batch
        kept_groups, kept_bits = groups[last:], bits[last:]
        yield linked(groups[:last], bits[:last])
    yield linked(kept_groups, kept_bits)


def links(distinct: DataFrame, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``bits`` within ``MAX_BITS``."""
    keyed = distinct.select("bits").mapInArrow(_issue_keys, "key int, bits long")
    blocks = keyed.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("n_blocks"))
    dealt = keyed.join(blocks, "key", "left").withColumn("own", F.coalesce(
        F.pmod(F.xxhash64("bits"), F.col("n_blocks")), F.lit(0)).cast("int"))
    # A member of a large key meets each other block (and its own) in one group.
    met = F.explode(F.sequence(F.lit(0), F.coalesce("n_blocks", F.lit(1)) - 1))
    groups = dealt.select("key", "own", "bits", met.alias("other")).select(
        F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("group"), "bits")
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(_link_groups, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``: the smallest id that links lead to."""
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    classes = components(links(distinct)).withColumnRenamed("node", "bits")
    members = distinct.join(classes, "bits", "left")
    merged = members.where("component is not null").groupBy("component").agg(
        F.min("least_id").alias("component_least"))
    named = members.join(merged, "component", "left").select(
        "bits", F.when(F.col("component").isNull(), F.col("least_id"))
        .otherwise(F.col("component_least")).alias("component_id"))
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
