"""Which tokens of two tokenizers cover the same characters, over a whole corpus.

Each text is tokenised in full by both.  Every byte offset at which a token of
both sides ends closes a group, and the tokens of a group are linked, each with
each.  Both sides spell the same bytes, so many texts are aligned in one go, as
if they were a single one: their ends are such offsets too.

Spark then counts in how many documents each pair of ids is linked, and scores
every document by these counts.  The most frequent pairs, of bounded number, are
sent to all executors; only the others are joined by a shuffle.

A text that is null or empty, or that a tokenizer doesn't keep byte for byte,
has no tokens.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimweave.llm.shared import read_table, stretches, text_or_empty, written

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: How byte-level vocabularies cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text that a task aligns at a time: tokens, links and results take many times as much memory.
TEXT_AT_ONCE = 1 << 20
#: Links that a group may list one by one; those of larger groups are counted.
FEW_LINKS = 64
#: Pairs of ids whose counts are sent to every executor (about 20 bytes each).
FREQUENT_PAIRS = 1 << 20


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if it is printable."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_tokenizer(vocabulary: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level tokenizer from its JSON file, without special tokens, and the bytes of each id."""
    parsed = json.loads(vocabulary)
    special = {token["content"] for token in parsed["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), token_bytes


def piece_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    """A sentencepiece tokenizer and the bytes of each id; a space mark is a space."""
    library = SentencePieceProcessor(model_proto=model)
    ids = range(library.get_piece_size())
    return library, [bytes([int(library.id_to_piece(i)[3:-1], 16)]) if library.is_byte(i)
                     else library.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def flat(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in one array, and where each part begins in it; the last offset is its end."""
    return np.concatenate([*parts, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, parts)])


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def joined(names: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The names of the ids of each part, with nothing between them."""
    return pc.binary_join(lists(names.take(pa.array(ids)), offsets), pa.scalar(b"", names.type))


class Aligner:
    """Two tokenizers and the groups of their tokens."""

    def __init__(self, vocabulary: bytes, model: bytes):
        self.byte_level, left = byte_tokenizer(vocabulary)
        self.pieces, self.piece_bytes = piece_tokenizer(model)
        self.sizes = [np.array(list(map(len, side))) for side in (left, self.piece_bytes)]
        self.spelled = pa.array(self.piece_bytes, pa.binary())
        self.n_names = max(len(left), len(self.piece_bytes))
        #: The ids as text: within a side, at the end of the first side, at the end of the group.
        self.names = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(self.n_names)], pa.string())

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """The ids of either side for each text; none if the pieces don't keep every byte, as the byte-level side does."""
        none = np.zeros(0, np.int64)
        b = [np.array(self.pieces.encode(text), np.int64) if text else none for text in texts]
        spelled = joined(self.spelled, *flat(b)).to_pylist()
        kept = [whole == b" " + text.encode() for whole, text in zip(spelled, texts)]
        return ([np.array(self.byte_level.encode_ordinary(" " + text), np.int64) if keep else none for text, keep in zip(texts, kept)],
                [ids if keep else none for ids, keep in zip(b, kept)])

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text: tokens of either side, number of groups, the groups, distinct pairs and how often each is linked."""
        (a, texts_a), (b, texts_b) = map(flat, self.encode(texts))
        bytes_a, bytes_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends_here = np.zeros(bytes_a[-1] + 1 if len(a) else 0, bool)
        ends_here[bytes_a] = True
        # Group k ends before token until_a[k] of one side and until_b[k] of the other.
        until_b = np.flatnonzero(ends_here[bytes_b]) + 1
        until_a = np.searchsorted(bytes_a, bytes_b[until_b - 1]) + 1
        groups = np.searchsorted(until_b, texts_b, side="right")
        linked = list(self.links(a, b, until_a, until_b, texts_a))
        return [*map(pa.array, map(np.diff, (texts_a, texts_b, groups))), self.written_groups(a, b, until_a, until_b, texts_a + texts_b),
                *(lists(*flat([found[k] for found in linked])) for k in (0, 1))]

    def written_groups(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray, texts: np.ndarray) -> pa.Array:
        """The groups of each text as "a1,a2|b1;a3|b2,b3"."""
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        shown = np.empty(len(a) + len(b), np.int64)
        for ids, until, before, mark in ((a, until_a, np.repeat(until_b - size_b, size_a), 1), (b, until_b, np.repeat(until_a, size_b), 2)):
            names = ids.copy()
            names[until - 1] += mark * self.n_names
            shown[np.arange(len(ids)) + before] = names
        return pc.ascii_rtrim(joined(self.names, shown, texts), ";")

    def links(self, a: np.ndarray, b: np.ndarray, until_a: np.ndarray, until_b: np.ndarray,
              texts_a: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Distinct pairs of linked ids in each text, and how often each is linked."""
        size_a, size_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        large = size_a * size_b > FEW_LINKS
        partners = np.repeat(np.where(large, 0, size_b), size_a)  # of each token of a
        until = np.cumsum(partners)
        partner = np.arange(partners.sum()) + np.repeat(np.repeat(until_b - size_b, size_a) - until + partners, partners)
        single = np.repeat(a, partners) << 32 | b[partner]
        counted = defaultdict(list)  # by text: the pairs of its large groups
        for k in np.flatnonzero(large):
            (x, n), (y, m) = (np.unique(ids[end - size:end], return_counts=True)
                              for ids, end, size in ((a, until_a[k], size_a[k]), (b, until_b[k], size_b[k])))
            counted[int(np.searchsorted(texts_a, until_a[k])) - 1].append(((x[:, None] << 32 | y).ravel(), np.outer(n, m).ravel()))
        bounds = np.append(0, until)[texts_a].tolist()
        for row, (start, end) in enumerate(zip(bounds, bounds[1:])):
            pairs, times = np.unique(single[start:end], return_counts=True)
            if row in counted:
                more, how_often = map(np.concatenate, zip((pairs, times), *counted[row]))
                pairs, place = np.unique(more, return_inverse=True)
                times = np.bincount(place, how_often).astype(np.int64)
            yield pairs, times


@lru_cache(maxsize=2)
def aligner(vocabulary: bytes, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizer files, by default from the folder that TOKENIZER_DIR names."""
    def read(name: str) -> bytes:
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()
    return read(BYTE_FILE), read(PIECE_FILE)


def align_documents(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups`` ("a1,a2|b1;a3|b2,b3"), distinct ``pairs`` and their ``times``.

    A pair holds the first tokenizer's id in its upper 32 bits and the second one's below.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(vocabulary, model).align
        for batch in stretches(batches, 1, TEXT_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), *align(batch.column(1).to_pylist())],
                                             names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` (documents that link it) and ``best``: whether no other pair of its first id has more."""
    counts = written(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")), "pair-counts")
    first_id = F.shiftright("pair", 32).alias("a")
    highest = counts.groupBy(first_id).agg(F.max("n_docs").alias("highest"))  # at most one row for each id of the vocabulary
    return written(counts.withColumn("a", first_id).join(highest, "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("highest")).alias("best")), "pair-scores")


def frequent_from(counts: DataFrame, most: int = FREQUENT_PAIRS) -> int:
    """The lowest number of documents that at most ``most`` pairs reach."""
    level = F.floor(F.log2("n_docs") * 8).alias("level")  # some hundred levels for any corpus
    total, lowest = 0, (1 << 63) - 1
    for _, n, least in counts.groupBy(level).agg(F.count("*"), F.min("n_docs")).orderBy(F.desc("level")).collect():
        total += n
        if total > most:
            break
        lowest = least
    return lowest


def score_documents(aligned: DataFrame, most: int = FREQUENT_PAIRS) -> DataFrame:
    """``aligned`` (a written table with a ``row`` number) with ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links to a partner that no other exceeds, ``count_sum`` adds up all links' document counts.
    """
    counts = pair_counts(aligned)
    lowest = frequent_from(counts, most)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    looked_up = links.join(F.broadcast(counts.where(F.col("n_docs") >= lowest)), "pair", "left")
    rare = looked_up.where("n_docs is null").select("row", "pair", "times").join(counts.where(F.col("n_docs") < lowest), "pair")
    sums = lambda frame: frame.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    scores = sums(looked_up.where("n_docs is not null")).union(sums(rare)).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.join(scores, "row", "left").drop("pairs", "times", "row").fillna(0, ["n_best", "count_sum"])


def alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups, links and scores of every document."""
    aligned = align_documents(read_table(spark, folder, "documents"), *read_tokenizers())
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return score_documents(written(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", n_links.alias("n_links"),
        digest.alias("groups_sha256"), "pairs", "times"), "aligned-documents"))
