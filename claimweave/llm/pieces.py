"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

The text is tiled greedily with the longest pieces, found in a trie where the
last one ended.  A piece may follow another only if merging their joined text
yields exactly those two pieces again; the tiling whose neighbours all pass is
the one that the merge order would have produced.  If a piece does not fit, the
next shorter one is tried.  If none fits, the last one is taken back and the
position is marked as failed, so no position is tried twice and the work stays
linear in the length of the text.

No piece holds a space mark after another character, so a text is encoded in
chunks that begin at a space; repeated chunks are looked up.  Models with
other pieces are encoded as one chunk.

A null text is an empty one and has no ids.  The model travels to the
executors as bytes, so only Spark's driver reads the file.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from claimweave.llm.shared import read_table, text_or_empty

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Chunks that one worker collects before it forgets those it has not used since
#: the last time, so it keeps up to twice as many; longer chunks are encoded each time.
REMEMBERED = 200_000
REMEMBERED_CHARS = 40
NO_MERGE = float("-inf")


def read_model(path: str | None = None) -> bytes:
    """A model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


class Followers(dict):
    """Maps a piece to whether it may follow ``left``, found out when it is first asked for."""

    def __init__(self, encoder: PieceEncoder, left: int):
        super().__init__()
        self.encoder, self.left = encoder, left

    def __missing__(self, right: int) -> bool:
        fits = self[right] = self.encoder.compatible(self.left, right)
        return fits


class PieceEncoder(dict):
    """Maps a chunk to its ids, encoding it when it is first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        ordinary = [i for i in ids if not (self.library.is_control(i) or self.library.is_unknown(i)
                                           or self.library.is_byte(i) or self.library.is_unused(i))]
        self.pieces = {self.library.id_to_piece(i): i for i in ordinary}
        self.text = {i: piece for piece, i in self.pieces.items()}
        self.score = {piece: self.library.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.byte_fallback = self.library.is_byte(self.bytes[0])
        self.unknown = self.library.unk_id()
        self.size = {i: len(piece) for piece, i in self.pieces.items()} | {-1: 1}
        self.reach = max(map(len, self.pieces))
        self.trie = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.trie.add_word(piece, i)
        #: The longest piece that a path of the trie begins with, and the next shorter one that a piece begins with;
        #: -1 stands for a character that no piece covers, None for no other choice.
        self.longest, self.shorter = {"": -1}, {-1: None}
        for path in sorted({piece[:n] for piece in self.pieces for n in range(1, len(piece) + 1)}, key=len):
            before = self.longest[path[:-1]]
            found = self.longest[path] = self.pieces.get(path, before)
            if found != before:
                self.shorter[found] = before if len(path) > 1 else None
        split = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        self.chunks = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if split else r"(?s).+").findall
        self.followers = {i: Followers(self, i) for i in self.size}
        self.earlier: dict[str, tuple[tuple[int, ...], str]] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by its merges: best score first, then leftmost."""
        parts, score = list(text), self.score.get
        pairs = [score(a + b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) > NO_MERGE:
            i = pairs.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], NO_MERGE)
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], NO_MERGE)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``; -1 stands for the chunk's start or an unknown character."""
        if right < 0:
            return True
        parts = [self.text[i] for i in (left, right) if i >= 0]
        return ("".join(parts) not in self.pieces or len(parts) == 1) and self.merged("".join(parts)) == parts

    def tile(self, chunk: str) -> list[int]:
        """The chunk's pieces; -1 for a character that no piece covers."""
        path_length, longest, shorter = self.trie.longest_prefix, self.longest, self.shorter
        reach, size, followers = self.reach, self.size, self.followers
        at, end, fits = 0, len(chunk), followers[-1]
        tiled: list[int] = []
        failed: set[int] = set()  # no tiling of the rest begins at these positions
        while at < end:
            ahead = chunk[at:at + reach]
            piece = longest[ahead[:path_length(ahead)]]
            while piece is None or not fits[piece] or at + size[piece] in failed:
                if piece is None:
                    failed.add(at)
                    piece = tiled.pop()
                    at -= size[piece]
                    fits = followers[tiled[-1] if tiled else -1]
                piece = shorter[piece]
            tiled.append(piece)
            at += size[piece]
            fits = followers[piece]
        return tiled

    def encode_chunk(self, chunk: str) -> list[int]:
        tiled = self.tile(chunk)
        if -1 not in tiled:
            return tiled
        at, ids = 0, []
        for piece in tiled:
            if piece >= 0:
                ids.append(piece)
            elif self.byte_fallback:
                ids += [self.bytes[b] for b in chunk[at].encode()]
            elif not ids or ids[-1] != self.unknown:
                ids.append(self.unknown)
            at += self.size[piece]
        return ids

    def __missing__(self, chunk: str) -> tuple[tuple[int, ...], str]:
        found = self.earlier.get(chunk)
        if not found:
            ids = tuple(self.encode_chunk(chunk))  # tuples of numbers cost the garbage collector nothing
            found = ids, ",".join(map(str, ids))
        if len(chunk) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = found
        return found

    def encode(self, text: str) -> tuple[list[int], str]:
        """The ids of a text, and the same as decimal numbers joined by commas."""
        if not text:
            return [], ""
        found = list(map(self.__getitem__, self.chunks(self.library.normalize(text))))
        ids: list[int] = []
        for part, _ in found:
            ids += part
        return ids, ",".join([written for _, written in found])


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for batch in batches:
            ids = [pieces.encode(text.as_py())[0] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, ids array<int>")


def round_trips(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, number and digest of the ids, digest of the text decoded from them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, written = pieces.encode(text.as_py())
                rows.append((len(ids), digest(written), digest(pieces.library.decode(ids) if ids else "")))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                 pa.array(columns[2], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded with the default model."""
    return round_trips(read_table(spark, folder, "documents"), read_model())
