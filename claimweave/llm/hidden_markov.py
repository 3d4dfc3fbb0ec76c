"""A hidden Markov language model: Baum-Welch over the corpus, exact likelihoods.

Latent states emit word classes.  Each of the most frequent words is a class
of its own; any other word belongs to a class with the words that share its
ending, and its probability within the class comes from its count in the
corpus (plus one, with one share left for unseen words).  The likelihood of a
text is the scaled forward recursion over its classes, times the within-class
probabilities of its words.

Counting is spread out in three ways.  The ``LISTED`` most frequent words
travel to the executors with their counts; all other words are joined to the
count table, so a frequent word never becomes a hot join key and no word is
left out.  In each Baum-Welch pass a task returns expected counts per class,
which Spark adds up.  The driver only sees totals per class and state.  Every
training text takes part in every cycle of training.

Texts are lower-cased (A-Z only) and split at ASCII white space, and end in an
end token.  A null text is an empty one: just the end token.  Repeated rows are
scored alike, and all of them count in training.  Without any training text
every word is unknown and the states are uniform.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, stretches, text_or_empty, written

END = "\n"  # no word holds white space
STATES = 8
LISTED = 50_000
OWN_CLASSES = 4_096
ENDING_CLASSES = 2_048
ENDING_BYTES = 3
CLASSES = OWN_CLASSES + ENDING_CLASSES
PADDING = CLASSES
SEGMENT = 128
#: Bytes of text that a task splits into words at a time: the words take many times as much memory.
TEXT_AT_ONCE = 4 << 20
#: Parts of the corpus, each followed by a new model.
PARTS = 8
#: Training ends once a cycle over all parts raises the log10 likelihood of a token by less.
SETTLED = 0.02
PRIOR = 20.0


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and word number of each token (end tokens last in each row), and the distinct words."""
    # Lower-cased before the cast: Arrow loses the texts of a slice the other way round.
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts).cast(pa.large_string()))
    rows = pc.list_parent_indices(split).to_numpy()
    flat = pc.list_flatten(split)
    real = pc.greater(pc.binary_length(flat), 0)
    coded = flat.filter(real).dictionary_encode()
    rows = np.concatenate([rows[real.to_numpy(zero_copy_only=False)], np.arange(len(texts))])
    words = pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())])
    codes = np.concatenate([coded.indices.to_numpy(), np.full(len(texts), len(words) - 1)])
    order = np.argsort(rows, kind="stable")
    return rows[order], codes[order], words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stretches(batches, 0, TEXT_AT_ONCE):
        _, codes, words = tokens(batch.column(0))
        yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(np.bincount(codes, minlength=len(words)))],
                                         names=["word", "n"])


def word_counts(texts: DataFrame) -> DataFrame:
    counted = texts.mapInArrow(_count, "word string, n long")
    return written(counted.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def ending_class(word: str) -> int:
    return OWN_CLASSES + xxhash.xxh32_intdigest(word.encode()[-ENDING_BYTES:]) % ENDING_CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """Counts and classes of the listed words, and what words of each ending class share."""

    counts: dict[str, int]
    classes: dict[str, int]
    spread: np.ndarray  # log10 of the denominator within each class
    total: int
    distinct: int

    def class_of(self, word: str) -> int:
        own = self.classes.get(word)
        return ending_class(word) if own is None else own


def frequent_words(counts: DataFrame, most: int) -> dict[str, int]:
    """The most frequent words, ``most`` at most: all above one count, so that nothing is sorted and no more is collected."""
    size = F.floor(F.log2("n") * 16)
    kept, least = 0, None
    for r in sorted(counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect(), reverse=True):
        kept += r["words"]
        if kept > most:
            break
        least = r["size"]
    return {} if least is None else {r["word"]: r["n"] for r in counts.where(size >= least).select("word", "n").collect()}


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = sorted(frequent_words(counts, LISTED).items(), key=lambda item: (-item[1], item[0]))
    classes = {word: i for i, (word, _) in enumerate(top[:OWN_CLASSES])}

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            kind = np.fromiter((classes[w] if w in classes else ending_class(w) for w in words), np.int64, len(words))
            sums = np.bincount(kind, n, CLASSES), np.bincount(kind, minlength=CLASSES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1])],
                                             names=["class", "n", "words"])

    sizes = counts.mapInArrow(shares, "class long, n long, words long").groupBy("class").agg(
        F.sum("n").alias("n"), F.sum("words").alias("words")).collect()
    spread = np.zeros(CLASSES)
    for r in sizes:
        if r["class"] >= OWN_CLASSES:
            spread[r["class"]] = np.log10(r["n"] + r["words"] + 1)
    return Vocabulary(dict(top), classes, spread, sum(r["n"] for r in sizes), sum(r["words"] for r in sizes))


ENCODED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, log_own double, log_spread double, classes binary, rare array<string>"


def encode(docs: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Each text as word classes, with the sums over its listed words and the list of its other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stretches(batches, 2, TEXT_AT_ONCE):
            rows, codes, words = tokens(batch.column(2))
            names = words.to_pylist()
            count = np.fromiter((vocab.counts.get(w, 0) for w in names), np.int64, len(names))
            kind = np.fromiter(map(vocab.class_of, names), np.uint16, len(names))
            n, listed = batch.num_rows, count[codes] > 0
            logs = np.where(listed, np.log10(count[codes] + 1), 0.0)
            own = kind[codes] < OWN_CLASSES
            total = lambda values: np.bincount(rows, values, n)
            ends = np.cumsum(np.bincount(rows, minlength=n))
            classes = kind[codes].astype("<u2")
            rare = words.take(pa.array(codes[~listed]))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[~listed], minlength=n))])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(np.diff(ends, prepend=0)),
                pa.array(total(listed).astype(np.int64)), pa.array(total(logs)), pa.array(total(logs * own)),
                pa.array(total(vocab.spread[classes])),
                pa.array([part.tobytes() for part in np.split(classes, ends[:-1])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), rare.cast(pa.string()))],
                names=[c.split()[0] for c in ENCODED.split(", ")])

    return docs.mapInArrow(run, ENCODED)


@dataclass(frozen=True)
class Model:
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row for each class, then one of ones for padding


def expected_counts(model: Model, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Forward-backward over segments of equal length: expected starts, moves and emissions, and the log10 likelihood."""
    seen = model.emit[segments]
    n, length, k = seen.shape
    alpha, scale = np.empty_like(seen), np.empty((n, length, 1), seen.dtype)
    now = np.broadcast_to(model.start, (n, k))
    for t in range(length):
        now = (now if t == 0 else now @ model.move) * seen[:, t]
        scale[:, t] = now.sum(axis=1, keepdims=True)
        now = alpha[:, t] = now / scale[:, t]
    moves, beta = np.zeros((k, k)), np.ones((n, k), seen.dtype)
    states = np.empty_like(seen)
    states[:, -1] = alpha[:, -1]
    for t in range(length - 2, -1, -1):
        ahead = seen[:, t + 1] * beta / scale[:, t + 1]
        real = segments[:, t + 1] != PADDING
        moves += alpha[real, t].T @ ahead[real]
        beta = ahead @ model.move.T
        states[:, t] = alpha[:, t] * beta
    flat = segments.ravel()
    emitted = np.stack([np.bincount(flat, states[..., s].ravel(), CLASSES + 1)[:CLASSES] for s in range(k)], axis=1)
    return states[:, 0].sum(axis=0), moves * model.move, emitted, float(np.log10(scale, dtype=np.float64).sum())


def segments_of(classes: list[bytes]) -> np.ndarray:
    parts = []
    for text in classes:
        codes = np.frombuffer(text, "<u2")
        parts.append(np.pad(codes, (0, -len(codes) % SEGMENT), constant_values=PADDING).reshape(-1, SEGMENT))
    return np.concatenate(parts) if parts else np.zeros((0, SEGMENT), np.uint16)


def maximised(start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> Model:
    share = emitted.sum(axis=1) + 1.0
    emit = emitted + PRIOR * share[:, None] / share.sum()
    emit = np.vstack([emit / emit.sum(axis=0), np.ones(emit.shape[1])])
    start, moves = start + 1.0, moves + 1.0
    return Model((start / start.sum()).astype(np.float32), (moves / moves.sum(axis=1, keepdims=True)).astype(np.float32),
                 emit.astype(np.float32))


def summed(texts: DataFrame, lines: int, width: int, add: Callable[[np.ndarray, list[bytes]], None]) -> np.ndarray:
    """A ``lines`` x ``width`` table to which ``add`` adds each batch of texts: one per task, added up by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((lines, width))
        for batch in batches:
            add(total, batch.column(0).to_pylist())
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, i]) for i in range(width))],
                                         names=["line", *names])

    names = [f"s{i}" for i in range(width)]
    added = texts.mapInArrow(run, "line long, " + ", ".join(f"{c} double" for c in names)).groupBy("line").agg(
        *[F.sum(c).alias(c) for c in names])
    total = np.zeros((lines, width))
    for r in added.collect():
        total[r["line"]] = r[1:]
    return total


def train(encoded: DataFrame, states: int = STATES, settled: float = SETTLED) -> Model:
    """Incremental Baum-Welch over all training texts until their likelihood settles.

    Each part of the corpus replaces its own expected counts in the sum that
    the next model is made of; in the first cycle, while the states still
    take shape, the latest part stands alone.
    """
    texts = encoded.where("not held_out")
    size = 2 + states + CLASSES
    model = maximised(np.ones(states), np.eye(states) * 50, np.random.default_rng(7).gamma(1.0, size=(CLASSES, states)))
    parts, before = np.zeros((PARTS, size, states)), None
    while True:
        for part in range(PARTS):
            def add(total: np.ndarray, classes: list[bytes], model: Model = model) -> None:
                segments = segments_of(classes)
                for at in range(0, len(segments), 1024):
                    start, moves, emitted, likelihood = expected_counts(model, segments[at:at + 1024])
                    total[:-1] += np.vstack([start, moves, emitted])
                    total[-1, :2] += likelihood, (segments[at:at + 1024] != PADDING).sum()

            parts[part] = summed(texts.where(F.col("part") == part).select("classes"), size, states, add)
            total = parts[part] if before is None else parts.sum(axis=0)
            if total[-1, 1]:
                model = maximised(total[0], total[1:1 + states], total[1 + states:-1])
        if not parts.any():
            return maximised(np.zeros(states), np.zeros((states, states)), np.zeros((CLASSES, states)))
        likelihood = parts[:, -1, 0].sum() / parts[:, -1, 1].sum()
        if before is not None and likelihood - before < settled:
            return model
        before = likelihood


def forward(model: Model, classes: list[bytes]) -> np.ndarray:
    """log10 likelihood of each class sequence; sequences advance together, longest first."""
    lengths = np.array([len(c) // 2 for c in classes])
    order = np.argsort(-lengths, kind="stable")
    codes = np.frombuffer(b"".join(classes), "<u2")
    starts = (np.cumsum(lengths) - lengths)[order]
    move, emit = model.move.astype(np.float64), model.emit.astype(np.float64)
    now, result = np.tile(model.start.astype(np.float64), (len(classes), 1)), np.zeros(len(classes))
    going = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for t, m in enumerate(going):
        now = (now[:m] if t == 0 else now[:m] @ move) * emit[codes[starts[:m] + t]]
        scale = now.sum(axis=1)
        now /= scale[:, None]
        result[:m] += np.log10(scale)
    back = np.empty_like(result)
    back[order] = result
    return back


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Model and unigram log10 probabilities of all texts, learnt from those not held out."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       text_or_empty().alias("text"))
    counts = word_counts(rows.where("not held_out").select("text"))
    vocab = vocabulary(counts)
    numbered = encode(rows, vocab).withColumn("row", F.monotonically_increasing_id())
    encoded = written(numbered.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int")), "word-classes", "part")
    model = train(encoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forward(model, batch.column(1).to_pylist()))],
                                             names=["row", "log_classes"])

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_counts"))
    scored = encoded.drop("classes", "rare", "part").join(
        encoded.select("row", "classes").mapInArrow(run, "row long, log_classes double"), "row").join(rare, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("rare_counts", F.lit(0.0))
    spread = float(np.log10(vocab.total + 1 * (vocab.distinct + 1)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocab.total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("log_classes") + log_counts - F.col("log_own") - F.col("log_spread")).alias("score"))


def likelihood_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document; one in seven (by a checksum of its id) is held out of training."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return score(read_table(spark, folder, "documents"), checksum % 7 == 2)
