"""Stretches of a text that repeat themselves: "a b c a b c a b c ...".

Each word is compared with its earlier occurrences.  An occurrence ``lag`` words
back extends the diagonal of that lag by one match; a diagonal that isn't
extended ends, and if it is long enough it is a run of period ``lag``.

A frequent word has many earlier occurrences, most of which lead nowhere.  Only
those count that also share the words after them, and of these the latest: in a
run of period ``q``, the latest earlier occurrence of any ``q`` words or more is
``q`` words back.  Diagonals are therefore followed for 8, 16, 32, ... words of
context, each for the lags up to that width.  Together they cover all lags, find
each run with its smallest period, and cost n log n for any text.

A null text is an empty one; it has no runs, nor has a text of fewer than
``MIN_WORDS`` words.  Repeated rows each give their own result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.llm.shared import text_or_empty

#: A run has at least this many words, and at least this many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_CONTEXT = 8


def _doubled(contexts: np.ndarray, width: int) -> np.ndarray:
    """Numbers for contexts of twice the ``width``: equal if and only if the words are."""
    top = int(contexts.max()) + 1
    if top > 1 << 31:
        contexts = np.unique(contexts, return_inverse=True)[1]
        top = int(contexts.max()) + 1
    return contexts[:-width] * top + contexts[width:]


def latest_lags(contexts: np.ndarray) -> np.ndarray:
    """How many words back each context last occurred; 0 if it is new."""
    order = np.argsort(contexts, kind="stable")
    again = np.flatnonzero(contexts[order[1:]] == contexts[order[:-1]])
    lags = np.zeros(len(contexts), np.int64)
    lags[order[again + 1]] = order[again + 1] - order[again]
    return lags


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs of a word list, by start and period."""
    n = len(words)
    if n < MIN_WORDS:
        return []
    numbers = defaultdict(count().__next__)
    contexts, width, found = np.fromiter(map(numbers.__getitem__, words), np.int64, n), 1, []
    while len(contexts) > width and (width < FIRST_CONTEXT or width * MIN_PERIODS < n):
        contexts, width = _doubled(contexts, width), 2 * width
        if width < FIRST_CONTEXT:
            continue
        lags = latest_lags(contexts)
        if not lags.any():
            break
        # A diagonal: neighbouring contexts with one lag.
        first = np.flatnonzero(np.concatenate([[True], lags[1:] != lags[:-1]]))
        matches = np.diff(np.append(first, len(lags)))
        period = lags[first]
        length = matches + period + width - 1
        lowest = 1 if width == FIRST_CONTEXT else width // 2 + 1
        long = (period >= lowest) & (period <= width) & (length >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found += zip((first - period)[long].tolist(), length[long].tolist(), period[long].tolist())
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run repeats after its first period."""
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return list(compress(words, (np.cumsum(steps) == 0).tolist()))


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, texts, ends = [], [], [0]
        for text in batch.column(1):
            words = text.as_py().split()  # bytes are split at ASCII white space only
            runs = find_runs(words)
            found += runs
            ends.append(len(found))
            texts.append(b" ".join(collapse(words, runs) if runs else words))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(column) for column in columns], fields=list(RUN)))
        yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(texts, pa.binary()).cast(pa.string())],
                                         names=["doc_id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text, and the text ``collapsed`` to their first periods."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")).mapInArrow(
        _search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
