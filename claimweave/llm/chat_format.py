"""Chat formatting: a template is rendered turn by turn and its output compared.

The formatter knows nothing about a template but its output.  It renders the
first turn, the first two, and so on; what an output adds to the one before is
the new turn's span.  A second rendering, with the new turn's text replaced by
a character that the text neither begins nor ends with, shows where within the
span the text lies.  A template whose output does not begin with the previous
one rewrites history (it trims old turns, say): such a conversation is flagged
and its spans are taken as far as the outputs agree.

``plain_template`` marks turns with control strings.  Control strings inside
roles and texts are escaped with a backslash after their first character
(``</s>`` becomes ``<\\/s>``, and ``<\\/s>`` becomes ``<\\\\/s>``), which
``unescape`` reverses for every text.

Turns are ordered by number, then role and text; null roles and texts count as
empty.  A conversation is rendered as a whole, so it must fit into a task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
CONTROL = ("<|turn|>", "<|text|>", "<|end|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_RESTS = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_RESTS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_RESTS})")
#: Private-use characters that stand in for a turn's text.
PROBES = "\ue000\ue001\ue002"

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]


@lru_cache(maxsize=128)  # a turn is rendered again with each turn after it
def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def plain_template(turns: Sequence[Turn]) -> str:
    return "".join(f"{START}{escape(role)}{TEXT}{escape(text)}{END}" for role, text in turns)


class Span(NamedTuple):
    start: int
    text_start: int
    text_end: int
    end: int


class Rendered(NamedTuple):
    text: str
    spans: list[Span]
    rewrites_history: bool


def common_prefix(a: str, b: str) -> int:
    return len(os.path.commonprefix((a, b)))


def render(turns: Sequence[Turn], template: Template = plain_template) -> Rendered:
    """A conversation's full output, the span of each turn and of its text."""
    before, spans, rewrites = template(()), [], False
    for n, (role, text) in enumerate(turns, 1):
        output = template(turns[:n])
        start = len(before)
        if not output.startswith(before):
            rewrites, start = True, common_prefix(before, output)
        probe = next(p for p in PROBES if p not in (text[:1], text[-1:]))
        other = template([*turns[:n - 1], (role, probe)])
        text_start = start + common_prefix(output[start:], other[start:])
        tail = len(other) - text_start - 1 if other[text_start:text_start + 1] == probe else 0
        spans.append(Span(start, text_start, max(text_start, len(output) - tail), len(output)))
        before = output
    return Rendered(before, spans, rewrites)


FORMATTED = ("conv_id long, formatted string, rewrites_history boolean, "
             "spans array<struct<role: string, start: int, text_start: int, text_end: int, end: int>>")
_SPANS = pa.list_(pa.struct([("role", pa.string()), *((k, pa.int32()) for k in Span._fields)]))


def format_conversations(turns: DataFrame, template: Template = plain_template) -> DataFrame:
    """One row per conversation: its output and, for each turn, role and spans in characters.

    The text spans of a role are its loss mask.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for talk in batch.column(1):
                said = [(t["role"], t["text"]) for t in talk.as_py()]
                done.append((said, render(said, template)))
            spans = [[{"role": role, **span._asdict()} for (role, _), span in zip(said, r.spans)] for said, r in done]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.text for _, r in done], pa.string()),
                 pa.array([r.rewrites_history for _, r in done], pa.bool_()), pa.array(spans, _SPANS)],
                names=["conv_id", "formatted", "rewrites_history", "spans"])

    clean = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    grouped = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), clean("role"), clean("text")).alias("turn")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return grouped.mapInArrow(run, FORMATTED)
