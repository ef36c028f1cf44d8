"""Chat formatting with loss masks aligned to token offsets."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "<|endoftext|>"


def escape(text: str) -> str:
    """Make sure that no text holds the turn mark. ``unescaped`` undoes it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescaped(text: Column | str) -> Column:
    """The original of an escaped text: each backslash is dropped and what
    follows it stays."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation and the spans of the assistant's texts.

    Every role and every text has a turn mark on both sides. The mark is one
    token, so no other token reaches across the border of a text.
    """
    parts, spans, at = [MARK], [], len(MARK)
    for turn in turns:
        role, text = escape(turn["role"] or ""), escape(turn["text"] or "")
        start = at + len(role) + len(MARK)
        if turn["role"] == "assistant" and text:
            spans.append((start, start + len(text)))
        parts += [role, MARK, text, MARK]
        at = start + len(text) + len(MARK)
    return "".join(parts), spans


def token_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[bool]:
    """True for the tokens that lie in one of the sorted spans."""
    starts, ends = [o[0] for o in offsets], [o[1] for o in offsets]
    mask = [False] * len(offsets)
    for start, end in spans:
        first, last = bisect_right(ends, start), bisect_left(starts, end)
        mask[first:last] = [True] * (last - first)
    return mask


def format_conversations(messages: DataFrame, tokenizer_file: str) -> DataFrame:
    """Format each conversation as one text with token ids and a loss mask.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns go by
    number, then by role and text; repeated rows are turns of their own. A
    null role or text counts as empty, and a null turn comes first. Other
    columns are left out.

    Returns ``conv_id``, ``formatted``, ``ids``, ``mask`` (true for tokens of
    assistant texts) and ``loss_spans``, the characters of ``formatted`` that
    the masked tokens cover, one span for each assistant text. A conversation
    is encoded once, as a whole, so it has to fit into one task.
    """
    turns = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = "formatted string, ids array<int>, mask array<boolean>, loss_spans array<struct<start:int,end:int>>"
    conv_type = messages.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode = Tokenizer.from_file(tokenizer_file).encode
        types = [pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
        types.append(pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for conversation in part.column(1).to_pylist():
                    text, spans = render(conversation)
                    found = encode(text, add_special_tokens=False)
                    mask, covered = token_mask(found.offsets, spans), []
                    for (start, end), masked in zip(found.offsets, mask, strict=True):
                        if not masked:
                            continue
                        if covered and start <= covered[-1]["end"]:
                            covered[-1]["end"] = max(end, covered[-1]["end"])
                        else:
                            covered.append({"start": start, "end": end})
                    rows.append((text, found.ids, mask, covered))
                values = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *values], names=["conv_id", "formatted", "ids", "mask", "loss_spans"])

    return turns.mapInArrow(run, f"conv_id {conv_type}, {schema}")


def read_turns(formatted: Column | str) -> Column:
    """The (role, text) pairs of a formatted conversation."""
    parts = F.split(formatted, r"<\|endoftext\|>")
    count = ((F.size(parts) - 2) / 2).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(1), F.greatest(count, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        numbers,
        lambda i: F.struct(
            unescaped(F.get(parts, 2 * i - 1)).alias("role"),
            unescaped(F.get(parts, 2 * i)).alias("text"),
        ),
    )


def loss_text(formatted: Column | str, spans: Column | str) -> Column:
    """All text under the loss mask, unescaped and joined."""
    pieces = F.transform(spans, lambda s: F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))
    return F.concat_ws("", F.transform(pieces, unescaped))
