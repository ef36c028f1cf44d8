"""Rearrange texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
The parts change places inside one buffer, by rotations that can be undone.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import map_text

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


def unit_starts(text: bytes) -> np.ndarray:
    """Byte offsets where the units of a text begin: a run of the letters A-Z
    and a-z is one unit, every other character is one by itself."""
    codes = np.frombuffer(text, np.uint8)
    letter = _LETTER[codes]
    start = (codes & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


def characters(text: bytes) -> int:
    return len(text) - np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80)


def rotate(buffer: bytearray, start: int, cut: int) -> None:
    """Exchange ``buffer[start:cut]`` and ``buffer[cut:]`` in place: turn each
    round, then both together."""
    view = np.frombuffer(buffer, np.uint8)
    for part in (view[start:cut], view[cut:], view[start:]):
        half = len(part) // 2
        left, right = part[:half].copy(), part[len(part) - half :]
        part[:half] = right[::-1]
        right[:] = left[::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """Mark the parts that end at the byte offsets ``first`` and ``second``
    and move the middle, from its place in the text, to the end."""
    if form == PLAIN:
        return text
    buffer = bytearray(PREFIX + text[:first] + MIDDLE + text[first:second] + SUFFIX + text[second:])
    middle = len(PREFIX) + first
    suffix = middle + len(MIDDLE) + second - first
    rotate(buffer, middle if form == PSM else 0, suffix)
    return bytes(buffer)


def restore(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` made ``output`` from."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    if form == PSM:
        start, cut = buffer.index(SUFFIX), buffer.index(MIDDLE)
    else:
        start, cut = 0, buffer.index(PREFIX)
    rotate(buffer, start, cut)
    for mark in (SUFFIX, MIDDLE, PREFIX):  # from the end, so earlier offsets hold
        place = buffer.index(mark)
        del buffer[place : place + len(mark)]
    return bytes(buffer)


def rearrange_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
) -> DataFrame:
    """Cut each text at two random places and move its middle to the end.

    Adds ``units`` (see :func:`unit_starts`), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``arranged``, which reads ``<P>prefix<S>suffix<M>middle``
    in form ``psm`` and ``<S>suffix<P>prefix<M>middle`` in form ``spm``. A text
    stays ``plain``, without lengths, if it is null (counted as empty), empty
    or holds one of the marks, and in ``plain_percent`` of the other cases;
    ``suffix_first_percent`` of the rest are ``spm``.

    The seed and the row's id decide everything, so a repeated run cuts alike,
    and rows that share an id and text get the same result. A null id counts as
    an empty one. Columns named like an added one are replaced.
    """
    name = "_draw_text"
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    # The text of a row follows its draw, which has a fixed length.
    drawn = docs.withColumn(name, F.concat(F.unhex(F.sha2(draw, 256)), text))
    size = hashlib.sha256().digest_size

    def make():
        def cut(row: bytes) -> tuple:
            h1, h2, h3, h4 = (int.from_bytes(row[i : i + 4], "big") for i in range(0, 16, 4))
            text = row[size:]
            starts = unit_starts(text)
            n = len(starts)
            if not text or h3 % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                return n, PLAIN, None, None, text
            form = SPM if h4 % 100 < suffix_first_percent else PSM
            first, second = (int(starts[k]) if k < n else len(text) for k in sorted((h1 % (n + 1), h2 % (n + 1))))
            lengths = characters(text[:first]), characters(text[first:second])
            return n, form, *lengths, arrange(text, first, second, form)

        return lambda rows: list(zip(*map(cut, rows), strict=True))

    added = "units bigint, form string, prefix_chars bigint, middle_chars bigint, arranged binary"
    return map_text(drawn, name, make, added, docs.columns).withColumn("arranged", F.col("arranged").cast("string"))


def restore_texts(docs: DataFrame, text_col: str = "arranged", form_col: str = "form") -> DataFrame:
    """Add ``restored``: each rearranged text as it was before.

    Only the rearranged text and its form are read. A null text counts as an
    empty one and a null form as ``plain``. A column named ``restored`` is
    replaced.
    """
    name = "_form_text"
    size = len(PLAIN)
    form = F.rpad(F.coalesce(form_col, F.lit(PLAIN)), size, " ").cast("binary")
    rows = docs.withColumn(name, F.concat(form, F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))))

    def make():
        return lambda rows: [[restore(r[size:], r[:size].decode().strip()) for r in rows]]

    return map_text(rows, name, make, "restored binary", docs.columns).withColumn("restored", F.col("restored").cast("string"))
