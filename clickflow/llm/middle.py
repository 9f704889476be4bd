"""Fill-in-the-middle: texts rearranged so that a model learns to write what is missing.

A text is cut in two places and its middle moves to the end, with marks between
the parts.  Cuts fall after whole words or between any two characters.  Texts are
handled as UTF-8 bytes, while cuts and lengths count characters.  The two are
converted by an index of the multibyte characters alone: their positions and how many
bytes they take beyond one.  Between them a byte is a character, so plain
ASCII text needs no index at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import word_spans

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
RESULT = "struct<n: bigint, prefix_chars: bigint, middle_chars: bigint, output: string>"
# Bytes of text looked at together.
SLICE_BYTES = 4 << 20


class CharacterIndex:
    """Converts between byte and character positions of UTF-8 ``text`` by its multibyte characters."""

    def __init__(self, text: np.ndarray):
        starts = np.flatnonzero(text >= 0xC0)
        lead = text[starts]
        self.upto = np.append(0, np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)))  # excess bytes before each
        self.bytes = starts
        self.characters = starts - self.upto[:-1]

    def to_characters(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte position (which lies between two characters)."""
        return cuts - self.upto[np.searchsorted(self.bytes, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return cuts + self.upto[np.searchsorted(self.characters, cuts)]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows from and to, of about ``SLICE_BYTES`` each."""
    ends = np.cumsum(np.diff(np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)))
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE_BYTES)))
        yield at, upto
        at = upto


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts end to end as bytes, and the borders between them."""
    borders = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = texts.buffers()[2]
    text = np.frombuffer(data, np.uint8)[borders[0]:borders[-1]] if data and borders[-1] > borders[0] else np.zeros(0, np.uint8)
    return text, borders - borders[0]


def _word_cuts(text: np.ndarray, borders: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Number of units per text, and for each of ``draws`` the byte position after that many units.

    A unit is a word with the white space before it; white space at the end is one more.
    """
    starts, ends = borders[:-1], borders[1:]
    _, stops, words = word_spans(text, ends, ends - starts)
    before = np.cumsum(words) - words
    stops = np.append(stops, 0)
    last = np.where(words > 0, stops[before + words - 1], starts)
    n = words + (last < ends)
    cuts = []
    for draw in draws:
        k = draw % (n + 1)
        cuts.append(np.where(k == 0, starts, np.where(k > words, ends, stops[before + np.minimum(k, words) - 1])))
    return n, cuts


def _rearranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, forms: list[str], words: bool) -> pa.Array:
    text, borders = _bytes_of(texts)
    index = CharacterIndex(text)
    at = index.to_characters(borders)
    if words:
        n, (a, b) = _word_cuts(text, borders, [first, second])
    else:
        n = np.diff(at)
        a, b = (index.to_bytes(at[:-1] + draw % (n + 1)) for draw in (first, second))
    a, b = np.minimum(a, b), np.maximum(a, b)
    data, out = text.tobytes(), []
    for start, i, j, end, form in zip(borders[:-1].tolist(), a.tolist(), b.tolist(), borders[1:].tolist(), forms):
        if form == "plain":
            out.append(data[start:end])
        else:
            prefix, middle, suffix = PREFIX.encode() + data[start:i], MIDDLE.encode() + data[i:j], SUFFIX.encode() + data[j:end]
            out.append((prefix + suffix if form == "psm" else suffix + prefix) + middle)
    plain = np.array([form == "plain" for form in forms], bool)
    cut_a, cut_b = index.to_characters(a), index.to_characters(b)
    return pa.StructArray.from_arrays(
        [pa.array(n, pa.int64()), pa.array(cut_a - at[:-1], pa.int64(), mask=plain), pa.array(cut_b - cut_a, pa.int64(), mask=plain),
         pa.array(out, pa.binary()).cast(pa.string())], ["n", "prefix_chars", "middle_chars", "output"])


def draws(key: Column, seed: int) -> list[Column]:
    """Four even draws from 0 to 2**32 - 1 for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80, unit: str = "word") -> DataFrame:
    """Each document of ``docs`` (``doc_id, text``; other columns are ignored), ``percent`` of them rearranged.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: ``n`` is the number of units
    (``word`` or ``character``) in the text.  ``form`` is ``psm`` for prefix, suffix, middle, ``spm``
    where the suffix comes first (``suffix_first`` percent of the rearranged texts), or
    ``plain`` for a text left as it is, with null lengths.  Empty and null texts and those that
    hold a mark stay plain.  The draws depend on the id alone: equal rows give
    equal results, a null id counts as an empty one, and an empty table gives no rows.
    """
    if unit not in ("word", "character"):
        raise ValueError(f"unit must be 'word' or 'character', not {unit!r}")
    words = unit == "word"

    @F.arrow_udf(RESULT)
    def rearrange(texts: pa.Array, first: pa.Array, second: pa.Array, forms: pa.Array) -> pa.Array:
        parts = [_rearranged(texts[i:j], first[i:j].to_numpy(), second[i:j].to_numpy(), forms[i:j].to_pylist(), words)
                 for i, j in _slices(texts)]
        return pa.concat_arrays(parts) if parts else _rearranged(texts, *[np.zeros(0, np.int64)] * 2, [], words)

    text = F.coalesce(docs["text"], F.lit(""))
    first, second, third, fourth = draws(docs["doc_id"], seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (third % 100 >= percent), "plain").when(fourth % 100 < suffix_first, "spm").otherwise("psm")
    rows = docs.select("doc_id", text.alias("text"), first.alias("_a"), second.alias("_b"), form.alias("form"))
    return rows.select("doc_id", "form", rearrange("text", "_a", "_b", "form").alias("_r")).select(
        "doc_id", "_r.n", "form", "_r.prefix_chars", "_r.middle_chars", "_r.output")


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    part = [F.get(F.split(output, MARKS, -1), i) for i in range(4)]
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(
        F.concat(part[2], part[3], part[1]))
