"""Text column functions: field splitting, tokens, labels, decoding."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str = " ") -> Column:
    """Split on a literal separator the way a JVM ``String.split`` does.

    Leading and inner empty fields are kept, trailing empty fields are
    dropped, an empty string gives one empty field, and a non-empty string of
    only separators gives no field.  Field counts in log formats depend on
    this, so ``"a b  "`` has two fields and ``"a  b"`` three.
    """
    c = _col(c)
    pattern = re.escape(sep)
    if sep == " ":
        stripped = F.rtrim(c)  # rtrim removes U+0020 only, never tabs
    else:
        stripped = F.regexp_replace(c, rf"(?:{pattern})+\z", "")
    return (
        F.when((stripped == "") & (c != ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(c: Column | str) -> Column:
    """Words of a line: split on single U+0020 spaces, trailing spaces ignored.

    A doubled space yields an empty word, an empty line one empty word and a
    line of only spaces none.  Words keep case, punctuation and Unicode form.
    """
    return split_fields(c, " ")


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i`` of a split, or null when the line is shorter."""
    return F.get(fields, F.lit(i))


def concat_label(count: Column | str, key: Column | str) -> Column:
    """The count written as a decimal number directly followed by the key."""
    return F.concat(_col(count).cast("string"), _col(key))


def decode_utf8(c: Column | str) -> Column:
    """Decode UTF-8 bytes to text, each ill-formed subpart becoming U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def upper_text(c: Column | str) -> Column:
    """Locale-independent full Unicode upper-casing (ß → SS, ﬁ → FI)."""
    return F.upper(_col(c))
