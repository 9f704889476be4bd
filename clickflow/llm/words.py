"""Words as the corpus operators count them: runs of anything but ASCII white space."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
SPACES = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def word_count(text: Column) -> Column:
    """Number of words; null counts as an empty text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def word_array(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def word_spans(text: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in texts stored end to end as bytes, and the number of words of each text."""
    letters = ~SPACES[text]
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    first = (ends - sizes)[sizes > 0]
    begins[first] = letters[first]  # a text begins a word even if the text before ends in one
    stops = letters.copy()
    stops[:-1] &= ~letters[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.diff(np.searchsorted(starts, np.append(0, ends)))
