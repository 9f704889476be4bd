"""Quality rules whose cut-offs follow the data.

A few counts per document are turned into ratios.  For each language and source
a KLL quantile sketch of each ratio gives its usual range, and a document far
outside the range of its own group is dropped.  Sketches merge: the fewer
documents a group has, the more its range follows the merged sketch of its language,
and that of a rare language the sketch of the whole corpus.  A group may be more
uniform than what it is merged into (up to twice) but never less, and its middle lies within the
wider range, so a source full of faulty texts doesn't make them usual.  Two fixed rules remain for texts too short or too repetitive to
compare.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import word_array
from clickflow.operators.once import compute_once
from clickflow.session import shared_dir

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\x0b\f\r"
MIN_WORDS = 50
MOST_REPEATED = 0.5
# Documents with which a group counts as much as what it is merged into.
GROUP_SIZE = 300
# A ratio may lie this many times the distance from median to outer quantile beyond the median.  Most texts repeat nothing,
# so an outer quantile says less about those that do.
REACH = {"symbols_per_word": 15.0, "word_length": 15.0, "dup_lines_share": 80.0, "repeated_share": 80.0}
# Where median and outer quantile are equal, so that a group has no spread to go by, it may lie this far from the median.
SLACK = {"symbols_per_word": 0.1, "word_length": 2.0, "dup_lines_share": 0.5, "repeated_share": MOST_REPEATED}
OUTER = (0.2, 0.8)
# Words are longer in some languages than in others, so only a language's own range holds for this.
BY_LANGUAGE = {"word_length"}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column, keys: Column, bits: Column) -> Column:
    """Words in 3-word windows found twice or more.

    ``keys`` holds a hash of each window above its position, sorted, so equal
    windows are neighbours; the words themselves confirm each match.
    """
    def at(i: Column) -> Column:
        return F.get(keys, i).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1).cast("int")

    def same(i: Column) -> Column:
        a, b = at(i - 1), at(i)
        high = F.call_function("shiftright", F.get(keys, i).bitwiseXOR(F.get(keys, i - 1)), bits) == 0
        return reduce(Column.__and__, [F.get(words, a + k) == F.get(words, b + k) for k in range(3)], high)

    later = F.when(F.size(keys) > 1, F.sequence(F.lit(1), F.size(keys) - 1)).otherwise(F.array().cast("array<int>"))
    covered = F.transform(F.filter(later, same), lambda i: F.array(*[p + k for p in (at(i - 1), at(i)) for k in range(3)]))
    return F.size(F.array_distinct(F.flatten(covered))).cast("bigint")


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts of each whole text: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``.

    Lines count as repeated if they hold a word and equal an earlier line.
    Null and empty texts count zero throughout.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select("doc_id", "lang", "source", text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(_without(line, ASCII_SPACE)) > 0)
    split = compute_once(base, _words=word_array(F.col("text")), _lines=lines)
    bits = F.ceil(F.log2(F.size("_words") + 1)).cast("int")
    window = F.transform(
        F.when(F.size("_words") > 2, F.sequence(F.lit(0), F.size("_words") - 3)).otherwise(F.array().cast("array<int>")),
        lambda i: F.call_function("shiftleft", F.xxhash64(*[F.get("_words", i + k) for k in range(3)]), F.col("_bits")) + i)
    keyed = compute_once(split.withColumn("_bits", bits), _keys=F.sort_array(window))
    return keyed.select(
        "doc_id", "lang", "source",
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(_without(F.col("text"), ASCII_SPACE)).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("_lines").alias("_n_lines"),
        _repeated_words(F.col("_words"), F.col("_keys"), F.col("_bits")).alias("n_repeat_words"),
    )


def _ratios() -> dict[str, Column]:
    return {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "dup_lines_share": F.try_divide("n_dup_lines", "_n_lines"),
        "repeated_share": F.try_divide("n_repeat_words", "n_words"),
    }


Range = tuple[Column, Column, Column]


def _limits(range_: Range, name: str) -> tuple[Column, Column]:
    """Lowest and highest usual value of a ratio for a middle and the distances to the quantiles below and above it."""
    middle, *spreads = range_
    below, above = (F.when(spread > 0, REACH[name] * spread).otherwise(SLACK[name]) for spread in spreads)
    return middle - below, middle + above


def _within(own: Range, n: Column, wider: Range, name: str, bounded: bool = True) -> Range:
    """The range of a group of ``n`` documents, blended with the wider one and, if ``bounded``, kept within it."""
    if bounded:
        low, high = _limits(wider, name)
        own = F.least(F.greatest(own[0], low), high), *(F.least(F.greatest(a, b / 2), b) for a, b in zip(own[1:], wider[1:]))
    share = n / (n + GROUP_SIZE)
    return tuple(share * a + (1 - share) * b for a, b in zip(own, wider))


def group_ranges(counts: DataFrame) -> DataFrame:
    """Per language and source, the lowest and highest usual value of each ratio.

    One sketch per group and ratio; the sketches of a language, and of all
    languages, are merged from those of its sources.
    """
    names = list(SLACK)
    own = counts.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.kll_sketch_agg_double(ratio).alias(name) for name, ratio in _ratios().items()])
    own = own.checkpoint()

    def merged(*keys: str, mark: str) -> DataFrame:
        return own.groupBy(*keys).agg(
            F.sum("_n").alias(f"_n_{mark}"), *[F.kll_merge_agg_double(n).alias(f"{n}_{mark}") for n in names])

    by_lang = merged("lang", mark="lang").withColumnRenamed("lang", "_lang")
    joined = own.join(by_lang, own["lang"].eqNullSafe(by_lang["_lang"])).join(merged(mark="all"), F.lit(True))
    parts = ("middle", "below", "above")

    def columns(name: str, mark: str) -> Range:
        return tuple(F.col(f"_{name}_{part}{mark}") for part in parts)

    for mark in ("", "_lang", "_all"):
        found = {}
        for name in names:
            low, middle, high = (F.kll_sketch_get_quantile_double(f"{name}{mark}", F.lit(q)) for q in (OUTER[0], 0.5, OUTER[1]))
            found |= {f"_{name}_{part}{mark}": value for part, value in zip(parts, (middle, middle - low, high - middle))}
        joined = joined.withColumns(found)
    for n, own, wider in (("_n_lang", "_lang", "_all"), ("_n", "", "_lang")):
        joined = joined.withColumns({f"_{name}_{part}{own}": value for name in names for part, value in zip(parts, _within(
            columns(name, own), F.col(n), columns(name, wider), name, own == "" or name not in BY_LANGUAGE))})
    ranges = [limit.alias(f"{name}_{side}") for name in names for side, limit in zip(("low", "high"), _limits(columns(name, ""), name))]
    return joined.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), *ranges)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Counts and verdict of each document of ``docs`` (``doc_id, text, lang, source``; other columns are ignored).

    ``base_failed``: under 50 words, or more than half of the words in repeated
    3-word windows.  ``kept``: passes these and lies within its group's range in
    every ratio.  A null language or source is a group of its own; repeated
    rows are judged alike; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    counts = text_counts(docs).withColumn("base_failed", failed).checkpoint()
    ranges = group_ranges(counts.where("not base_failed"))
    usual = [F.col(f"_{name}").between(F.col(f"{name}_low"), F.col(f"{name}_high")) for name in SLACK]
    judged = counts.withColumns({f"_{name}": ratio for name, ratio in _ratios().items()}).join(
        ranges, counts["lang"].eqNullSafe(ranges["_lang"]) & counts["source"].eqNullSafe(ranges["_source"]), "left")
    kept = ~F.col("base_failed") & F.coalesce(reduce(Column.__and__, usual), F.lit(False))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         kept.alias("kept"), *[F.col(f"_{name}").alias(name) for name in SLACK])
