"""Document fingerprints: short bit strings that differ in few places where texts differ little.

Every word, taken with the word before it, votes on each of 128 bits by its hash,
with as many votes as it has characters; a bit is set where more than half of all votes want it.  All
fingerprints within a few bits of a given one are found without comparing all pairs.
The bits are cut into blocks, and two fingerprints that differ in at most ``radius``
bits agree in all but ``radius`` blocks.  So there is a table for each choice of blocks,
with these blocks in front as its key, and near fingerprints share a key in one of them.

Everything runs as Spark expressions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.words import word_array

BITS = 128
RADIUS = 6
# Blocks in which near fingerprints agree at least; with 8 blocks of 16 bits, keys have 32 bits.
AGREEING = 2


def _shifted(bits: Column, by: int) -> Column:
    return F.shiftrightunsigned(bits, by)


def _ones(mask: Column) -> list[Column]:
    """Votes for each pair of bits i and i + 32 of a 64-bit hash, both summed in one number.

    The votes of a text are at most its length, which fits 31 bits, so the lower sum never reaches the upper.
    """
    return [F.sum(F.col("_votes") * _shifted(mask, i).bitwiseAND(F.lit((1 << 32) + 1))) for i in range(32)]


def _packed(name: str) -> Column:
    """A 64-bit number with the bits set that more than half of the votes want."""
    bits = []
    for i in range(32):
        low, high = F.col(f"{name}_{i}").bitwiseAND(F.lit((1 << 32) - 1)), _shifted(F.col(f"{name}_{i}"), 32)
        for at, ones in ((i, low), (i + 32, high)):
            value = (1 << at) - (1 << 64 if at == 63 else 0)
            bits.append(F.when(2 * ones > F.col("_all"), F.lit(value).cast("bigint")).otherwise(F.lit(0).cast("bigint")))
    return reduce(Column.bitwiseOR, bits)


def text_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """The distinct rows of ``docs`` with the fingerprint of column ``text`` (32 hex digits) in its place, as ``fingerprint``.

    Equal texts have equal fingerprints, whatever the other columns hold.  Null and empty texts and
    those of white space alone have no votes and a fingerprint of zeros.  Repeated
    rows come back once; an empty table gives no rows.  Keep the other columns short, since each word carries them.
    """
    keys = [c for c in docs.columns if c != text]
    words = word_array(F.col(text))
    split = docs.select(*keys, F.xxhash64(text).alias("_text"), words.alias("_words"))
    pairs = F.arrays_zip(F.concat(F.array(F.lit("")), "_words").alias("before"), F.col("_words").alias("word"))
    terms = split.select(*keys, "_text", F.inline(pairs))
    hashes = terms.select(*keys, "_text", F.coalesce(F.length("word"), F.lit(0)).cast("bigint").alias("_votes"),
                          F.xxhash64("before", "word").alias("_a"), F.xxhash64("word", "before", F.lit(1)).alias("_b"))
    sums = [total.alias(f"{name}_{i}") for name in ("_a", "_b") for i, total in enumerate(_ones(F.col(name)))]
    voted = hashes.groupBy(*keys, "_text").agg(F.sum("_votes").alias("_all"), *sums)
    half = [F.lpad(F.lower(F.hex(_packed(name))), 16, "0") for name in ("_a", "_b")]
    return voted.select(*keys, F.concat(*half).alias("fingerprint"))


def _numbers(fingerprint: Column) -> list[Column]:
    """A fingerprint as two signed 64-bit numbers."""
    return [F.conv(F.substring(fingerprint, at, 16), 16, -10).cast("bigint") for at in (1, 17)]


def _differing(a: list[Column], b: list[Column]) -> list[Column]:
    return [x.bitwiseXOR(y) for x, y in zip(a, b)]


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree: about a half for unrelated texts, 1 for equal ones."""
    return 1 - sum(map(F.bit_count, _differing(_numbers(a), _numbers(b)))) / BITS


def _block_masks(blocks: int) -> list[list[int]]:
    """For each block, its bits in the upper and in the lower half, as signed numbers."""
    borders = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << end) - (1 << start) for start, end in zip(borders, borders[1:])]
    return [[half - (half >> 63 << 64) for half in (mask >> 64, mask & ((1 << 64) - 1))] for mask in masks]


def _tables(fingerprints: DataFrame, masks: list[list[int]]) -> DataFrame:
    """Every fingerprint once in the table of each choice of ``AGREEING`` blocks, with a key of their bits."""
    high, low = _numbers(F.col("fingerprint"))
    entries = []
    for chosen in combinations(range(len(masks)), AGREEING):
        upper, lower = (reduce(int.__or__, (masks[b][half] for b in chosen)) for half in (0, 1))
        table = sum(1 << b for b in chosen)
        key = F.xxhash64(F.lit(table), F.col("_h").bitwiseAND(F.lit(upper).cast("bigint")), F.col("_l").bitwiseAND(F.lit(lower).cast("bigint")))
        entries.append(F.struct(F.lit(table).alias("_table"), key.alias("_key")))
    numbers = fingerprints.select("fingerprint").distinct().select(high.alias("_h"), low.alias("_l"))
    return numbers.select("_h", "_l", F.inline(F.array(*entries)))


def near_fingerprints(wanted: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All ``stored`` fingerprints within ``radius`` bits of each wanted one: ``fingerprint, near, distance``.

    Both tables have a column ``fingerprint``.  Repeated fingerprints count once, so a large group of equal
    texts is one entry; one that is stored is near itself.  Null fingerprints are near nothing.
    """
    masks = _block_masks(radius + AGREEING)
    a = _tables(wanted.where(F.col("fingerprint").isNotNull()), masks)
    b = _tables(stored.where(F.col("fingerprint").isNotNull()), masks).select(
        F.col("_h").alias("_h2"), F.col("_l").alias("_l2"), "_table", "_key")
    high, low = _differing([F.col("_h"), F.col("_l")], [F.col("_h2"), F.col("_l2")])
    distance = F.bit_count(high) + F.bit_count(low)
    # A pair meets in every table whose blocks agree; the one of the first agreeing blocks reports it.
    agree = sum(F.when((high.bitwiseAND(F.lit(u).cast("bigint")) == 0) & (low.bitwiseAND(F.lit(v).cast("bigint")) == 0), 1 << i).otherwise(0)
                for i, (u, v) in enumerate(masks))
    first, rest = F.lit(0), agree
    for _ in range(AGREEING):
        lowest = rest.bitwiseAND(-rest)
        first, rest = first.bitwiseOR(lowest), rest.bitwiseXOR(lowest)
    pairs = a.join(b, ["_table", "_key"]).where((distance <= radius) & (first == F.col("_table")))

    def text(*halves: str) -> Column:
        return F.concat(*[F.lpad(F.lower(F.hex(h)), 16, "0") for h in halves])

    return pairs.select(text("_h", "_l").alias("fingerprint"), text("_h2", "_l2").alias("near"), distance.alias("distance"))


def documents_nearby(wanted: DataFrame, stored: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each wanted fingerprint, the number of stored rows within ``radius`` bits: ``fingerprint, n_near``."""
    copies = stored.groupBy(F.col("fingerprint").alias("near")).agg(F.count(F.lit(1)).alias("_copies"))
    return near_fingerprints(wanted, stored, radius).join(copies, "near").groupBy("fingerprint").agg(F.sum("_copies").alias("n_near"))
