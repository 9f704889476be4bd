"""Drawing the documents that look most like a target collection.

The runs of words in a text are hashed into buckets.  A bucket's gain says how much more
common its features are in the target texts than in the documents, so a
document's weight is the sum of gains over its features, looked up in one array.  Random
noise derived from the document's id turns "highest score" into a weighted draw without
replacement.

The score at which the draw ends comes from a quantile sketch: the sketch gives a
bracket around it, exact counts outside the bracket prove that it lies within (or widen
the bracket), and only the rows in the bracket are sorted to find it.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.once import compute_once
from clickflow.operators.windows import global_row_number
from clickflow.session import shared_dir

# Words are runs of digits, letters and characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
MIN_WORDS = 20
SCALE = 1000
# Half the width of the first bracket, as a share of all rows; about the sketch's own error.
BRACKET = 0.02


def words_of(text: Column) -> Column:
    """Words of a text with A to Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def word_runs(words: Column, longest: int) -> Column:
    """All runs of 1 to ``longest`` neighbouring words, joined by a space."""
    def of_size(size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_join(F.slice(words, i, size), " "))

    return F.concat(words, *map(of_size, range(2, longest + 1)))


def _bucket(feature: Column) -> Column:
    return (F.crc32(feature.cast("binary")) % BUCKETS).cast("int")


def _with_runs(texts: DataFrame, longest: int) -> DataFrame:
    split = compute_once(texts, _words=words_of(F.col("text")))
    return compute_once(split, _runs=word_runs(F.col("_words"), longest)) if longest > 1 else split.withColumn("_runs", F.col("_words"))


def bucket_counts(texts: DataFrame, longest: int = 1) -> list[int]:
    """Features of all ``texts`` per bucket."""
    buckets = _with_runs(texts.select("text"), longest).select(F.explode("_runs").alias("_run")).groupBy(
        _bucket(F.col("_run")).alias("bucket")).count()
    counts = [0] * BUCKETS
    for row in buckets.collect():  # one row a bucket at most
        counts[row["bucket"]] = row["count"]
    return counts


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int = 1) -> Column:
    """Gain of every bucket as an array: the scaled logarithm of how much more frequent it is in ``target``, with one added to each count."""
    held, wanted = (bucket_counts(t, longest) for t in (docs, target))
    n, m = sum(held) + BUCKETS, sum(wanted) + BUCKETS
    gains = [math.floor(SCALE * math.log((t + 1) * n / ((s + 1) * m))) for s, t in zip(held, wanted)]
    return F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")


def noise(key: Column, seed: int) -> Column:
    """Scaled Gumbel noise for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(even)))


def importance_scores(docs: DataFrame, target: DataFrame, seed: int = 2024, longest: int = 1) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of each document."""
    gains = bucket_gains(docs, target, longest)
    rows = _with_runs(docs.select("doc_id", "text"), longest)
    weight = F.aggregate("_runs", F.lit(0).cast("bigint"), lambda total, run: total + F.get(gains, _bucket(run)))
    return rows.select("doc_id", F.size("_words").cast("bigint").alias("n_words"), F.size("_runs").cast("bigint").alias("n_features"),
                       weight.alias("weight")).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))


def cutoff(scored: DataFrame, k: int, n: int) -> tuple[int, int | None]:
    """Score and id of the ``k``-th of ``n`` rows (``doc_id, score``), highest score first and smallest id first of equals."""
    sketch = scored.agg(F.kll_sketch_agg_bigint("score").alias("sketch"), F.min("score").alias("lowest"), F.max("score").alias("highest"))
    width = BRACKET
    while True:
        low, high = (F.kll_sketch_get_quantile_bigint("sketch", F.lit(min(1.0, max(0.0, 1 - k / n + side)))) for side in (-width, width))
        low, high = sketch.select(low, high).first() if width < 1 else sketch.select("lowest", "highest").first()
        above, upto = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < k <= upto:
            break
        width *= 4
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    bracket = scored.where(F.col("score").between(low, high)).select("doc_id", "score")
    last = global_row_number(bracket, order).where(F.col("position") == k - above).first()
    return last["score"], last["doc_id"]


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1) -> DataFrame:
    """Ranks ``percent`` of the documents of at least ``MIN_WORDS`` words, drawn by likeness to ``target``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are ignored.
    Returns ``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null if it isn't
    drawn.  Null and empty texts have no features and weight 0.  Equal rows are
    interchangeable, a null id counts as an empty one and comes before others of the same score, and an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    scored = importance_scores(docs, target, seed, longest).checkpoint()
    long_enough = scored.where(F.col("n_words") >= MIN_WORDS)
    n = long_enough.count()
    k = percent * n // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    score, doc_id = cutoff(long_enough, k, n)
    same = F.col("doc_id").isNull() if doc_id is None else F.col("doc_id").isNull() | (F.col("doc_id") <= doc_id)
    ahead = (F.col("n_words") >= MIN_WORDS) & ((F.col("score") > score) | ((F.col("score") == score) & same))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    ranked = global_row_number(scored.where(ahead).select(*columns), order, "rank")
    # Repeated rows can straddle the end of the draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")).cast("bigint"))
    return ranked.unionByName(scored.where(~ahead).select(*columns, F.lit(None).cast("bigint").alias("rank")))
