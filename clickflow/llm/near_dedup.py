"""Near-duplicate documents by bottom-k sketches of one hash function.

A document is the set of its runs of neighbouring words (shingles).  Its sketch
is the smallest hashes of the set.  Inverted lists of retained values bring
together sketches that overlap, and pairs that may be similar enough are confirmed
on their full sets.

Similar documents share about half of their retained values or more, so they
also share one of the rarer half of each.  Only these have lists, which keeps
documents apart that share no more than a common passage.

Each set also has marks: bits that tell for every residue of its hashes whether an
odd number of them has it.  Two sets differ in at least as many shingles as their
marks differ in bits, so marks rule out nearly all pairs that are not similar
enough, and never one that is.

Documents with equal sets are one class throughout.  Each class is first compared
with one member of its lists only.  Classes found similar become one group, and
after that only members of different groups are compared, by the marks that each
list holds once for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.components import components
from clickflow.llm.rolling import Hashes, mixed
from clickflow.llm.words import word_spans
from clickflow.operators.rangejoin import bounded_broadcast
from clickflow.session import shared_dir

SHINGLE = 5
SIMILARITY = 0.8
RETAINED = 48
# The share of retained values in common is within this distance of the similarity but for one pair in a million.
ESTIMATE_ERROR = 0.29
SLICE_BYTES = 1 << 19
# Marks of a set have at least twice as many bits as it has shingles, up to this power of two.
MOST_MARKS = 17
# A longer list is compared in tiles of so many shingles, two at a time; a task has lists of so many shingles in all, on average.
TILE_SHINGLES = 1 << 20
SHARD_SHINGLES = 1 << 24
# A member of a list first gets so many of its likeliest pairs; lists where one has more are compared again.
LIKELIEST = 8
# So many members of lists go to where the marks are; for more of them, marks are shuffled.
FEW_MEMBERS = 50_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = texts.buffers()[2]
    at = 0
    while at < len(texts):
        upto = min(len(texts), max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES))))
        n_bytes = int(offsets[upto] - offsets[at])
        text = LOWER[np.frombuffer(data, np.uint8, n_bytes, int(offsets[at]))] if n_bytes else np.zeros(0, np.uint8)
        starts, stops, counts = word_spans(text, offsets[at + 1:upto + 1] - offsets[at], np.diff(offsets[at:upto + 1]))
        words = Hashes(Hashes(text).between(starts, stops))
        last = np.cumsum(counts)
        first = last - counts
        hashes = words.windows(size)
        for i, j in zip(first, last):
            if j - i >= size:
                yield np.unique(hashes[i:j - size + 1].view(np.int64))
            else:
                yield words.between(np.array([i]), np.array([j])).view(np.int64) if j > i else np.zeros(0, np.int64)
        at = upto


def row_key() -> Column:
    """Names a row by its id and text: never null, and different for different texts with equal ids."""
    return F.xxhash64("doc_id", "text")


def marks(hashes: np.ndarray) -> bytes:
    """A bit for each residue of the hashes: whether an odd number of them has it."""
    bits = 1 << min(MOST_MARKS, max(6, (2 * len(hashes)).bit_length()))
    return np.packbits(np.bincount(hashes & (bits - 1), minlength=bits) & 1 == 1).tobytes()


def differing(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many shingles a set differs at least from each of the others, by their marks."""
    return np.bitwise_count(others ^ one).sum(-1, dtype=np.int64)


def halved(marks: np.ndarray) -> np.ndarray:
    """The marks that the same sets have with half as many bits."""
    half = marks.shape[-1] // 2
    return marks[..., :half] ^ marks[..., half:]


def may_match(differ: np.ndarray, n: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be similar enough if they differ in so many shingles or more."""
    return (100 + percent) * np.maximum(differ, abs(n - others)) <= (100 - percent) * (n + others)


def sketches(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id, row, n_shingles, set_a, set_b, sketch, marks``: the size of each shingle set, two hashes of it, its smallest values and its marks."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), int(mixed(s.view(np.uint64)).sum().astype(np.int64)), int(mixed(~s.view(np.uint64)).sum().astype(np.int64)), s[:RETAINED].copy(), marks(s))
                    for s in shingle_sets(batch["text"], size)]
            n, a, b, kept, odd = zip(*rows) if rows else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(kept, pa.list_(pa.int64())),
                 pa.array(odd, pa.binary())],
                ["doc_id", "row", "n_shingles", "set_a", "set_b", "sketch", "marks"])

    return docs.select("doc_id", "text", row_key().alias("row")).mapInArrow(
        sketch, "doc_id bigint, row bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch array<bigint>, marks binary")


def inverted_lists(classes: DataFrame, similarity: float) -> DataFrame:
    """``key, rep, shared``: the classes in each list, and how many values of its sketch a class shares with any other."""
    values = classes.select("rep", F.size("sketch").alias("_k"), F.explode("sketch").alias("key"))
    common = values.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    own = Window.partitionBy("rep")
    ranked = values.join(common, "key").withColumns({
        "shared": F.count(F.lit(1)).over(own), "_rank": F.row_number().over(own.orderBy("_n", "key"))})
    # Values that no other class has come first of all.
    rarer = F.col("_k") - F.ceil((similarity - ESTIMATE_ERROR) * F.col("_k")) + 1
    return ranked.where(F.col("_k") - F.col("shared") + F.col("_rank") <= rarer).select("key", "rep", "shared")


def overlaps(one: np.ndarray, others: list[np.ndarray], retained: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the ``retained`` smallest values in the union of ``one`` and each of ``others``: how many both hold, and how many there are."""
    flat, sizes = np.concatenate(others), np.array([len(o) for o in others])
    starts = np.cumsum(sizes) - sizes
    place = np.searchsorted(one, flat)
    both = one[np.minimum(place, len(one) - 1)] == flat
    before = np.cumsum(both) - both
    rank = np.arange(len(flat)) + place - before - np.repeat(starts - before[starts], sizes)
    union = len(one) + sizes - np.add.reduceat(both, starts, dtype=np.int64)
    return np.add.reduceat(both & (rank < retained), starts, dtype=np.int64), np.minimum(union, retained)


class Verifier:
    """Confirms pairs of classes on their full shingle sets, made from the texts of the classes in question."""

    def __init__(self, docs: DataFrame, rows: DataFrame, classes: DataFrame, size: int, similarity: float):
        self.size, self.percent, self.classes = size, round(100 * similarity), classes.select("rep", "n_shingles", "marks")
        self.texts = docs.select(row_key().alias("rep"), "text")
        self.repeated = rows.groupBy(F.col("row").alias("rep")).count().where("count > 1").select("rep").checkpoint()

    def sets(self, wanted: DataFrame) -> DataFrame:
        """``rep, hashes``: the full set of each class in ``wanted`` (``rep``).

        Few texts are needed, so they are picked where they are.  Only the texts of rows that occur
        more than once have to move, since one of them is enough.
        """
        size = self.size

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [s.tobytes() for s in shingle_sets(batch["text"], size)]
                yield pa.RecordBatch.from_arrays([batch["rep"], pa.array(sets, pa.binary())], ["rep", "hashes"])

        wanted = wanted.select("rep").distinct().checkpoint()
        once, again = (self.texts.join(bounded_broadcast(wanted.join(self.repeated, "rep", how))[0], "rep", "left_semi")
                       for how in ("left_anti", "left_semi"))
        return once.union(again.dropDuplicates(["rep"])).mapInArrow(pack, "rep bigint, hashes binary")

    def likely(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a, b``) that marks don't rule out."""
        percent = self.percent

        @F.arrow_udf("boolean")
        def near(na: pa.Array, ma: pa.Array, nb: pa.Array, mb: pa.Array) -> pa.Array:
            differ = []
            for x, y in zip(ma, mb):
                x, y = np.frombuffer(x.as_buffer(), np.uint8), np.frombuffer(y.as_buffer(), np.uint8)
                while len(x) != len(y):
                    x, y = (halved(x), y) if len(x) > len(y) else (x, halved(y))
                differ.append(differing(x, y))
            return pa.array(may_match(np.array(differ, np.int64), na.to_numpy(), nb.to_numpy(), percent))

        a, b = self.classes.toDF("a", "na", "ma"), self.classes.toDF("b", "nb", "mb")
        sized = 100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")
        return pairs.join(a, "a").join(b, "b").where(sized).where(near("na", "ma", "nb", "mb")).select("a", "b")

    def links(self, likely: DataFrame) -> DataFrame:
        """The pairs (``a, b``) that are similar enough."""
        percent, likely = self.percent, likely.checkpoint()

        @F.arrow_udf("boolean")
        def similar(left: pa.Array, right: pa.Array) -> pa.Array:
            found = []
            for x, y in zip(left, right):
                both, union = overlaps(np.frombuffer(x.as_buffer(), np.int64), [np.frombuffer(y.as_buffer(), np.int64)], 1 << 62)
                found.append(bool(100 * both[0] >= percent * union[0]))
            return pa.array(found, pa.bool_())

        left, right = (self.sets(likely.select(F.col(c).alias("rep"))).toDF(c, f"set_{c}") for c in ("a", "b"))
        return likely.join(left, "a").join(right, "b").where(similar("set_a", "set_b")).select("a", "b").checkpoint()


def near_pairs(rep: np.ndarray, group: np.ndarray, n: np.ndarray, marks: list[bytes], percent: int, most: int) -> list[tuple[int, int]]:
    """Pairs of ``rep`` in different groups that marks don't rule out.

    If ``most`` is not 0, each member gets only so many of its likeliest pairs; one that has more is also paired with itself.
    """
    found, length = [], np.array([len(m) for m in marks])
    for size in np.unique(length):
        own, longer = np.flatnonzero(length == size), np.flatnonzero(length == 2 * size)
        at = np.append(own, longer)
        names, members = np.unique(group[at], return_counts=True)
        if len(names) < 2:
            continue
        bits = np.frombuffer(b"".join(marks[i] for i in own), np.uint64).reshape(len(own), -1)
        if len(longer):
            bits = np.concatenate([bits, halved(np.frombuffer(b"".join(marks[i] for i in longer), np.uint64).reshape(len(longer), -1))])
        # Every pair has a member outside the largest group.
        for i in np.flatnonzero(group[at] != names[members.argmax()]):
            upto = len(at) if i < len(own) else len(own)
            rest = np.flatnonzero((group[at[:upto]] != group[at[i]]) & may_match(np.int64(0), n[at[i]], n[at[:upto]], percent))
            differ = differing(bits[i], bits[rest])
            near = np.flatnonzero(may_match(differ, n[at[i]], n[at[rest]], percent))
            if most and len(near) > most:
                near = near[np.argsort(differ[near] / n[at[rest[near]]], kind="stable")[:most]]
                found.append((rep[at[i]], rep[at[i]]))
            found += [(min(rep[at[i]], x), max(rep[at[i]], x)) for x in rep[at[rest[near]]]]
    return found


def listed_pairs(lists: DataFrame, classes: DataFrame, grouped: DataFrame, percent: int, most: int) -> DataFrame:
    """``a, b, key``: classes of different groups that share a list and may be similar enough.

    ``lists`` has the members (``key, rep``), ``classes`` their sizes and marks and ``grouped`` the groups found so far.
    If ``most`` is not 0, members get only so many pairs in a list; ``key`` names the lists that have more, in rows of their own.
    """
    sizes = classes.select("rep", "n_shingles").join(grouped, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    listed = Window.partitionBy("key")
    by_size = listed.orderBy("n_shingles")
    held = lists.select("key", "rep").join(sizes, "rep").withColumns({
        "_less": F.lag("n_shingles").over(by_size), "_more": F.lead("n_shingles").over(by_size),
        "_open": F.min("component").over(listed) < F.max("component").over(listed),
        "_tiles": F.least(F.count(F.lit(1)).over(listed), F.ceil(F.sum("n_shingles").over(listed) / TILE_SHINGLES))})
    # A member needs another of about its size, and the next smaller or larger one is the nearest.
    sized = (100 * F.col("_less") >= percent * F.col("n_shingles")) | (100 * F.col("n_shingles") >= percent * F.col("_more"))
    held = held.where(F.col("_open") & sized).select("key", "rep", "component", "n_shingles", "_tiles").checkpoint()
    shards = 1 + (held.agg(F.sum(F.col("n_shingles") * F.col("_tiles"))).first()[0] or 0) // SHARD_SHINGLES
    # Each tile of a list meets every other, so a member is sent once for each tile.
    own, other = F.pmod(F.xxhash64("rep"), "_tiles"), F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    members = held.select("key", "rep", "component", "n_shingles", own.alias("_own"), other.alias("_other")).select(
        "key", "rep", "component", "n_shingles", F.least("_own", "_other").alias("ta"), F.greatest("_own", "_other").alias("tb"))

    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("key", "ascending"), ("ta", "ascending"), ("tb", "ascending")]).combine_chunks()
        key, ta, tb, rep, group, n = (shard[c].to_numpy() for c in ("key", "ta", "tb", "rep", "component", "n_shingles"))
        marks, found = shard["marks"].to_pylist(), set()
        borders = np.flatnonzero((key[1:] != key[:-1]) | (ta[1:] != ta[:-1]) | (tb[1:] != tb[:-1])) + 1
        for start, end in zip(np.append(0, borders), np.append(borders, len(key))):
            pairs = near_pairs(rep[start:end], group[start:end], n[start:end], marks[start:end], percent, most)
            found.update((a, b, None) if a != b else (None, None, key[start]) for a, b in pairs)
        a, b, more = zip(*found) if found else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "key": pa.array(more, pa.int64())})

    return bounded_broadcast(members, FEW_MEMBERS)[0].join(classes.select("rep", "marks"), "rep").withColumn(
        "_shard", F.pmod(F.xxhash64("key", "ta", "tb"), F.lit(shards))).groupBy("_shard").applyInArrow(
        compare, "a bigint, b bigint, key bigint").distinct().checkpoint()


def near_duplicates(docs: DataFrame, size: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of each row of ``docs`` (``doc_id`` integer, ``text``).

    Words are lower-cased (A-Z).  Documents are linked if the shared shingles of
    their sets are at least ``similarity`` of all their shingles; ``component_id``
    is the smallest id reachable over links, the own one included; it is null only
    if all of these are.  Null texts
    and texts without words are linked with nothing; equal rows are near
    duplicates of each other; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sketched = sketches(docs, size).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    classes = sketched.where("n_shingles > 0").groupBy(*same).agg(
        F.min(F.struct("row", "sketch", "marks")).alias("_first"), F.min("doc_id").alias("first_id")).select(
        *same, "first_id", F.col("_first.row").alias("rep"), "_first.sketch", "_first.marks").checkpoint()
    postings = inverted_lists(classes, similarity).checkpoint()
    # The original of many edited copies shares most of its values, so it heads their lists.
    heads = postings.groupBy("key").agg(F.max(F.struct("shared", F.bitwise_not("rep").alias("rep"))).alias("_h"), F.count(F.lit(1)).alias("n"))
    lists = postings.join(heads.where("n > 1").select("key", F.bitwise_not("_h.rep").alias("head")), "key").checkpoint()
    listed = classes.join(lists.select("rep").distinct(), "rep").select("rep", "n_shingles", "marks").checkpoint()
    verify = Verifier(docs, sketched, listed, size, similarity)

    # Each class is first compared with the head of most of its lists.
    most = Window.partitionBy("rep").orderBy(F.desc("n"), "head")
    heads = lists.where("rep != head").groupBy("rep", "head").agg(F.count(F.lit(1)).alias("n"))
    links = verify.links(verify.likely(
        heads.withColumn("_r", F.row_number().over(most)).where("_r = 1").select(F.col("head").alias("a"), F.col("rep").alias("b"))))
    found = components(links).toDF("rep", "component")

    # Then members of different groups: the likeliest pairs of each, and all pairs of the lists that have more.
    for likeliest in (LIKELIEST, 0):
        pairs = listed_pairs(lists, listed, found, verify.percent, likeliest)
        links = links.union(verify.links(pairs.where("key is null").select("a", "b")))
        found = components(links).toDF("rep", "component")
        more = pairs.where("key is not null").select("key")
        if more.isEmpty():
            break
        lists = lists.join(bounded_broadcast(more)[0], "key", "left_semi")
    classes = classes.select(*same, "rep", "first_id").join(found, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    first = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = classes.join(first, "component").select(*same, "component_id")
    return sketched.select("doc_id", *same).join(classes, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
