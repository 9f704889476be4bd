"""Approximate nearest neighbours over robust-pruned graphs.

Vectors are dealt over shards by hash.  Each shard links every vector to a few
others: a greedy search of the graph so far proposes neighbours, and pruning
keeps a proposal only if no kept neighbour is clearly closer to it, which leaves
short and long edges in different directions.  A query walks the graph of each
shard with a beam of its best candidates.  The best of all shards are ranked by
exact cosine in double precision.

Equal vectors are one point of the graph, with the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.session import shared_dir

SHARD_SIZE = 4_000
LINKS = 24
BEAM = 64
# A proposal goes if a kept neighbour is this many times closer to it than the new vector.
RELAXED = 1.2
BATCH = 256


def search(points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Positions and distances (1 - cosine) of each query's best points, nearest first; -1 and inf where there are fewer.

    All queries walk at once: every step expands the nearest point of each beam
    that has not been expanded yet.
    """
    n = len(queries)
    ids, far = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32)
    done = np.zeros((n, beam), bool)
    ids[:, 0], far[:, 0] = 0, 1 - queries @ points[0]
    active = np.arange(n)
    while len(active):
        open_far = np.where(done[active], np.inf, far[active])
        nearest = open_far.argmin(1)
        going = np.isfinite(open_far[np.arange(len(active)), nearest])
        active, nearest = active[going], nearest[going]
        if not len(active):
            break
        done[active, nearest] = True
        new = links[ids[active, nearest]]
        distance = 1 - np.matmul(points[new], queries[active][:, :, None])[:, :, 0]
        known = (new < 0) | (new[:, :, None] == ids[active][:, None, :]).any(2)
        distance[known] = np.inf
        all_far = np.concatenate([far[active], distance], 1)
        order = np.argsort(all_far, 1, kind="stable")[:, :beam]
        far[active] = np.take_along_axis(all_far, order, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], new], 1), order, 1)
        done[active] = np.take_along_axis(np.concatenate([done[active], np.zeros(new.shape, bool)], 1), order, 1)
    ids[~np.isfinite(far)] = -1
    return ids, far


def prune(points: np.ndarray, own: np.ndarray, proposals: np.ndarray, keep: int = LINKS, relaxed: float = RELAXED) -> np.ndarray:
    """The links of each point in ``own`` chosen from its row of proposals (-1: none)."""
    proposals = np.where(proposals == own[:, None], -1, proposals)
    distance = 1 - np.matmul(points[proposals], points[own][:, :, None])[:, :, 0]
    distance[proposals < 0] = np.inf
    order = np.argsort(distance, 1, kind="stable")
    proposals, distance = np.take_along_axis(proposals, order, 1), np.take_along_axis(distance, order, 1)
    vectors = points[proposals]
    between = 1 - np.matmul(vectors, vectors.transpose(0, 2, 1))
    chosen, alive, row = np.full((len(own), keep), -1, np.int32), np.isfinite(distance), np.arange(len(own))
    for k in range(keep):
        first = alive.argmax(1)
        some = alive[row, first]
        if not some.any():
            break
        chosen[some, k] = proposals[row[some], first[some]]
        alive &= ~(some[:, None] & (relaxed * between[row, first] <= distance))
        alive[row, first] = False
    return chosen


def build(points: np.ndarray, keep: int = LINKS, beam: int = BEAM) -> np.ndarray:
    """Links of each of the unit vectors ``points``; position 0 is where searches begin."""
    links = np.full((len(points), keep), -1, np.int32)
    at = 1
    while at < len(points):
        new = np.arange(at, min(len(points), at + min(at, BATCH)), dtype=np.int32)
        found, _ = search(points, links, points[new], beam)
        links[new] = prune(points, new, found, keep)
        # Every link is also proposed the other way.
        source, target = np.repeat(new, keep), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        extra = np.full((len(ends), count.max()), -1, np.int32)
        extra[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for part in range(0, len(ends), BATCH):
            some = slice(part, part + BATCH)
            width = count[some].max()
            links[ends[some]] = prune(points, ends[some], np.concatenate([links[ends[some]], extra[some, :width]], 1), keep)
        at += len(new)
    return connected(points, links)


def reached(links: np.ndarray) -> np.ndarray:
    """Marks the points that a search can get to."""
    seen, edge = np.zeros(len(links), bool), np.zeros(min(1, len(links)), np.int64)
    while len(edge):
        seen[edge] = True
        edge = np.unique(links[edge])
        edge = edge[edge >= 0]
        edge = edge[~seen[edge]]
    return seen


def connected(points: np.ndarray, links: np.ndarray) -> np.ndarray:
    """``links`` with more of them, so that every point is reached: pruning can take away a point's only incoming link."""
    while len(lost := np.flatnonzero(~reached(links))):
        nearest = search(points, links, points[lost])[0][:, 0]
        near, first = np.unique(nearest, return_index=True)
        more = np.full((len(links), 1), -1, np.int32)
        more[near, 0] = lost[first]
        links = np.concatenate([links, more], 1)
    return links


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))).astype(np.float32)


def _shard_graph(table: pa.Table) -> pa.Table:
    vectors = np.stack(table["vector"].to_numpy()).astype(np.float64)
    links = build(_unit(vectors))
    return pa.table({"dims": table["dims"][:1], "shard": table["shard"][:1], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
                     "vectors": pa.array([vectors.tobytes()]), "links": pa.array([links.tobytes()])})


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    return (a * b).sum(-1) / (np.sqrt((a * a).sum(-1)) * np.sqrt((b * b).sum(-1)))


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, vector, dims`` of the rows that can be compared: no nulls, only finite components, not all zero."""
    value = F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("vector"), F.size(value).alias("dims"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each row where ``queries`` holds: ``query_id, rank, vec_id, score``.

    Ids are unique; rows that can't be compared take no part, and vectors of
    different length are never compared.  Every usable row is in a graph:
    equal vectors share a point that names the ``k + 1`` smallest ids, all that
    a result can hold.  An empty table, or one without queries, gives no rows.
    """
    shared_dir(vectors.sparkSession)
    rows = usable(vectors, vec_id, vector)
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = rows.withColumn("_place", place).where(F.col("_place") <= k + 1).groupBy("vector", "dims").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, round(points.count() / SHARD_SIZE))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    graphs = dealt.groupBy("dims", "shard").applyInArrow(
        _shard_graph, "dims int, shard int, ids array<array<bigint>>, vectors binary, links binary").checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["dims"].to_numpy()
            for d in np.unique(dims):
                some = batch.filter(pa.array(dims == d))
                for at in range(0, len(some), 2 * BATCH):
                    part = some.slice(at, 2 * BATCH)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d], pa.int32()), pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())),
                         pa.array([np.stack(part["vector"].to_numpy(zero_copy_only=False)).tobytes()])], ["dims", "query_ids", "query_vectors"])

    blocks = rows.where(queries).select("dims", "vec_id", "vector").mapInArrow(pack, "dims int, query_ids array<bigint>, query_vectors binary")
    asked = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(graphs, ["dims", "shard"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                held = np.frombuffer(one["vectors"]).reshape(-1, one["dims"])
                wanted = np.frombuffer(one["query_vectors"]).reshape(-1, one["dims"])
                found, _ = search(_unit(held), np.frombuffer(one["links"], np.int32).reshape(len(held), -1), _unit(wanted))
                out = []
                for query, vector_, near in zip(one["query_ids"], wanted, found[:, :4 * k]):
                    near = near[near >= 0]
                    scores = cosine(held[near], vector_[None, :])
                    best = sorted((-s, i) for s, p in zip(scores.tolist(), near) for i in one["ids"][p] if i != query)[:k]
                    out += [(query, i, -s) for s, i in best]
                a, b, c = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.float64())],
                                                 ["query_id", "vec_id", "score"])

    found = asked.select("dims", "query_ids", "query_vectors", "ids", "vectors", "links").mapInArrow(
        answer, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
