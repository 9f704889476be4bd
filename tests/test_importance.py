"""Importance of nodes, against the solution of the linear equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clickflow.operators.importance import node_importance
from clickflow.plans.visits import page_importance, visit_hits
from clickflow.sources.tables import read_table


def solved(moves: list[tuple], nodes: list[str]) -> dict[str, float]:
    at = {node: i for i, node in enumerate(nodes)}
    steps = np.zeros((len(nodes), len(nodes)))
    for a, b, n in moves:
        steps[at[a], at[b]] += n
    out = steps.sum(1)
    chance = np.full_like(steps, 1 / len(nodes))
    chance[out > 0] = 0.15 / len(nodes) + 0.85 * steps[out > 0] / out[out > 0, None]
    equations = np.vstack([chance.T - np.eye(len(nodes)), np.ones(len(nodes))])
    return dict(zip(nodes, np.linalg.lstsq(equations, np.append(np.zeros(len(nodes)), 1), rcond=None)[0]))


def some_moves(kind: str) -> list[tuple]:
    rng = random.Random(kind)
    return {
        "random": [(f"n{rng.randrange(40)}", f"n{int(40 * rng.random() ** 3)}", rng.randrange(1, 9)) for _ in range(300)],
        "star": [m for i in range(1, 40) for m in ((f"n{i}", "n0", 1), ("n0", f"n{i}", i))],  # traffic swings to and fro
        "chain": [(f"n{i}", f"n{i + 1}", 2) for i in range(12)],
        "loops": [("n0", "n0", 5), ("n1", "n0", 1), ("n2", "n3", 1), ("n3", "n2", 1)],
        "none": [],
    }[kind]


@pytest.mark.parametrize("kind, error", [("random", 1e-4), ("star", 1e-2), ("chain", 1e-4), ("loops", 1e-4), ("none", 1e-4)])
def test_importance_solves_the_equations(spark, kind, error):
    moves, nodes = some_moves(kind), [f"n{i}" for i in range(40)]
    found = {r.node: r.importance for r in node_importance(
        spark.createDataFrame(moves, "a string, b string, n bigint"), spark.createDataFrame([(n,) for n in nodes], "node string"), error=error).collect()}
    assert found == pytest.approx(solved(moves, nodes), rel=error)


def test_no_nodes(spark):
    assert node_importance(spark.createDataFrame([], "a string, b string, n bigint"), spark.createDataFrame([], "node string")).collect() == []


def test_importance_of_pages(spark, small_dir):
    found = {r.target: r.importance for r in page_importance(spark, small_dir).collect()}
    hits = visit_hits(read_table(spark, small_dir, "access_lines")).select("previous", "target").collect()
    assert found == pytest.approx(solved([(r.previous, r.target, 1) for r in hits if r.previous is not None], sorted({r.target for r in hits})), rel=1e-4)
