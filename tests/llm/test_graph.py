"""Connected components against a search node by node."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.graph import components


def by_search(edges: list[tuple]) -> dict:
    found = {}
    for start in sorted({n for edge in edges for n in edge}):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += [b for edge in edges for a, b in (edge, edge[::-1]) if a == node]
    return found


@pytest.mark.parametrize("kind", ["none", "star", "path", "random"])
def test_components(spark, kind):
    rng = random.Random(2)
    edges = {"none": [], "star": [(k, 1) for k in range(2, 9)], "path": [(k, k + 1) for k in range(20)][::-1],
             "random": [(rng.randrange(60), rng.randrange(60)) for _ in range(35)]}[kind]
    edges = [(a, b) for a, b in edges if a != b]
    found = components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == by_search(edges)
