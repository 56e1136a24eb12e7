"""Connected components against a plain search."""

import random

import pytest

from gridloom.llm.graph import components


def reached(links: list) -> dict:
    around = {}
    for a, b in links:
        around.setdefault(a, set()).add(b)
        around.setdefault(b, set()).add(a)
    root = {}
    for node in sorted(around):
        todo = [] if node in root else [node]
        while todo:
            n = todo.pop()
            if n not in root:
                root[n] = node
                todo += around[n]
    return root


@pytest.mark.parametrize("at_once", [10, 10_000])
def test_components(spark, at_once):
    rng = random.Random(at_once)
    links = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(330)]
    links += [(i, i + 1) for i in range(1000, 1300)] + [(5000, i) for i in range(4000, 4300)] + [(7, 7), links[0], links[0]]
    links.append((1 << 62, -(1 << 62)))
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(7)
    found = {r["node"]: r["root"] for r in components(table, at_once).collect()}
    expected = reached([x for x in links if x[0] != x[1]])
    assert found == expected
    assert components(table.limit(0), at_once).collect() == []
