"""Connected components against a union-find over small graphs."""

from __future__ import annotations

import random

from signalyard.operators import components


def _expected(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {x: root(x) for x in list(parent) if root(x) != x}


def _found(spark, links):
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chain_in_descending_order_with_the_smallest_id_at_its_high_end(spark, monkeypatch):
    rounds = []
    step = components._large_step
    monkeypatch.setattr(components, "_large_step", lambda links: rounds.append(1) or step(links))
    links = [(i, i + 1) for i in range(10, 400)] + [(400, 1)]
    assert _found(spark, links) == _expected(links)
    assert len(rounds) <= 14


def test_random_graph_with_a_hub_and_odd_links(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(1000, 1000 + i) for i in range(300)] + [(7, 7), (8, 7), (7, 8)]
    assert _found(spark, [*links, (None, 4), (5, None)]) == _expected(links)


def test_no_links(spark):
    assert _found(spark, []) == {}
