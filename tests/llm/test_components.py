"""Connected components against a search from every node."""

from __future__ import annotations

import random

from labelwise.llm.components import connected_components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_chains_hubs_rings_and_loose_links(spark):
    draw = random.Random(3)
    names = draw.sample(range(-1000, 1000), 400)
    chain = list(zip(names[:60], names[1:60]))
    hub = [(names[60], other) for other in names[61:200]]
    ring = [*zip(names[200:220], names[201:220]), (names[219], names[200])]
    loose = [(draw.choice(names[220:]), draw.choice(names[220:])) for _ in range(120)]
    links = [*chain, *hub, *ring, *loose, *hub[:5], (5000, 5000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == smallest_reachable(links)
    assert len(found) == len({r.node for r in found})


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
