"""Connected components of made-up links."""

import random

import pytest

from tradelens.llm.components import connected_components
from tradelens.llm.texts import RoundTables


@pytest.mark.parametrize("at_once", [0, 1000])
def test_components_in_one_task_and_in_steps(spark, at_once):
    own = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    loose = [(own.randrange(300, 400), own.randrange(300, 400)) for _ in range(60)]
    links = [*chain, *star, *loose, (1, 1), (7, 200), (-5, 130)]
    own.shuffle(links)
    root = {node: node for link in links for node in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    expected = {node: top for node, top in root.items() if any(node in link and link[0] != link[1] for link in links)}
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(7), RoundTables(spark), at_once).collect()
    assert len(found) == len(expected) and dict(map(tuple, found)) == expected


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), RoundTables(spark)).isEmpty()
