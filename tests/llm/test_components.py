"""Connected components against a plain search."""

import random

from salesmart.llm import components
from salesmart.llm.scratch import Scratch


def test_components_match_a_plain_search(spark):
    rng = random.Random(2)
    star, chain = [(500, i) for i in range(501, 800)], [(i, i + 1) for i in range(1000, 1030)]
    links = [*star, *((i, 900) for i in range(700, 720)), *chain, *((rng.randrange(400), rng.randrange(400)) for _ in range(150)), (7, 7), *chain[:3]]
    root = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "components-test")).collect()
    assert sorted(map(tuple, found)) == sorted(root.items())


def test_no_links_have_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "components-test")).isEmpty()
