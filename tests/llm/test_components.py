"""Connected components against a search through each graph."""

import numpy as np
import pytest

from welltide.llm.components import component_roots

RNG = np.random.default_rng(7)
PATH = RNG.permutation(60).tolist()
GRAPHS = {
    "empty": [],
    "loop only": [(4, 4)],
    "repeated link": [(2, 1), (1, 2), (2, 1)],
    "star": [(1, n) for n in range(2, 40)],
    "path": list(zip(PATH, PATH[1:])),
    "random": [(int(a), int(b)) for a, b in RNG.integers(-100, 100, (110, 2))],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_every_node_but_the_least_gets_the_least_node_it_reaches(spark, name):
    near = {}
    for a, b in GRAPHS[name]:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    want = set()
    for node in near:
        seen, open_ = {node}, [node]
        while open_:
            new = near[open_.pop()] - seen
            seen |= new
            open_ += new
        if node != min(seen):
            want.add((node, min(seen)))
    found = component_roots(spark.createDataFrame(GRAPHS[name], "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(want)
