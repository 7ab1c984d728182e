"""Links inside a block against all pairs of made-up shingle sets."""

from __future__ import annotations

import numpy as np

from vitrine.llm.near_duplicates import alike, joining_links


def components(size: int, links: list[tuple[int, int]]) -> list[int]:
    name = list(range(size))
    for a, b in links:
        low, high = sorted((name[a], name[b]))
        name = [low if one == high else one for one in name]
    return name


def test_few_links_give_the_components_of_all_pairs():
    pick = np.random.default_rng(1)
    found = expected = 0
    for _ in range(20):
        base = pick.integers(0, 1 << 62, 60).astype(np.uint64)
        sets = [np.unique(np.concatenate([pick.permutation(base)[changed:], pick.integers(0, 1 << 62, changed).astype(np.uint64)]))
                for changed in pick.integers(0, 16, 25)]
        ids = np.arange(len(sets))
        links = joining_links([(ids, ids.copy(), sets)] * 2)
        every = [(i, j) for i in ids for j in range(i) if alike(sets[i], sets[j])]
        assert components(len(sets), links) == components(len(sets), every)
        assert len(links) < len(sets)
        found, expected = found + len(links), expected + len(every)
    assert expected > 3 * found
