"""Ties of nodes to the smallest node of their component."""

from __future__ import annotations

import numpy as np

from finmart.llm.components import stars


def test_stars_tie_every_node_to_its_smallest():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a, b = rng.integers(-30, 30, (2, rng.integers(0, 60)))
        root = {x: x for x in [*a.tolist(), *b.tolist()]}
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            low, high = sorted((root[x], root[y]))
            root = {node: low if top == high else top for node, top in root.items()}
        roots, tied = stars(a, b)
        found = sorted(zip(tied.tolist(), roots.tolist(), strict=True))
        assert found == sorted((node, top) for node, top in root.items() if node != top)
