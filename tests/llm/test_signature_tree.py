import numpy as np
import pytest

from roadlake.llm import signature_tree
from roadlake.llm.signature_tree import merge, similar, similar_pairs


@pytest.mark.parametrize("room", [10**8, 500])
def test_pairs_connect_exactly_what_all_links_connect(monkeypatch, room):
    monkeypatch.setattr(signature_tree, "BITMAP_BYTES", room)
    rng = np.random.default_rng(4)
    sets = []
    for size in (3, 40, 41, 300):
        base = rng.choice(2**60, size, replace=False)
        for _ in range(30):
            changed = base.copy()
            places = rng.choice(size, rng.integers(0, 1 + size // 5), replace=False)
            changed[places] = rng.choice(2**60, len(places))
            sets.append(np.unique(changed).astype(np.uint64))
    links = np.array([(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])])
    found = similar_pairs(sets)
    assert set(map(frozenset, found.tolist())) <= set(map(frozenset, links.tolist()))
    parent = np.arange(len(sets))
    assert (merge(parent.copy(), *found.T) == merge(parent.copy(), *links.T)).all()
