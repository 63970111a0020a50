"""Parity bits never show more differences than two shingle sets have."""

from __future__ import annotations

import numpy as np

from eventide.llm.minhash_dedup import Parities, candidate_pairs, parity_bits


def test_differences_are_a_lower_bound():
    random = np.random.default_rng(2)
    pool = random.integers(0, 2 ** 63, 600).astype(np.uint64)
    sets = [np.unique(pool[start:start + size]) for start in (0, 3, 20) for size in (1, 15, 17, 30, 33, 250, 270)]
    parity = np.array([parity_bits(s) for s in sets], object)
    a, b = np.triu_indices(len(sets), 1)
    found = Parities(parity).differences(a, b)
    true = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    alike = np.array([9 * t <= len(sets[i]) + len(sets[j]) for i, j, t in zip(a, b, true)])
    assert alike.any() and (found[alike] <= true[alike]).all()

    ids, size = np.arange(len(sets)), np.array([len(s) for s in sets])
    left, right = candidate_pairs(ids, ids, parity, size, None, 80)
    assert {(i, j) for i, j in zip(a[alike], b[alike])} <= {(min(p), max(p)) for p in zip(left, right)}
