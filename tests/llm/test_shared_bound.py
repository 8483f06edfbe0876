"""Counts by hash never rule out a pair of similar sets."""

import random

import numpy as np

from tidewater.llm.near_copies import most_shared


def test_bound_is_never_below_the_shared_number():
    rng = random.Random(6)
    counts = lambda items, size: np.bincount([i % size for i in items], minlength=size).astype(np.uint16).tobytes()
    for _ in range(300):
        base = rng.sample(range(10**9), rng.randrange(1, 3000))
        a, b = set(base), set(base[: rng.randrange(len(base) + 1)]) | set(rng.sample(range(10**9), rng.randrange(300)))
        most, both = most_shared(counts(a, rng.choice([128, 256, 512])), counts(b, rng.choice([128, 256, 512])))
        assert len(a & b) <= most and both == len(a) + len(b)
