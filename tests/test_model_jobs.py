"""Jobs around the factor model: exact parts against SQL or numpy, learned parts by the laws they must keep."""

from itertools import permutations

import numpy as np
import pytest

from reelscope.operators.segments import cheapest_matching
from reelscope.plans.study import Study
from tests.conftest import rows


@pytest.mark.parametrize("shape", [(1, 1), (3, 3), (5, 5), (4, 6), (6, 4)])
def test_cheapest_matching(shape):
    rng = np.random.default_rng(sum(shape))
    for cost in (rng.random(shape), rng.integers(0, 3, shape).astype(float)):
        pairs = cheapest_matching(cost)
        small, large = (cost, shape[1]) if shape[0] <= shape[1] else (cost.T, shape[0])
        least = min(sum(small[i, j] for i, j in enumerate(p)) for p in permutations(range(large), min(shape)))
        assert len(pairs) == min(shape) == len({i for i, _ in pairs}) == len({j for _, j in pairs})
        assert abs(sum(cost[i, j] for i, j in pairs) - least) < 1e-9
