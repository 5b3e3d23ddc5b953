"""Draws behind the shard sizes."""

import numpy as np
import pytest

from starwright.llm.sharding import communication_matrix, draw_by_inversion


@pytest.mark.parametrize("good, bad, wanted", [(30, 50, 20), (3, 2, 4), (1, 400, 200), (500, 20, 510)])
def test_draws_follow_the_hypergeometric_distribution(good, bad, wanted):
    rng = np.random.default_rng(5)
    n = 20_000
    own = np.bincount([draw_by_inversion(rng, good, bad, wanted) for _ in range(n)], minlength=good + 1) / n
    other = np.bincount(rng.hypergeometric(good, bad, wanted, n), minlength=good + 1) / n
    assert np.abs(own - other).max() < 0.02


def test_counts_add_up_beyond_a_billion_rows():
    rows = [3 * 10**9, 7, 0, 10**12 + 1]
    matrix = communication_matrix(rows, 24, 1)
    assert matrix.sum(axis=1).tolist() == rows
    assert np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0
