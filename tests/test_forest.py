from dataclasses import replace

import numpy as np
import pytest
from hazeloom.models.tuning import SEARCH_SPACE, sample_candidates
from tests.helpers import column

FEATURE_COLUMNS = ["a", "b", "c", "d"]


def brute_force_min_squared_error(x, y, weights, min_leaf_size):
    """Return the lowest weighted squared error over all valid splits of every feature, including no split."""

    def squared_error(mask):
        return (
            weights[mask] * (y[mask] - np.average(y[mask], weights=weights[mask])) ** 2
        ).sum()

    left_masks = [values <= threshold for values in x.T for threshold in set(values)]
    valid_masks = [
        mask
        for mask in left_masks
        if min_leaf_size <= mask.sum() <= len(y) - min_leaf_size
    ]
    return min(
        [
            squared_error(np.ones(len(y), bool)),
            *[squared_error(mask) + squared_error(~mask) for mask in valid_masks],
        ]
    )


def test_candidates_are_distinct_and_within_search_space():
    candidates = sample_candidates()
    assert len(set(candidates)) == 5
    assert all(
        getattr(candidate, name) in values
        for candidate in candidates
        for name, values in SEARCH_SPACE.items()
    )
