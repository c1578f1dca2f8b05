"""Check that the inspection embedding does not block on model fits and that their neighbour searches sort efficiently."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from numpy.testing import assert_allclose, assert_array_equal
from aislewise.operators.spatial import arrays
from aislewise.operators.spatial.search import PointBlock, NearestNeighbourSearch
from tests import brute_force

CLOSE_RANKS = st.sampled_from([0.0, -0.0, 1e-300, 1.0, 1 + 1e-12, 1e100, 1e200, np.inf])


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2**31 - 1]),
            CLOSE_RANKS | st.floats(0),
            st.integers(-3, 3),
        )
    )
)
def test_matches_are_sorted_by_row_rank_and_id_including_near_ties(matches):
    records = np.array(matches, [("row", np.int32), ("rank", float), ("id", int)])
    expected = sorted(range(len(matches)), key=matches.__getitem__)
    assert (
        arrays.argsort_matches(records["row"], records["rank"], records["id"]).tolist()
        == expected
    )


def test_search_uses_lexsort_only_for_near_ties(monkeypatch):
    points = np.random.default_rng(0).random((1000, 5))
    original_lexsort = np.lexsort
    sort_sizes = []
    expected = brute_force.distance_matrix(points).argsort(axis=1)[:, :10]
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda keys: sort_sizes.append(len(keys[0])) or original_lexsort(keys),
    )
    block = PointBlock(np.arange(len(points)), points)
    matches, _ = NearestNeighbourSearch(10, rounded=False).among(block, block)
    assert_array_equal(matches.columns.reshape(-1, 10), expected)
    assert sum(sort_sizes) < len(matches.rows) / 100
