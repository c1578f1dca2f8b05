"""NumPy kernels that Spark tasks run on a single bounded block of points.

Distances between two blocks are first estimated by matrix multiplication, which is fast but loses some precision. Any
decision that this rounding error could affect is then recomputed from coordinate differences, so results do not depend
on how Spark splits the points into blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distance matrices are processed in chunks of about this many entries, so each chunk fits in the CPU cache.
CHUNK_ENTRIES = 1 << 17
# Upper bound on an estimate's error, relative to the squared norms it was computed from.
RELATIVE_ERROR = 1e-13
# An estimate can replace the exact distance once it exceeds its error bound by this factor.
MIN_ESTIMATE_ERROR_RATIO = 1e5
# The sign of a single-precision sum below this value is unreliable because of underflow.
POSITIVE_EPSILON = 1e-30

EstimateChunks = Iterable[tuple[slice, np.ndarray, np.ndarray]]
# Terms of a sum of products. Each pairs a set of query columns with the same number of member columns.
Factors = list[tuple[np.ndarray, np.ndarray]]


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix, with nulls as NaN."""
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_list_array(
    values: np.ndarray | pa.Array, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """Build a column with one list per row from values sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def matrix_to_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column; the inverse of ``as_matrix``."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def iter_chunk_slices(row_count: int, width: int) -> Iterator[slice]:
    """Yield row slices that split a matrix into chunks."""
    step = max(32, CHUNK_ENTRIES // max(width, 1))
    return (slice(start, start + step) for start in range(0, row_count, step))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between corresponding rows."""
    return np.sqrt(np.square(a - b).sum(axis=-1))


def apply_in_chunks(
    func: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rows: np.ndarray,
    columns: np.ndarray,
    dimensions: int,
) -> np.ndarray:
    """Evaluate ``func(rows, columns)`` over index pairs, gathering only one chunk of coordinates at a time."""
    result = np.empty(len(rows))
    for chunk in iter_chunk_slices(len(rows), dimensions):
        result[chunk] = func(rows[chunk], columns[chunk])
    return result


def squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("pd,pd->p", points, points)


def column_products(columns: np.ndarray) -> np.ndarray:
    """Return all pairwise column products, including squares, in row-major upper-triangular order."""
    i, j = np.triu_indices(columns.shape[1])
    return columns[:, i] * columns[:, j]


def squared_box_distances(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to a bounding box, ignoring dimensions where either is NaN."""
    return squared_norms(np.fmax(np.fmax(low - points, points - high), 0))


def estimate_squared_distances(
    queries: np.ndarray, members: np.ndarray
) -> EstimateChunks:
    """Yield ``(rows, estimates, error)`` chunks of squared query-to-member distances, with an error bound per row."""
    if not len(queries) or not len(members):
        return
    origin = members.mean(axis=0)
    queries = queries - origin
    members = members - origin
    query_sq_norms = squared_norms(queries)
    member_sq_norms = squared_norms(members)
    left = np.column_stack([queries, query_sq_norms, np.ones(len(queries))])
    right = np.vstack([-2 * members.T, np.ones(len(members)), member_sq_norms])
    error = RELATIVE_ERROR * (query_sq_norms + member_sq_norms.max())
    for rows in iter_chunk_slices(len(queries), len(members)):
        yield rows, left[rows] @ right, error[rows]


def iter_distance_chunks(
    queries: np.ndarray, members: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunks of query-to-member distances, recomputing those too small to estimate reliably."""
    for rows, sq_dists, error in estimate_squared_distances(queries, members):
        if not sq_dists.min() > (threshold := MIN_ESTIMATE_ERROR_RATIO * error.max()):
            row, column = np.divmod(np.flatnonzero(sq_dists <= threshold), len(members))
            sq_dists[row, column] = squared_norms(queries[rows][row] - members[column])
        yield rows, np.sqrt(sq_dists, out=sq_dists)


def single_precision_margin(term_count: int) -> float:
    """Return a factor just below 1 that covers the rounding error of a float32 sum of ``term_count`` products."""
    return 1 - (term_count + 2) * 2.0**-22


def single_precision_products(factors: Factors) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunks of the float32 sum of products for every query-member pair."""
    with np.errstate(over="ignore", invalid="ignore"):
        left, right = (
            np.hstack([part.reshape(len(part), -1) for part in side], dtype="f4")
            for side in zip(*factors)
        )
        for rows in iter_chunk_slices(len(left), len(right)):
            yield rows, left[rows] @ right.T


def find_non_positive(
    products: Iterable[tuple[slice, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of entries not above ``POSITIVE_EPSILON``, including NaNs from overflow."""
    flat_indices = []
    for rows, chunk in products:
        flat_indices.append(
            np.flatnonzero(~(chunk > POSITIVE_EPSILON)) + rows.start * chunk.shape[1]
        )
    return np.divmod(np.concatenate(flat_indices), chunk.shape[1])


def iter_radius_masks(
    queries: np.ndarray, members: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield chunks of a boolean mask marking the members within ``radius`` (inclusive) of each query."""
    for rows, sq_dists, error in estimate_squared_distances(queries, members):
        in_radius = sq_dists <= radius**2 + error.max()
        ambiguous = in_radius & (sq_dists >= radius**2 - error.max())
        if ambiguous.any():
            row, column = np.nonzero(ambiguous)
            in_radius[row, column] = (
                distances(queries[rows][row], members[column]) <= radius
            )
        yield rows, in_radius


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    nearest = np.empty(len(points), dtype=np.int32)
    for rows, sq_dists, error in estimate_squared_distances(points, centres):
        best = sq_dists.argmin(axis=1)
        candidates = (
            sq_dists <= (sq_dists[np.arange(len(best)), best] + 2 * error)[:, None]
        )
        if np.count_nonzero(candidates) > len(best):
            ambiguous = np.flatnonzero(candidates.sum(axis=1) > 1)
            best[ambiguous] = distances(points[rows][ambiguous, None], centres).argmin(
                axis=1
            )
        nearest[rows] = best
    return nearest


def sum_by_label(
    labels: np.ndarray, values: np.ndarray, label_count: int
) -> np.ndarray:
    """Sum the rows of ``values`` for each label from 0 to ``label_count - 1``."""
    return np.column_stack(
        [np.bincount(labels, column, label_count) for column in values.T]
    )


def group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving their order within each group."""
    order = keys.argsort(kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return dict(zip(keys[order[starts]].tolist(), np.split(values[order], starts[1:])))


def argsort_matches(rows: np.ndarray, ranks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort matches by row, rank and id. Ranks must be non-negative.

    One sort on a packed key (the row and the rank's leading bits) orders most matches. Only ties need all three keys.
    """
    with np.errstate(over="ignore"):
        keys = rows.astype(np.int64) << 32 | np.abs(ranks).astype("f4").view(np.int32)
    order = keys.argsort(kind="stable")
    equals_next = np.diff(keys[order]) == 0
    tie_positions = np.flatnonzero(
        np.append(equals_next, False) | np.append(False, equals_next)
    )
    tied = order[tie_positions]
    order[tie_positions] = tied[np.lexsort((ids[tied], ranks[tied], rows[tied]))]
    return order


def union_sets(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair of elements in ``a`` and ``b`` (union-find).

    ``root`` maps each element to the smallest element of its set and is updated in place.
    """
    while (disjoint := root[a] != root[b]).any():
        a, b = root[a[disjoint]], root[b[disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (compressed := root[root])).any():
            root[:] = compressed
