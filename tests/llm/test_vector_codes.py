import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from aislewise.llm import jobs, vector_codes
from aislewise.llm.vector_codes import QuantisationConfig, compress_vectors
from aislewise.sources.tables import create_small_df
from tests.llm.corpus import rows_match

COLLIDING_COLUMNS = (
    "code error row serial vector position entry salt members x a.b".split()
)


def make_embeddings_df(spark, rows, partitions=3):
    df = create_small_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return df.selectExpr(
        "*", *[f"'extra' as `{name}`" for name in COLLIDING_COLUMNS]
    ).repartition(partitions)


def random_rows(count, dimensions, spread=0.2):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, spread, (count, dimensions)).astype(np.float32).tolist()
    return list(zip(rng.permutation(count).tolist(), vectors, [None, 1, 2] * count))


def reference_lloyd(rows, config=QuantisationConfig()):
    """Return the valid rows, each iteration's assignments as ``[row, subspace]``, final errors and codebooks."""
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_length = config.parts * math.ceil(
        max(len(vector) for _, vector, _ in valid_rows) / config.parts
    )
    subvectors = np.array(
        [vector + [0] * (padded_length - len(vector)) for _, vector, _ in valid_rows]
    )
    subvectors = subvectors.reshape(len(valid_rows), config.parts, -1)
    codebooks = subvectors[: config.entries].swapaxes(0, 1).copy()
    assignments = []
    for iteration in range(config.rounds + 1):
        distances = np.square(subvectors[:, :, None] - codebooks).sum(axis=-1)
        assignments.append(distances.argmin(axis=-1))
        for subspace, centroid_id in np.ndindex(
            codebooks.shape[:2] if iteration < config.rounds else (0, 0)
        ):
            if len(
                members := subvectors[
                    assignments[-1][:, subspace] == centroid_id, subspace
                ]
            ):
                codebooks[subspace, centroid_id] = members.sum(axis=0) // len(members)
    return (
        valid_rows,
        assignments,
        distances.min(axis=-1).sum(axis=1).tolist(),
        codebooks,
    )


def expected_report_rows(rows, config=QuantisationConfig()):
    valid_rows, assignments, errors, codebooks = reference_lloyd(rows, config)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            valid_rows, assignments[-1].tolist(), errors
        )
    ]


INVALID_ROWS = [
    (-1, None, 1),
    *[
        (-2, [0.5] * 31 + [invalid_value], 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ],
]
EDGE_CASE_ROWS = [
    (None, [0.25] * 32, None),
    (3, [-0.25] * 32, 1),
    (-5, [], 2),
    (-6, [1.5] * 7, 2),
    *[(4, [0.125] * 32, 1)] * 150,
]


@pytest.mark.parametrize(
    ("rows", "quantising"),
    [
        (random_rows(300, 32) + INVALID_ROWS + EDGE_CASE_ROWS, QuantisationConfig()),
        (random_rows(200, 16, spread=0.005), QuantisationConfig()),
        (random_rows(5, 64) + [(9, [1e6] + [0.0] * 63, 1)], QuantisationConfig()),
        (
            random_rows(400, 10, spread=5000),
            QuantisationConfig(parts=3, entries=200, rounds=4),
        ),
        (random_rows(40_000, 2), QuantisationConfig(parts=2, entries=3, rounds=0)),
    ],
    ids=["odd rows", "ties", "few rows", "large components", "several salts in a task"],
)
def test_report_matches_reference_lloyd(spark, folder_of, rows, quantising):
    data_dir = folder_of(embeddings=make_embeddings_df(spark, rows, partitions=2))
    assert rows_match(
        jobs.vector_code_report(spark, data_dir, quantising=quantising),
        expected_report_rows(rows, quantising),
    )


def test_shuffles_only_reassigned_subvectors(spark, monkeypatch):
    rows = random_rows(500, 32)
    config = QuantisationConfig(rounds=3)
    shuffled_counts = []
    plans = []
    original_shuffle = vector_codes._sent_to_owners
    original_update = vector_codes._updated

    def spy_on_shuffle(packed_df, layout, scratch):
        shuffled_counts.append(
            packed_df.selectExpr("sum(length(members))").first()[0]
            // layout.member.itemsize
        )
        return original_shuffle(packed_df, layout, scratch)

    def spy_on_update(members_df, layout, codebooks):
        plans.append(members_df._jdf.queryExecution().executedPlan().toString())
        return original_update(members_df, layout, codebooks)

    monkeypatch.setattr(vector_codes, "_sent_to_owners", spy_on_shuffle)
    monkeypatch.setattr(vector_codes, "_updated", spy_on_update)
    encoded_df, codebooks = compress_vectors(make_embeddings_df(spark, rows), config)

    _, (first, second, third, _), _, expected_codebooks = reference_lloyd(rows, config)
    assert shuffled_counts == [
        first.size,
        (first != second).sum(),
        (second != third).sum(),
    ]
    assert not any("Exchange" in plan for plan in plans)
    assert [
        row.components for row in codebooks.to_table(spark).collect()
    ] == expected_codebooks.reshape(-1, 2).tolist()
    assert encoded_df.columns == [
        "vec_id",
        "label",
        *COLLIDING_COLUMNS[2:],
        "code",
        "error",
    ]


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_embeddings_df(spark, [(1, [1e30] * 16, 1)]))


@pytest.mark.parametrize("rows", [[], INVALID_ROWS])
def test_report_is_empty_without_valid_vectors(spark, folder_of, rows):
    assert (
        jobs.vector_code_report(
            spark, folder_of(embeddings=make_embeddings_df(spark, rows))
        ).collect()
        == []
    )
