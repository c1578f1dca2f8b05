"""Product quantisation (Jégou, Douze and Schmid, 2011): encode each vector as one byte per contiguous subvector.

Each subvector *position* has a codebook of centroids, trained with Lloyd's algorithm in integer arithmetic so that
results do not depend on summation order. Subvectors are stored in a table bucketed by the *owner key*
``(position, entry, salt)``, where ``entry`` is the assigned centroid. Centroid updates are pre-aggregated locally, and
after an update only the subvectors whose nearest centroid has changed are shuffled. Each salt covers a range of at most
``SALT_ROWS`` vectors, which bounds the data per key however skewed the assignments are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import quoted
from aislewise.llm.arrays import (
    to_binary_array,
    from_binary_array,
    owners,
    concat_ranges,
    run_starts,
    split_batches,
)
from aislewise.operators.spatial.arrays import (
    group_by_key,
    matrix_to_column,
    iter_chunk_slices,
)
from aislewise.sources.storage import ScratchSpace, snapshot
from aislewise.sources.tables import create_small_df

SALT_ROWS = 1 << 14
BUCKET_BYTES = 64 << 20
OWNER_KEY_COLUMNS = ("position", "entry", "salt")

_OVERFLOW_MESSAGE = (
    "The components are too large for exact squared distances; choose a smaller scale"
)


@dataclass(frozen=True)
class QuantisationConfig:
    """Quantisation settings: ``parts`` subvectors per vector and ``entries`` centroids per codebook.

    Each component x is converted to the integer ``floor(scale * x)``.
    """

    parts: int = 16
    entries: int = 64
    rounds: int = 2
    scale: int = 256

    def __post_init__(self):
        if self.parts < 1 or not 1 <= self.entries <= 256 or self.rounds < 0:
            raise ValueError(
                "A code needs at least one part, 1 to 256 entries, and rounds that are not negative"
            )


@dataclass(frozen=True)
class Codebooks:
    """``entries[position, entry]`` holds the integer components of one centroid."""

    entries: np.ndarray

    def nearest(self, positions: np.ndarray, parts: np.ndarray) -> np.ndarray:
        """Return each subvector's nearest centroid index in its position's codebook; ties go to the lowest index."""
        nearest = np.empty(len(parts), np.int32)
        for position, rows in group_by_key(np.arange(len(parts)), positions).items():
            codebook = self.entries[position]
            for chunk in iter_chunk_slices(len(rows), len(codebook)):
                nearest[rows[chunk]] = (
                    np.square(codebook).sum(axis=1)
                    - parts[rows[chunk]] @ (2 * codebook.T)
                ).argmin(axis=1)
        return nearest

    def sha256(self) -> str:
        """Return the SHA-256 digest of all components, serialised in order as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*index, self.entries[index].tolist())
            for index in np.ndindex(self.entries.shape[:2])
        ]
        return create_small_df(
            spark, rows, "position int, entry int, components array<bigint>"
        )


def compress_vectors(
    vectors: DataFrame, quantising: QuantisationConfig = QuantisationConfig()
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on ``(vec_id, embedding, ...)`` rows and return the encoded rows and the codebooks.

    Codebooks are initialised from the vectors with the lowest ids. Each iteration assigns every subvector to its
    nearest centroid and sets each centroid to the mean of its subvectors, rounded down; centroids of empty clusters are
    unchanged. ``embedding`` is replaced by ``code``, one byte per subvector holding the index of its nearest final
    centroid (the lowest on ties), and ``error``, the sum of squared distances to those centroids.

    Rows whose vector is null, or has a null or non-finite component, are dropped. All other vectors, including empty
    ones, are zero-padded to the maximum length, rounded up to a multiple of ``parts``. Rows are not deduplicated. Ties
    on id are broken by vector, and null ids sort last. Codebooks are smaller if there are fewer rows than ``entries``,
    and empty for empty input. Existing ``code`` and ``error`` columns are overwritten, and all others are preserved.
    Raises an error if components are so large that a squared distance could overflow 64 bits.
    """
    with ScratchSpace(vectors.sparkSession) as scratch:
        rows = scratch.snapshot(_numbered(vectors, quantising.scale))
        layout = _SubvectorLayout.of(rows, quantising)
        books = _init_codebooks(rows, layout, quantising.entries)
        assignments = _sent_to_owners(
            _split_and_assign(rows, layout, books), layout, scratch
        )
        for iteration in range(quantising.rounds):
            if iteration:
                assignments = _reassign_subvectors(assignments, layout, books, scratch)
            books = _updated(assignments, layout, books)
        encoded = rows.select("serial", "row").join(
            _compute_codes(assignments, layout, books).hint("shuffle_hash"), "serial"
        )
        return snapshot(encoded.select("row.*", "code", "error")), books


@dataclass(frozen=True)
class _SubvectorLayout:
    """Layout of a vector split into ``parts`` subvectors of ``width`` components.

    ``member`` is the dtype of a packed subvector together with its vector's slot (offset within the salt).
    """

    parts: int
    width: int
    member: np.dtype
    buckets: int

    @classmethod
    def of(cls, rows: DataFrame, quantising: QuantisationConfig) -> _SubvectorLayout:
        stats = rows.selectExpr(
            "count(*)",
            "max(size(vector))",
            "min(array_min(vector))",
            "max(array_max(vector))",
        )
        count, max_length, min_value, max_value = (
            value or 0 for value in stats.first()
        )
        parts = quantising.parts
        max_abs = max(-min_value, max_value)
        width = max(math.ceil(max_length / parts), 1)
        if (2 * max_abs) ** 2 * width >= 2**63:
            raise ValueError(_OVERFLOW_MESSAGE)
        member_dtype = np.dtype(
            [("slot", np.uint16), ("part", np.min_scalar_type(-max_abs - 1), (width,))]
        )
        spark = rows.sparkSession
        target_buckets = math.ceil(count * parts * member_dtype.itemsize / BUCKET_BYTES)
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(
            parts,
            width,
            member_dtype,
            min(
                max(target_buckets, spark.sparkContext.defaultParallelism), max_buckets
            ),
        )

    def cut(self, vectors: pa.ListArray) -> np.ndarray:
        """Split vectors into a zero-padded array indexed by ``[row, position, component]``."""
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(vectors), self.parts * self.width), np.int64)
        padded[owners(lengths), concat_ranges(0, lengths)] = vectors.flatten()
        return padded.reshape(len(vectors), self.parts, self.width)

    def at_owners(
        self,
        residents: DataFrame,
        func: Callable[[dict[str, np.ndarray], np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func(owner_keys, members)`` to size-limited batches of subvectors, without a shuffle."""

        def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            members, offsets = from_binary_array(batch["members"], self.member)
            return func(
                {
                    name: np.repeat(batch[name], np.diff(offsets))
                    for name in OWNER_KEY_COLUMNS
                },
                members,
            )

        return residents.mapInArrow(
            lambda batches: map(process_batch, split_batches(batches, "members")),
            schema,
        )


def _numbered(vectors: DataFrame, scale: int) -> DataFrame:
    """Return ``(serial, vector, row)`` for valid rows. Once materialised, ``serial`` determines the salt and slot."""
    return vectors.filter(
        "forall(embedding, x -> (abs(x) < double('inf')) is true)"
    ).select(
        F.monotonically_increasing_id().alias("serial"),
        F.expr(f"transform(embedding, x -> floor(double(x) * {scale})) as vector"),
        F.struct(
            *map(quoted, vectors.drop("embedding", "code", "error").columns)
        ).alias("row"),
    )


def _init_codebooks(
    rows: DataFrame, layout: _SubvectorLayout, entries: int
) -> Codebooks:
    seeds = (
        rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
        .limit(entries)
        .select("vector")
        .toArrow()
    )
    return Codebooks(layout.cut(seeds["vector"].combine_chunks()).swapaxes(0, 1))


def _split_and_assign(
    rows: DataFrame, layout: _SubvectorLayout, books: Codebooks
) -> DataFrame:
    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        salts, slots = np.divmod(np.repeat(batch["serial"], layout.parts), SALT_ROWS)
        members = np.empty(len(slots), layout.member)
        members["slot"], members["part"] = slots, layout.cut(batch["vector"]).reshape(
            -1, layout.width
        )
        positions = np.tile(np.arange(layout.parts, dtype=np.int32), len(batch))
        return _pack_members(
            dict(
                zip(
                    OWNER_KEY_COLUMNS,
                    (positions, books.nearest(positions, members["part"]), salts),
                )
            ),
            members,
        )

    schema = "position int, entry int, salt bigint, members binary"
    return rows.select("serial", "vector").mapInArrow(
        lambda batches: map(assign, batches), schema
    )


def _sent_to_owners(
    packed: DataFrame, layout: _SubvectorLayout, scratch: ScratchSpace
) -> DataFrame:
    return scratch.bucketed(
        packed.repartition(layout.buckets, *OWNER_KEY_COLUMNS),
        OWNER_KEY_COLUMNS,
        layout.buckets,
    )


def _updated(
    residents: DataFrame, layout: _SubvectorLayout, books: Codebooks
) -> Codebooks:
    """Recompute the centroids. Only locally computed partial sums are shuffled, to be aggregated across salts."""

    def compute_partial_sums(
        owner_keys: dict[str, np.ndarray], members: np.ndarray
    ) -> pa.RecordBatch:
        cells = owner_keys["position"] * books.entries.shape[1] + owner_keys["entry"]
        starts = run_starts(cells)
        sums = matrix_to_column(
            np.add.reduceat(members["part"], starts, dtype=np.int64)
        )
        return pa.record_batch(
            {
                "cell": cells[starts],
                "size": np.diff(starts, append=len(cells)),
                "sums": sums,
            }
        )

    totals = (
        layout.at_owners(
            residents, compute_partial_sums, "cell int, size bigint, sums array<bigint>"
        )
        .selectExpr("cell", "size", "posexplode(sums) as (component, total)")
        .groupBy(F.expr(f"cell * {layout.width} + component as place"))
        .agg(F.sum("total").alias("total"), F.sum("size").alias("size"))
        .toArrow()
    )
    centroids = books.entries.copy()
    centroids.flat[totals["place"].to_numpy()] = (
        totals["total"].to_numpy() // totals["size"].to_numpy()
    )
    return Codebooks(centroids)


def _reassign_subvectors(
    residents: DataFrame,
    layout: _SubvectorLayout,
    books: Codebooks,
    scratch: ScratchSpace,
) -> DataFrame:
    """Reassign subvectors and return one row per owner key. Those with an unchanged centroid stay in their bucket."""

    def reassign(
        owner_keys: dict[str, np.ndarray], members: np.ndarray
    ) -> pa.RecordBatch:
        return _pack_members(
            owner_keys
            | {"target": books.nearest(owner_keys["position"], members["part"])},
            members,
        )

    schema = "position int, entry int, salt bigint, target int, members binary"
    assignments = scratch.bucketed(
        layout.at_owners(residents, reassign, schema), OWNER_KEY_COLUMNS, layout.buckets
    )
    changed = assignments.filter("target != entry").selectExpr(
        "position", "target as entry", "salt", "members"
    )
    unchanged = (
        assignments.filter("target = entry")
        .groupBy(*OWNER_KEY_COLUMNS)
        .agg(F.expr("listagg(members) as stayed"))
    )
    rebucketed = (
        _sent_to_owners(changed, layout, scratch)
        .groupBy(*OWNER_KEY_COLUMNS)
        .agg(F.expr("listagg(members) as arrived"))
    )
    merged = unchanged.join(rebucketed.hint("merge"), list(OWNER_KEY_COLUMNS), "full")
    return merged.selectExpr(
        *OWNER_KEY_COLUMNS,
        "concat(coalesce(stayed, x''), coalesce(arrived, x'')) as members",
    )


def _compute_codes(
    residents: DataFrame, layout: _SubvectorLayout, books: Codebooks
) -> DataFrame:
    """Assign subvectors to their final centroids, then group by salt to build ``(serial, code, error)`` per vector."""
    assignment_dtype = np.dtype(
        [("slot", np.uint16), ("entry", np.uint8), ("error", np.int64)]
    )

    def assign(
        owner_keys: dict[str, np.ndarray], members: np.ndarray
    ) -> pa.RecordBatch:
        assignments = np.empty(len(members), assignment_dtype)
        assignments["slot"], assignments["entry"] = members["slot"], books.nearest(
            owner_keys["position"], members["part"]
        )
        assignments["error"] = np.square(
            members["part"]
            - books.entries[owner_keys["position"], assignments["entry"]]
        ).sum(axis=1)
        return _pack_members(
            {name: owner_keys[name] for name in ("position", "salt")}, assignments
        )

    def assemble_codes(salt_group: pa.Table) -> pa.Table:
        assignments, offsets = from_binary_array(
            salt_group["members"], assignment_dtype
        )
        slots, rows = np.unique(assignments["slot"], return_inverse=True)
        by_vector = np.empty((len(slots), layout.parts), assignment_dtype)
        by_vector[rows, np.repeat(salt_group["position"], np.diff(offsets))] = (
            assignments
        )
        if by_vector["error"].sum(axis=1, dtype=float).max() >= 2**63:
            raise ValueError(_OVERFLOW_MESSAGE)
        return pa.table(
            {
                "serial": salt_group["salt"][0].as_py() * SALT_ROWS
                + slots.astype(np.int64),
                "code": to_binary_array(
                    by_vector["entry"].flatten(),
                    np.arange(len(slots) + 1) * layout.parts,
                ),
                "error": by_vector["error"].sum(axis=1),
            }
        )

    final_assignments = layout.at_owners(
        residents, assign, "position int, salt bigint, members binary"
    )
    return final_assignments.groupBy("salt").applyInArrow(
        assemble_codes, "serial bigint, code binary, error bigint"
    )


def _pack_members(keys: dict[str, np.ndarray], members: np.ndarray) -> pa.RecordBatch:
    """Return one row per distinct key combination, with its ``members`` packed into a binary column."""
    order = np.lexsort(list(keys.values()))
    starts = np.unique(
        np.concatenate([run_starts(values[order]) for values in keys.values()])
    )
    blobs = to_binary_array(
        members[order].view(np.uint8), np.append(starts, len(order)) * members.itemsize
    )
    return pa.record_batch(
        {name: values[order[starts]] for name, values in keys.items()}
        | {"members": blobs}
    )
