"""The k-nearest-neighbour join.

Each query first searches its own cell, which gives an upper bound on the distance to its k-th neighbour. It then
searches only the cells within that bound. An exact search reads those cells through ``StoredCells``. If the search is
approximate (nonzero slack) or tasks cannot read the shared folder, the query is replicated and shuffled to each
candidate cell, which returns only the matches that improve on the initial result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import top_per_group
from aislewise.operators.spatial.arrays import to_list_array
from aislewise.operators.spatial.cells import BlockingConfig, CellPartitioning
from aislewise.operators.spatial.search import PointBlock, NearestNeighbourSearch, Pairs
from aislewise.operators.spatial.stored_cells import StoredCells, as_structs
from aislewise.sources.storage import materialize, new_folder

_MATCHES_SCHEMA = (
    "matches array<struct<rank: double, id: bigint, cell: int, value: double>>"
)


def with_matches(
    queries: DataFrame,
    members: DataFrame,
    cells: CellPartitioning,
    search: NearestNeighbourSearch,
) -> DataFrame:
    """Add a ``matches`` column with each query's nearest members, nearest first.

    Both inputs must be materialized and have ``id``, ``point`` and ``cell``. Any other query column is part of the query
    key. A match is ``(rank, id, cell, value)``: the distance used for ordering, the member's id and cell, and the exact
    distance.
    """
    spark = queries.sparkSession
    columns = queries.columns
    if not StoredCells.can_serve(spark, search):
        return _with_matches_by_shuffle(queries, members, cells, search)
    stored_cells = StoredCells.of(
        members.select("id", "point", "cell"), cells, search, new_folder(spark, "cells")
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        rows, matches = stored_cells.nearest(
            PointBlock.of(tile),
            tile["cell"].to_numpy(),
            lambda _, __, pairs: pairs.distances,
        )
        return tile.select(columns).append_column(
            "matches", to_list_array(as_structs(matches), rows, len(tile))
        )

    return cells.deal(queries).applyInArrow(
        search_tile, f"{queries.schema.toNullable().toDDL()}, {_MATCHES_SCHEMA}"
    )


def _with_matches_by_shuffle(
    queries: DataFrame,
    members: DataFrame,
    cells: CellPartitioning,
    search: NearestNeighbourSearch,
) -> DataFrame:
    columns = queries.columns
    key_schema = queries.drop("point", "cell").schema

    def build_matches(
        query_table: pa.Table, member_table: pa.Table, pairs: Pairs
    ) -> pa.ListArray:
        fields = {
            "rank": search.rank(pairs.distances),
            "id": member_table["id"].to_numpy()[pairs.columns],
            "cell": member_table["cell"].to_numpy()[pairs.columns],
            "value": pairs.distances,
        }
        return to_list_array(
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
            pairs.rows,
            len(query_table),
        )

    def search_home_cell(query_table: pa.Table, member_table: pa.Table) -> pa.Table:
        query_block = PointBlock.of(query_table)
        member_table = member_table.sort_by("id")
        pairs, upper_bounds = search.among(query_block, PointBlock.of(member_table))
        candidate_cells = cells.to_visit(
            query_block.points,
            search.reach(query_block, upper_bounds),
            query_table["cell"].to_numpy(),
        )
        new_columns = {
            "matches": build_matches(query_table, member_table, pairs),
            "ceiling": upper_bounds,
            "to_visit": candidate_cells,
        }
        return pa.table({name: query_table[name] for name in columns} | new_columns)

    def search_candidate_cell(
        query_table: pa.Table, member_table: pa.Table
    ) -> pa.Table:
        member_table = member_table.sort_by("id")
        pairs, _ = search.among(
            PointBlock.of(query_table),
            PointBlock.of(member_table),
            query_table["ceiling"].to_numpy(),
        )
        matches = build_matches(query_table, member_table, pairs)
        return (
            query_table.select(key_schema.names)
            .append_column("matches", matches)
            .filter(matches.value_lengths().cast(pa.bool_()))
        )

    first_pass_schema = f"{queries.schema.toNullable().toDDL()}, {_MATCHES_SCHEMA}, ceiling double, to_visit array<int>"
    first_pass = materialize(
        cells.meet(queries, members, search_home_cell, first_pass_schema)
    )
    replicated_queries = first_pass.select(
        *key_schema.names, "point", "ceiling", F.explode("to_visit").alias("cell")
    )
    second_pass_schema = f"{key_schema.toNullable().toDDL()}, {_MATCHES_SCHEMA}"
    second_pass = cells.meet(
        replicated_queries, members, search_candidate_cell, second_pass_schema
    )

    is_resolved = F.size("to_visit") == 0
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("matches"))), 1, search.k)
    merged = (
        first_pass.filter(~is_resolved)
        .unionByName(second_pass, allowMissingColumns=True)
        .groupBy(*key_schema.names)
        .agg(
            *[
                F.first(name, ignorenulls=True).alias(name)
                for name in ("point", "cell")
            ],
            top_k.alias("matches"),
        )
    )
    return (
        first_pass.filter(is_resolved).select(*columns, "matches").unionByName(merged)
    )


def limit_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids in each group of identical points, since a k-NN search cannot return the others.

    Points are counted by hash first, so only those that may occur more than ``k`` times are shuffled.
    """
    hashed = points.withColumn("_hash", F.xxhash64("point"))
    frequent_hashes = Lookup.stored(
        hashed.groupBy("_hash").count().filter(F.col("count") > k).select("_hash")
    )
    if frequent_hashes.table.isEmpty():
        return points
    capped = top_per_group(
        frequent_hashes.join(hashed, "_hash", "left_semi"),
        ["_hash", "point"],
        ["id"],
        k,
        "_copy",
    )
    return (
        frequent_hashes.join(hashed, "_hash", "left_anti")
        .unionByName(capped.drop("_copy"))
        .drop("_hash")
    )


def with_self_matches(
    points: DataFrame, cells: CellPartitioning, search: NearestNeighbourSearch
) -> DataFrame:
    """Run ``with_matches`` as a self-join. A point can appear among its own matches."""
    queries = materialize(cells.place(points.select("id", "point")))
    members = limit_duplicate_points(queries, search.k)
    is_read_once = StoredCells.can_serve(points.sparkSession, search)
    return with_matches(
        queries, members if is_read_once else materialize(members), cells, search
    )


def neighbour_pairs(
    points: DataFrame,
    k: int,
    slack: float = 0.0,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ``(id, position, neighbour_id, distance)`` for each point's ``k`` nearest neighbours, excluding itself."""
    return (
        with_self_matches(
            points,
            CellPartitioning.fit(points, blocking),
            NearestNeighbourSearch(k + 1, slack=slack),
        )
        .selectExpr(
            "id",
            "array_position(matches.id, id) as own_place",
            "posexplode(matches) as (place, other)",
        )
        .selectExpr(
            "id",
            "place + if(own_place between 1 and place, 0, 1) as position",
            "other.id as neighbour_id",
            "other.value as distance",
        )
        .filter(f"neighbour_id != id and position <= {k}")
    )
