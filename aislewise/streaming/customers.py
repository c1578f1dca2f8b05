"""Tables maintained incrementally from new and updated customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.functions.numbers import utc_date
from aislewise.operators.clustering.centres import Centres
from aislewise.operators.features import enrich, clean_spend_columns
from aislewise.operators.quality import nullify_non_finite, find_inconsistencies
from aislewise.operators.ranking import first_per_group
from aislewise.operators.scaling import MinMaxScaler
from aislewise.operators.spatial.points import to_points
from aislewise.schema import CUSTOMER_ID, CUSTOMER_SCHEMA, TABLE_SCHEMAS
from aislewise.session import run_concurrently
from aislewise.sources.outputs import Outputs
from aislewise.streaming.batch_table import BatchTable
from aislewise.streaming.feeds import process_available

_UPDATE_SCHEMA = TABLE_SCHEMAS["customer_updates"]
_VERSION_COLUMNS = ("update_id", "changed_at")


def latest_versions(rows: DataFrame) -> DataFrame:
    """Return each customer's latest row by ``changed_at``, then ``update_id``. Unversioned rows count as oldest."""
    return first_per_group(
        rows,
        [CUSTOMER_ID],
        [F.desc_nulls_last("changed_at"), F.desc_nulls_last("update_id")],
    )


class CustomerTable:
    """Versioned customer records. The latest version is kept regardless of how updates are ordered or batched."""

    def __init__(self, outputs: Outputs):
        schema = StructType(
            [*CUSTOMER_SCHEMA, *(_UPDATE_SCHEMA[name] for name in _VERSION_COLUMNS)]
        )
        self._records = BatchTable(
            outputs.spark, outputs.path("customers"), schema, latest_versions
        )
        self._quarantine = BatchTable(
            outputs.spark, outputs.path("quarantine"), _UPDATE_SCHEMA
        )

    def start(self, customers: DataFrame) -> None:
        """Write the initial load as batch 0."""
        null_versions = {
            name: F.lit(None).cast(_UPDATE_SCHEMA[name].dataType)
            for name in _VERSION_COLUMNS
        }
        self._records.add(0, customers.withColumns(null_versions))

    def merge(self, batch_id: int, updates: DataFrame) -> None:
        """Upsert whole records and quarantine updates that have no customer ID."""
        _upsert(
            self._records,
            self._quarantine,
            batch_id,
            updates,
            nullify_non_finite(_get_latest_customer_records(updates)),
        )

    def read(self) -> DataFrame:
        return self._records.read()


def audit_updates(
    updates: DataFrame, basket_stats: DataFrame, outputs: Outputs
) -> DataFrame:
    """Append one row per incoming record and violated data-quality rule, and return all violations so far."""

    def find_violations(df: DataFrame) -> DataFrame:
        return find_inconsistencies(enrich(df, basket_stats)).withColumn(
            "change_day", utc_date("changed_at")
        )

    empty_df = outputs.spark.read.schema(updates.schema).parquet()
    table = BatchTable(
        outputs.spark, outputs.path("inconsistencies"), find_violations(empty_df).schema
    )
    process_available(
        updates,
        outputs.path("_progress"),
        lambda df, batch_id: table.add(batch_id, find_violations(df)),
    )
    return table.read()


def score_updates(
    updates: DataFrame, scaler: MinMaxScaler, centres: Centres, outputs: Outputs
) -> DataFrame:
    """Incrementally assign each updated customer to the nearest segment centre, based on their latest spend."""
    schema = "customer_id bigint, update_id bigint, changed_at timestamp, segment int, distance double"
    labels = BatchTable(outputs.spark, outputs.path("labels"), schema, latest_versions)
    quarantine = BatchTable(outputs.spark, outputs.path("quarantine"), _UPDATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _upsert(
            labels,
            quarantine,
            batch_id,
            batch_df,
            assign_nearest_segments(batch_df, scaler, centres),
        )

    process_available(updates, outputs.path("_progress"), process_batch)
    return labels.read()


def assign_nearest_segments(
    updates: DataFrame, scaler: MinMaxScaler, centres: Centres
) -> DataFrame:
    """Return the nearest ``segment`` and the ``distance`` to its centre for each customer's latest record."""
    points = to_points(
        scaler.scale(clean_spend_columns(_get_latest_customer_records(updates))),
        scaler.features,
        keep=_VERSION_COLUMNS,
    )
    return (
        centres.assign(points, "segment")
        .withColumnRenamed("id", CUSTOMER_ID)
        .drop("point")
    )


def _get_latest_customer_records(updates: DataFrame) -> DataFrame:
    return latest_versions(updates.filter(F.col(CUSTOMER_ID).isNotNull()))


def _upsert(
    table: BatchTable,
    quarantine: BatchTable,
    batch_id: int,
    updates: DataFrame,
    rows: DataFrame,
) -> None:
    null_id_df = updates.filter(F.col(CUSTOMER_ID).isNull())
    run_concurrently(
        updates.sparkSession,
        lambda: table.add(batch_id, rows),
        lambda: quarantine.add(batch_id, null_id_df),
    )
