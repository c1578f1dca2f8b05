"""Min-max scaling with a model that can be persisted and inverted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.sql import number, quoted
from aislewise.schema import CUSTOMER_ID, require_columns, exclude_columns
from aislewise.sources.tables import collect_at_most, create_small_df

MAX_FEATURES = 10_000


@dataclass(frozen=True)
class MinMaxScaler:
    """Scaler that stores each feature's minimum and range by name; both are None for a feature without values.

    Nulls pass through, and a range of zero is treated as 1, so a constant feature scales to 0.
    """

    bounds: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> MinMaxScaler:
        require_columns(df, features)
        finite_exprs = [
            f"double(if(abs({name}) < double('inf'), {name}, null))"
            for name in map(quoted, features)
        ]
        stats = df.selectExpr(
            *[f"array(min({expr}), max({expr}) - min({expr}))" for expr in finite_exprs]
        ).first()
        return cls({name: tuple(bounds) for name, bounds in zip(features, stats)})

    @classmethod
    def from_table(cls, table: DataFrame) -> MinMaxScaler:
        rows = collect_at_most(
            table.select("position", "feature", "minimum", "range"),
            MAX_FEATURES,
            "features",
        )
        return cls(
            {
                feature: (minimum, data_range)
                for _, feature, minimum, data_range in sorted(rows)
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (position, name, *bounds)
            for position, (name, bounds) in enumerate(self.bounds.items(), start=1)
        ]
        return create_small_df(
            spark, rows, "position int, feature string, minimum double, range double"
        ).coalesce(1)

    @property
    def features(self) -> list[str]:
        return list(self.bounds)

    def scale(self, df: DataFrame) -> DataFrame:
        """Scale the fitted features present in ``df``. Values beyond the fitted bounds fall outside [0, 1]."""
        return df.withColumns(
            {
                name: F.expr(
                    f"({quoted(name)} - {number(minimum)}) / {number(data_range or 1)}"
                )
                for name, (minimum, data_range) in self.bounds.items()
                if name in df.columns
            }
        )

    def unscale(
        self,
        scaled: DataFrame,
        features: Sequence[str] | None = None,
        key: str = CUSTOMER_ID,
    ) -> DataFrame:
        """Return the key and the selected features (all by default) in their original units."""
        features = self.features if features is None else features
        unknown = exclude_columns(features, *self.bounds)
        if unknown:
            raise ValueError(f"The scaler was not fitted to: {', '.join(unknown)}")
        inverse_exprs = []
        for name in features:
            minimum, data_range = self.bounds[name]
            inverse_exprs.append(
                f"{quoted(name)} * {number(data_range or 1)} + {number(minimum)} as {quoted(name)}"
            )
        return scaled.selectExpr(quoted(key), *inverse_exprs)
