"""Feature imputation and standardization.

MLlib's ``Imputer`` uses an approximate median without interpolation, and its ``StandardScaler``
uses the sample standard deviation. This module uses the exact median and the population standard
deviation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shipgauge.operators.percentiles import exact_medians
from shipgauge.runtime import create_small_df


def unpivot_features(
    df: DataFrame, features: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot features to long format, with ``id_columns``, ``feature`` and ``value``."""
    feature_columns = [col(name).cast("double").alias(name) for name in features]
    return df.select(*id_columns, *feature_columns).unpivot(
        list(id_columns), list(features), "feature", "value"
    )


def compute_feature_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each feature with at least one non-null value."""
    return exact_medians(unpivot_features(df, features), "feature", "value")


def fill_missing(
    df: DataFrame, features: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast features to double and impute nulls from ``fill_values``, defaulting to 0."""
    return df.withColumns(
        {
            name: expr(fill_missing_sql(name, fill_values.get(name, 0.0)))
            for name in features
        }
    )


def fill_missing_sql(name: str, fill_value: float) -> str:
    """Return SQL that casts a feature to double and replaces nulls with ``fill_value``."""
    return f"coalesce(double({name}), {double_literal_sql(fill_value)})"


def double_literal_sql(value: float) -> str:
    """Return SQL for a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


@dataclass(frozen=True)
class Scaling:
    """The mean and scale of each feature. Constant features have scale 1 and standardize to 0."""

    means: Mapping[str, float]
    scales: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaling":
        """Compute means and scales in a single pass. Features must not contain nulls."""
        means, scales = df.agg(*scaling_aggregates(features)).first()
        return cls(dict(zip(features, means)), dict(zip(features, scales)))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaling":
        """Load scaling parameters from a DataFrame produced by ``to_frame``."""
        rows = df.collect()
        return cls(
            {row.feature: row.feature_mean for row in rows},
            {row.feature: row.feature_scale for row in rows},
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaling parameters as a DataFrame with one row per feature."""
        rows = [(name, mean, self.scales[name]) for name, mean in self.means.items()]
        return create_small_df(
            spark, rows, "feature string, feature_mean double, feature_scale double"
        )

    def sql(self, name: str, value: str) -> str:
        """Return SQL that standardizes ``value`` using the named feature's mean and scale."""
        return f"(({value} - {double_literal_sql(self.means[name])}) / {double_literal_sql(self.scales[name])})"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each feature with its standardized value."""
        return df.withColumns({name: expr(self.sql(name, name)) for name in self.means})


def scaling_aggregates(features: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the ``means`` and ``scales`` arrays, in feature order."""
    means = (
        f"if(min({x}) < max({x}), avg({x}), coalesce(min({x}), 0D))" for x in features
    )
    scales = (f"if(min({x}) < max({x}), stddev_pop({x}), 1D)" for x in features)
    return [
        expr(f"array({', '.join(means)})").alias("means"),
        expr(f"array({', '.join(scales)})").alias("scales"),
    ]
