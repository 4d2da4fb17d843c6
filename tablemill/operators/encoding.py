"""Target encoding: replace each category with the smoothed positive rate of a 0/1 label in its training rows.

Encodings are stored in a lookup table and applied with joins, so high-cardinality columns are supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.operators.frequencies import unpivot_as_strings
from tablemill.operators.joins import SizedTable, lookup_join
from tablemill.sources import files

# Prior weight: each category is shrunk towards the overall rate as if it had this many extra rows at that rate.
SMOOTHING = 50
# Number of folds for out-of-fold encoding: each training fold is encoded using the labels of the other folds.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class TargetEncoding:
    """Fitted ``train_rows``, ``train_positives`` and ``encoded`` rate for each ``feature`` and ``category``."""

    table: SizedTable
    features: Sequence[str]
    rows: int
    positives: int

    @property
    def overall_rate(self) -> float:
        """The positive rate across all training rows, or 0 if there were none."""
        return self.positives / max(self.rows, 1)

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        key: str,
        smoothing: float = SMOOTHING,
    ) -> Self:
        """Fit encodings for non-null string columns. ``key`` must be unique in the training data."""
        total_rows, total_positives = train_df.agg(
            count("*"), count_if(col(label) == 1)
        ).first()
        prior = total_positives / max(total_rows, 1)

        def smoothed_rate(condition: Column) -> Column:
            row_count = count_if(condition)
            positive_count = count_if(condition & (col(label) == 1))
            return prior + (
                zeroifnull(try_divide(positive_count, row_count)) - prior
            ) * row_count / (row_count + smoothing)

        unpivoted_df = unpivot_as_strings(
            train_df.withColumn("_part", _part(key)), features, keep=[label, "_part"]
        )
        encodings_df = unpivoted_df.groupBy(
            col("column_name").alias("feature"), col("value").alias("category")
        ).agg(
            count("*").alias("train_rows"),
            count_if(col(label) == 1).alias("train_positives"),
            smoothed_rate(lit(True)).alias("encoded"),
            array(
                *[smoothed_rate(col("_part") != fold) for fold in range(_NUM_FOLDS)]
            ).alias("encoded_without_part"),
        )
        return cls(
            SizedTable.of(encodings_df), list(features), total_rows, total_positives
        )

    def apply(
        self, df: DataFrame, key: str, in_training: Column | None = None
    ) -> DataFrame:
        """Replace each feature with its encoding. Unseen categories fall back to the overall rate.

        Rows matching ``in_training`` use out-of-fold encodings to prevent target leakage.
        """
        encoded = col("encoded")
        if in_training is not None:
            encoded = when(
                in_training, get("encoded_without_part", _part(key))
            ).otherwise(encoded)
        result_df = df
        for feature in self.features:
            rates_df = self.table.rows.filter(col("feature") == feature).select(
                col("category").alias(feature), "encoded", "encoded_without_part"
            )
            result_df = (
                lookup_join(
                    result_df,
                    self.table.part(rates_df),
                    [feature],
                    spread_by=[key],
                    key_source=df,
                )
                .withColumn(feature, coalesce(encoded, lit(self.overall_rate)))
                .drop("encoded", "encoded_without_part")
            )
        return result_df

    def describe(self, df: DataFrame) -> DataFrame:
        """Return the training counts and encoding of every category in ``df``, including unseen categories."""
        categories_df = (
            unpivot_as_strings(df, self.features).toDF("feature", "category").distinct()
        )
        joined_df = categories_df.join(
            self.table.rows.drop("encoded_without_part"),
            ["feature", "category"],
            "left",
        )
        return joined_df.fillna(
            {"train_rows": 0, "train_positives": 0, "encoded": self.overall_rate}
        )

    def save(self, path: str) -> None:
        """Write the encoding to a new directory."""
        self.table.save(f"{path}/rates")
        metadata = {
            "features": self.features,
            "rows": self.rows,
            "positives": self.positives,
        }
        files.write_json(
            self.table.rows.sparkSession, f"{path}/encoding.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read an encoding written by ``save``."""
        return cls(
            SizedTable.load(spark, f"{path}/rates"),
            **files.read_json(spark, f"{path}/encoding.json"),
        )


def _part(key: str) -> Column:
    return pmod(random_long("encoding", DEFAULT_SEED, key), lit(_NUM_FOLDS)).cast("int")
