"""The conversion model and the preprocessing state needed to score raw visits, persisted in one directory."""

from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession

from tablemill.models.boosting import predict
from tablemill.models.mllib_trees import load_trees
from tablemill.operators.encoding import TargetEncoding
from tablemill.parallel import run_together
from tablemill.plans.sessions.preparation import (
    KEY,
    VisitStatistics,
    prepare_new_sessions,
)
from tablemill.sources import files
from tablemill.sources.versions import resolve_current_version, new_version

CATEGORICAL_FEATURES = (
    "utm_medium",
    "utm_source",
    "utm_campaign",
    "utm_adcontent",
    "device_os",
    "device_brand",
    "device_browser",
    "geo_country",
    "geo_city",
)
NUMERIC_FEATURES = (
    "visit_number",
    "is_mobile",
    "screen_area_coeff",
    "visit_month",
    "visit_hour",
    "visit_weekday",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

# Sentinel below every valid numeric feature value, so that a single tree split can isolate missing values.
_MISSING_NUMBER = -1


def encode_features(
    visits_df: DataFrame,
    encoding: TargetEncoding,
    is_training_row: Column | None = None,
) -> DataFrame:
    """Add ``features``, a vector of the nine target-encoded and six numeric features."""
    encoded_df = encoding.apply(visits_df, KEY, is_training_row).fillna(
        _MISSING_NUMBER, list(NUMERIC_FEATURES)
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return assembler.transform(encoded_df)


@dataclass(frozen=True)
class ConversionModel:
    """A gradient-boosted tree model with the statistics, device frequencies and encodings used to build its features."""

    statistics: VisitStatistics
    device_pairs: list[list]
    encoding: TargetEncoding
    trees: GBTClassificationModel

    def score(self, visits_df: DataFrame, saved_donors: bool = False) -> DataFrame:
        """Return the conversion ``probability`` and ``prediction`` for each raw visit.

        Missing devices are imputed from the distinct complete rows of ``visits_df``, as in training. With
        ``saved_donors`` they are sampled from the saved frequencies instead, which works for inputs of any size.
        Visits that need no device imputation get the same score either way.
        """
        device_pairs = self.device_pairs if saved_donors else None
        return self.score_prepared(
            prepare_new_sessions(visits_df, self.statistics, device_pairs)
        )

    def score_prepared(self, prepared_df: DataFrame) -> DataFrame:
        """Score visits whose features have already been prepared."""
        return predict(
            self.trees,
            encode_features(prepared_df, self.encoding).select(KEY, "features"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``."""
        with new_version(spark, path) as version_dir:
            run_together(
                spark,
                partial(self.statistics.save, f"{version_dir}/statistics"),
                partial(self.encoding.save, f"{version_dir}/encoding"),
                partial(self.trees.save, f"{version_dir}/trees"),
            )
            files.write_json(
                spark, f"{version_dir}/model.json", {"device_pairs": self.device_pairs}
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model saved under ``path``, or a specific version if ``path`` is a version directory."""
        version_dir = resolve_current_version(spark, path)
        if not files.exists(spark, f"{version_dir}/model.json"):
            raise FileNotFoundError(f"There is no saved conversion model at {path}")
        return cls(
            VisitStatistics.load(spark, f"{version_dir}/statistics"),
            files.read_json(spark, f"{version_dir}/model.json")["device_pairs"],
            TargetEncoding.load(spark, f"{version_dir}/encoding"),
            load_trees(spark, f"{version_dir}/trees"),
        )
