"""Training, cross-validation and scoring for the conversion model, using a preprocessed training set."""

import logging
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablemill.models.boosting import BoostingSettings, predict, train_boosted
from tablemill.models.importance import permutation_importance
from tablemill.models.rounds import BoostRound
from tablemill.operators.encoding import TargetEncoding
from tablemill.operators.filters import require_columns
from tablemill.operators.metrics import class_counts, roc_auc
from tablemill.operators.sampling import (
    TRAIN,
    VALIDATION,
    stratified_folds,
    stratified_split,
)
from tablemill.parallel import run_together, run_with_python_warmup
from tablemill.plans.conversion.model import (
    CATEGORICAL_FEATURES,
    FEATURES,
    ConversionModel,
    encode_features,
)
from tablemill.plans.sessions.preparation import (
    KEY,
    REQUIRED_COLUMNS,
    VisitStatistics,
    count_device_pairs,
    prepare_sessions,
)
from tablemill.plans.sessions.training_set import read_training_set
from tablemill.sources.csv_files import write_csv
from tablemill.sources.schemas import WEB_SESSIONS_SCHEMA
from tablemill.sources.scratch import materialize, new_scratch_path, store
from tablemill.sources.tables import get_csv_format
from tablemill.sources.uploads import read_uploads

logger = logging.getLogger(__name__)

LABEL = "target"
HELD_OUT = 0.2
VISIT_FILES = get_csv_format("web_sessions")


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run, including the model ``inputs`` for both training and validation visits."""

    encoding: TargetEncoding
    trees: GBTClassificationModel
    history: list[BoostRound]
    positive_weight: float
    inputs: DataFrame

    def validation_auc(self) -> float | None:
        """Compute the exact ROC AUC on the validation split."""
        scored_df = predict(self.trees, self.inputs.filter(col("split") == VALIDATION))
        return roc_auc(scored_df, "probability", LABEL).first().auc

    def feature_importance(self) -> DataFrame:
        """Compute permutation importance: the drop in AUC when each feature is shuffled in the validation split."""
        validation_df = self.inputs.filter(col("split") == VALIDATION)
        return permutation_importance(
            self.trees, validation_df, FEATURES, LABEL, KEY
        ).withColumnRenamed("rows", "visits")

    def report(self) -> dict[str, float | None]:
        """Return the holdout AUC, the number of boosting rounds run and the number of trees in the final model."""
        return {
            "holdout_auc": self.validation_auc(),
            "rounds": len(self.history),
            "trees": self.trees.getNumTrees,
        }


class FoldScore(NamedTuple):
    """Validation metrics for one fold, from a model trained on the remaining folds."""

    fold: int
    train_rows: int
    validation_rows: int
    positive_weight: float
    auc: float


@dataclass(frozen=True)
class ScoringRun:
    """The predictions from ``train_and_score``, plus metrics and each visit's ``split`` if a model was trained."""

    predictions: DataFrame
    cross_validated_auc: float | None = None
    holdout_auc: float | None = None
    splits: DataFrame | None = None


def fit_on_split(visits: DataFrame, settings: BoostingSettings) -> TrainingResult:
    """Train on the preprocessed visits whose ``split`` is ``train``. The rest are used only for early stopping."""
    is_train = col("split") == TRAIN
    encoding = TargetEncoding.fit(
        visits.filter(is_train), CATEGORICAL_FEATURES, LABEL, KEY
    )
    if not 0 < encoding.positives < encoding.rows:
        raise ValueError("Training needs both converted and unconverted visits")
    positive_weight = (encoding.rows - encoding.positives) / encoding.positives
    weight_col = when(col(LABEL) == 1, positive_weight).otherwise(1.0).alias("weight")
    inputs_df = materialize(
        encode_features(visits, encoding, is_train).select(
            KEY, LABEL, "split", weight_col, "features"
        )
    )
    return TrainingResult(
        encoding, *train_boosted(inputs_df, LABEL, settings), positive_weight, inputs_df
    )


def fit_with_holdout(
    training_set: DataFrame, settings: BoostingSettings
) -> TrainingResult:
    """Train on a stratified random 80% of the rows, holding out the rest for validation."""

    def split_and_fit() -> TrainingResult:
        return fit_on_split(
            stratified_split(training_set, LABEL, KEY, HELD_OUT, settings.seed),
            settings,
        )

    return run_with_python_warmup(training_set.sparkSession, split_and_fit)


def cross_validate(
    training_set: DataFrame, settings: BoostingSettings, folds: int = 2
) -> list[FoldScore]:
    """Run unshuffled stratified k-fold cross-validation, fitting encodings, weights and trees on the training folds."""
    positives, negatives = training_set.agg(*class_counts(LABEL)).first()
    if min(positives, negatives) < folds:
        raise ValueError(
            f"{folds} folds need {folds} visits of each class, but {positives} converted and {negatives} did not"
        )
    visits = stratified_folds(training_set, LABEL, KEY, folds)

    def evaluate_fold(fold: int) -> FoldScore:
        is_validation = col("fold") == fold
        result = fit_on_split(
            visits.withColumn(
                "split", when(is_validation, VALIDATION).otherwise(TRAIN)
            ),
            settings,
        )
        validation_rows = positives + negatives - result.encoding.rows
        return FoldScore(
            fold,
            result.encoding.rows,
            validation_rows,
            result.positive_weight,
            result.validation_auc(),
        )

    spark = visits.sparkSession
    tasks = [partial(evaluate_fold, fold) for fold in range(1, folds + 1)]
    return run_with_python_warmup(spark, partial(run_together, spark, *tasks))


def train_and_save(
    training_set: DataFrame,
    statistics: VisitStatistics,
    path: str,
    settings: BoostingSettings,
) -> TrainingResult:
    """Train with a holdout split and save the model along with the training set's preprocessing statistics."""
    spark = training_set.sparkSession
    result, device_pairs = run_together(
        spark,
        partial(fit_with_holdout, training_set, settings),
        partial(count_device_pairs, training_set, statistics),
    )
    ConversionModel(statistics, device_pairs, result.encoding, result.trees).save(
        spark, path
    )
    return result


def read_visit_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and persist CSV files of raw visits, parsing each exactly as the upload stream does."""
    return store(
        read_uploads(spark, path, WEB_SESSIONS_SCHEMA, REQUIRED_COLUMNS, VISIT_FILES)
    )


def score_with_saved_model(
    visits: DataFrame, model_path: str, predictions_path: str
) -> DataFrame:
    """Score raw visits with a saved model, without refitting, and write ``session_id`` and ``prediction`` as CSV."""
    predictions_df = _score(visits, model_path)
    write_csv(predictions_df.select(KEY, "prediction"), predictions_path)
    return predictions_df


def train_from_files(
    spark: SparkSession,
    training_path: str,
    visits_path: str,
    output: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train on a saved training set, then score CSV files of visits preprocessed with their own statistics.

    Writes ``model``, and ``predictions`` with a metrics report. Returns each visit's prediction, plus its ``target``
    and ``split`` if the visit is in the training set.
    """
    training_df, saved_statistics = read_training_set(spark, training_path, VISIT_FILES)
    training_set, visits = run_together(
        spark,
        partial(store, training_df),
        partial(read_visit_files, spark, visits_path),
    )
    train_task = partial(fit_with_holdout, training_set, settings)
    result, (prepared_df, statistics) = run_together(
        spark, train_task, partial(prepare_sessions, visits)
    )
    statistics = saved_statistics or statistics
    device_pairs = count_device_pairs(training_set, statistics)
    ConversionModel(statistics, device_pairs, result.encoding, result.trees).save(
        spark, f"{output}/model"
    )

    def score_visits() -> DataFrame:
        return materialize(
            ConversionModel.load(spark, f"{output}/model").score_prepared(prepared_df)
        )

    report, predictions_df = run_together(spark, result.report, score_visits)
    logger.info("ROC AUC: %s on the hold-out", report["holdout_auc"])
    write_csv(
        predictions_df.select(KEY, "prediction"), f"{output}/predictions", report=report
    )
    return result.inputs.select(KEY, LABEL, "split").join(predictions_df, KEY, "right")


def train_and_score(
    visits: DataFrame,
    predictions_path: str,
    training_set: DataFrame | None = None,
    statistics: VisitStatistics | None = None,
    model_path: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> ScoringRun:
    """Score raw visits with the model at ``model_path``, first training and saving it if a training set is given.

    ``statistics`` are the training set's preprocessing statistics. If omitted, they are computed from ``visits``.
    When a model is trained, its evaluation metrics are written alongside the predictions.
    """
    require_columns(visits, REQUIRED_COLUMNS)
    if training_set is None:
        if model_path is None:
            raise ValueError(
                "Scoring needs a training set or the path of a saved model"
            )
        return ScoringRun(score_with_saved_model(visits, model_path, predictions_path))

    spark = visits.sparkSession
    model_path = model_path or new_scratch_path(spark, "conversion-model")

    def train_then_score() -> tuple[TrainingResult, dict, DataFrame]:
        result = train_and_save(
            training_set,
            statistics or VisitStatistics.fit(visits),
            model_path,
            settings,
        )
        return result, *run_together(
            spark, result.report, partial(_score, visits, model_path)
        )

    cv_task = partial(cross_validate, training_set, settings)
    fold_scores, (result, report, predictions_df) = run_together(
        spark, cv_task, train_then_score
    )
    mean_auc = fmean(score.auc for score in fold_scores)
    holdout_auc = report["holdout_auc"]
    logger.info(
        "ROC AUC: %s as the mean of %d folds, %s on the hold-out",
        mean_auc,
        len(fold_scores),
        holdout_auc,
    )
    report["cross_validated_auc"] = mean_auc
    write_csv(predictions_df.select(KEY, "prediction"), predictions_path, report=report)
    return ScoringRun(
        predictions_df, mean_auc, holdout_auc, result.inputs.select(KEY, LABEL, "split")
    )


def _score(visits: DataFrame, model_path: str) -> DataFrame:
    return materialize(
        ConversionModel.load(visits.sparkSession, model_path).score(visits)
    )
