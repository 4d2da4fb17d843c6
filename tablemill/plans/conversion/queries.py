"""Jobs that train and apply the conversion model on ``web_sessions`` and ``web_hits``."""

from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablemill.functions.missing import MISSING_CATEGORY
from tablemill.models.boosting import BoostingSettings, get_best_round
from tablemill.operators.encoding import TargetEncoding
from tablemill.operators.sampling import (
    with_class_weights,
    stratified_folds,
    stratified_split,
)
from tablemill.plans.conversion.model import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    encode_features,
)
from tablemill.plans.conversion.training import (
    HELD_OUT,
    LABEL,
    cross_validate,
    fit_with_holdout,
    train_and_score,
)
from tablemill.plans.sessions.labels import (
    label_conversions,
    read_hit_actions,
    read_labelled_visits,
)
from tablemill.plans.sessions.preparation import (
    KEY,
    REQUIRED_COLUMNS,
    VisitStatistics,
    with_numeric_features,
)
from tablemill.plans.sessions.training_set import build_training_set
from tablemill.session import create_local_dataframe
from tablemill.sources.scratch import new_scratch_path, store
from tablemill.sources.tables import read_table
from tablemill.sources.versions import new_version


def conversion_train_and_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Cross-validate, train and save the model, then score every visit. Writes ``model`` and ``predictions``."""
    output = output or new_scratch_path(spark, "conversion")
    training_set, statistics = _load_training_set(spark, data_dir)
    run = train_and_score(
        _read_visits(spark, data_dir),
        f"{output}/predictions",
        training_set,
        statistics,
        f"{output}/model",
        settings,
    )
    return run.splits.join(run.predictions, KEY)


def conversion_cross_validation(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the ROC AUC for each of two stratified folds, along with the mean AUC."""
    training_set, _ = _load_training_set(spark, data_dir)
    scores = cross_validate(training_set, settings)
    schema = "fold int, train_rows bigint, validation_rows bigint, positive_weight double, auc double"
    return create_local_dataframe(spark, scores, schema).withColumn(
        "mean_auc", lit(fmean(score.auc for score in scores))
    )


def conversion_boosting_rounds(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Return the training loss and validation AUC per boosting round, flagging the best round as ``kept``."""
    training_set, _ = _load_training_set(spark, data_dir)
    history = fit_with_holdout(training_set, settings).history
    history_df = create_local_dataframe(
        spark, history, "boost_round int, train_loss double, validation_auc double"
    )
    return history_df.withColumn(
        "kept", col("boost_round") == get_best_round(history).number
    )


def session_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit to a split, holding out a reproducible random 20% of each class for validation."""
    return stratified_split(_load_labels(spark, data_dir), LABEL, KEY, HELD_OUT)


def session_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each visit a stratified fold and a weight that balances the classes within that fold."""
    return with_class_weights(
        stratified_folds(_load_labels(spark, data_dir), LABEL, KEY),
        LABEL,
        KEY,
        within="fold",
    )


def session_category_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the target encoding of each raw category, fitted on fold 1. Writes per-visit model inputs as Parquet."""
    features_df = with_numeric_features(_read_visits(spark, data_dir)).select(
        KEY, *CATEGORICAL_FEATURES, *NUMERIC_FEATURES
    )
    labelled_df = label_conversions(
        features_df.fillna(MISSING_CATEGORY), read_hit_actions(spark, data_dir)
    )
    visits = stratified_folds(store(labelled_df), LABEL, KEY)

    is_train = col("fold") == 1
    encoding = TargetEncoding.fit(
        visits.filter(is_train), CATEGORICAL_FEATURES, LABEL, KEY
    )
    with new_version(
        spark, output or new_scratch_path(spark, "model-inputs")
    ) as version_dir:
        encode_features(visits, encoding, is_train).select(
            KEY, LABEL, "fold", "features"
        ).write.parquet(version_dir)
    return encoding.describe(visits)


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_sessions", REQUIRED_COLUMNS)


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return store(read_labelled_visits(spark, data_dir).select(KEY, LABEL))


def _load_training_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, VisitStatistics]:
    return build_training_set(
        _read_visits(spark, data_dir), read_hit_actions(spark, data_dir)
    )
