"""Permutation feature importance for binary classifiers."""

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, sequence

from tablemill.functions.draws import DEFAULT_SEED, random_long
from tablemill.models.boosting import predict
from tablemill.operators.metrics import roc_auc
from tablemill.operators.ranking import Ranking
from tablemill.session import create_local_dataframe


def permutation_importance(
    model: GBTClassificationModel,
    df: DataFrame,
    feature_names: Sequence[str],
    label: str,
    key: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the row count (``rows``), exact ``base_auc``, ``shuffled_auc`` and ``importance`` of each ``feature``.

    ``df`` must be materialized, with a unique ``key`` and a ``features`` vector ordered like ``feature_names``.
    Features are shuffled across rows one at a time using a seeded permutation, and the importance is the resulting
    drop in AUC. The model is not refitted. The metrics are null if either class has no rows.
    """
    features_df = df.select(key, label, vector_to_array("features").alias("values"))

    def shuffle_rows(salt: str) -> DataFrame:
        return Ranking.shuffled(
            features_df, random_long(salt, seed, key), key
        ).numbered()

    permuted_df = shuffle_rows("lender").select(
        "place", col("values").alias("borrowed")
    )
    # Variant -1 is the baseline, with no feature permuted.
    variants_df = shuffle_rows("borrower").join(permuted_df, "place")
    variants_df = variants_df.withColumn(
        "variant", explode(sequence(lit(-1), lit(len(feature_names) - 1)))
    )
    exprs = [
        expr(f"if(variant = {i}, borrowed[{i}], `values`[{i}])")
        for i in range(len(feature_names))
    ]
    scored_df = predict(
        model,
        variants_df.select(
            "variant", label, array_to_vector(array(exprs)).alias("features")
        ),
    )

    auc_rows = roc_auc(scored_df, "probability", label, by=["variant"]).collect()
    aucs = {row.variant: row.auc for row in auc_rows}
    count = sum(row.positives + row.negatives for row in auc_rows[:1])
    metrics = [
        (name, count, aucs.get(-1), aucs.get(i)) for i, name in enumerate(feature_names)
    ]
    metrics_df = create_local_dataframe(
        features_df.sparkSession,
        metrics,
        "feature string, rows bigint, base_auc double, shuffled_auc double",
    )
    return metrics_df.withColumn("importance", col("base_auc") - col("shuffled_auc"))
