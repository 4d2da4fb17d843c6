"""Tests for conversion model training, persistence, and batch and streaming scoring."""

from collections import Counter
from threading import Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, pmod

from tablemill.models.boosting import BoostingSettings, predict
from tablemill.operators.filters import MissingColumnsError
from tablemill.plans.conversion import queries
from tablemill.plans.conversion import training as steps
from tablemill.plans.conversion.model import ConversionModel
from tablemill.plans.conversion.sql import SESSION_STRATIFIED_FOLDS
from tablemill.plans.conversion.training import (
    cross_validate,
    read_visit_files,
    train_and_save,
    train_and_score,
    train_from_files,
)
from tablemill.plans.sessions.labels import read_hit_actions
from tablemill.plans.sessions.preparation import DEVICE_PAIR_COLUMNS, impute_device_os
from tablemill.plans.sessions.queries import session_training_set
from tablemill.plans.sessions.sql import SESSION_CONVERSION_LABELS
from tablemill.plans.sessions.training_set import build_training_set
from tablemill.sources.csv_files import append_csv
from tablemill.sources.tables import read_table
from tablemill.streaming.runner import LandingZone
from tablemill.streaming.scoring import (
    read_predictions,
    read_rejected_files,
    start_scoring_stream,
)
from tests.support import (
    assert_same_rows,
    delete_last_commit,
    pairwise_auc,
    run_sql,
    read_output_csv,
    read_output_report,
)

FEW_TREES = BoostingSettings(max_rounds=3)
TEN_TREES = BoostingSettings(max_rounds=10)


@pytest.fixture(scope="module")
def training(spark, medium_dir):
    return build_training_set(
        read_table(spark, medium_dir, "web_sessions"),
        read_hit_actions(spark, medium_dir),
    )


@pytest.fixture(scope="module")
def saved(training, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    return path, train_and_save(*training, path, FEW_TREES)


@pytest.fixture
def odd_visits(spark, awkward_dir):
    return read_table(spark, awkward_dir, "web_sessions")


def test_end_to_end_job_trains_and_writes_predictions_and_report(
    spark, large_dir, tmp_path
):
    rows = queries.conversion_train_and_score(
        spark, large_dir, str(tmp_path), TEN_TREES
    ).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        queries.session_stratified_split(spark, large_dir).collect(),
    )
    assert all(
        0 < row.probability < 1 and row.prediction == (row.probability > 0.5)
        for row in rows
    )
    holdout_auc = pairwise_auc(
        (row.probability, row.target) for row in rows if row.split == "validation"
    )
    report = read_output_report(tmp_path / "predictions")
    assert min(holdout_auc, report["cross_validated_auc"]) > 0.73
    assert report["holdout_auc"] == pytest.approx(holdout_auc, abs=1e-12)
    written_rows = [
        (row["session_id"], int(row["prediction"]))
        for row in read_output_csv(spark, tmp_path / "predictions")
    ]
    assert_same_rows(written_rows, [(row.session_id, row.prediction) for row in rows])


def test_split_holds_out_20_percent_of_each_class(spark, any_dir):
    rows = queries.session_stratified_split(spark, any_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], run_sql(any_dir, SESSION_CONVERSION_LABELS)[1]
    )
    expected = {
        target: round(size / 5)
        for target, size in Counter(row.target for row in rows).items()
    }
    assert Counter(row.target for row in rows if row.split == "validation") == expected


def test_each_fold_is_evaluated_by_model_trained_on_other_fold(spark, awkward_dir):
    visits = run_sql(awkward_dir, SESSION_STRATIFIED_FOLDS)[1]
    folds = queries.conversion_cross_validation(spark, awkward_dir, FEW_TREES).collect()
    assert [fold.fold for fold in folds] == [1, 2]
    for fold in folds:
        train_weights = [
            weight for _, _, visit_fold, weight in visits if visit_fold != fold.fold
        ]
        assert fold[1:4] == (
            len(train_weights),
            len(visits) - len(train_weights),
            max(train_weights),
        )
        assert fold.mean_auc == pytest.approx((folds[0].auc + folds[1].auc) / 2)


def test_cross_validation_requires_two_visits_per_class(training):
    training_df = training[0]
    with pytest.raises(ValueError, match="but 1 converted"):
        cross_validate(
            training_df.filter("target = 0").union(
                training_df.filter("target = 1").limit(1)
            ),
            FEW_TREES,
        )


def test_early_stopping_keeps_earliest_best_round(spark, medium_dir):
    assert queries.conversion_boosting_rounds.__defaults__ == (
        BoostingSettings(max_rounds=3000, patience=200),
    )
    history = queries.conversion_boosting_rounds(
        spark, medium_dir, BoostingSettings(patience=4)
    ).collect()
    best_round = max(history, key=lambda row: row.validation_auc)
    assert [row.boost_round for row in history] == list(
        range(1, best_round.boost_round + 5)
    )
    assert [row for row in history if row.kept] == [best_round]
    assert history[-1].train_loss < history[0].train_loss


def test_reloaded_model_matches_fitted_model_on_raw_visits(
    spark, medium_dir, saved, tmp_path
):
    model_path, fit_result = saved
    fitted_scores = predict(
        fit_result.trees, fit_result.inputs.filter("split = 'validation'")
    ).collect()
    run = train_and_score(
        read_table(spark, medium_dir, "web_sessions"),
        str(tmp_path),
        model_path=model_path,
    )
    reloaded_scores = {
        row.session_id: row.probability for row in run.predictions.collect()
    }
    assert len(fitted_scores) == 600 and all(
        row.probability == reloaded_scores[row.session_id] for row in fitted_scores
    )


def test_scores_for_unseen_and_malformed_visits_are_batch_independent(
    spark, at_scale, odd_visits, saved
):
    model = ConversionModel.load(spark, saved[0])
    all_scores = model.score(odd_visits, saved_donors=True).collect()
    assert len(all_scores) == odd_visits.count() and all(
        0 < row.probability < 1 for row in all_scores
    )
    missing_brand_df = odd_visits.filter(
        col("device_brand").isNull() & (col("device_category") == "mobile")
    )
    subset_scores = model.score(
        missing_brand_df.drop("client_id", "utm_keyword"), saved_donors=True
    ).collect()
    assert subset_scores and set(subset_scores) <= set(all_scores)


def test_train_from_files_writes_model_predictions_and_report(
    spark, medium_dir, tmp_path
):
    training_dir, visits_dir, output = (
        str(tmp_path / name) for name in ("training", "visits", "output")
    )
    session_training_set(spark, medium_dir, training_dir)
    append_csv(read_table(spark, medium_dir, "web_sessions"), visits_dir)
    rows = train_from_files(
        spark, training_dir, visits_dir, output, BoostingSettings(patience=2)
    ).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        queries.session_stratified_split(spark, medium_dir).collect(),
    )
    report = read_output_report(tmp_path / "output" / "predictions")
    assert report["rounds"] == report["trees"] + 2 and report["holdout_auc"] > 0.6
    assert (
        ConversionModel.load(spark, f"{output}/model").trees.getNumTrees
        == report["trees"]
    )
    written_rows = [
        (row["session_id"], int(row["prediction"]))
        for row in read_output_csv(spark, f"{output}/predictions")
    ]
    assert_same_rows(written_rows, [(row.session_id, row.prediction) for row in rows])


def test_scoring_raises_on_missing_model_or_column(odd_visits, saved, tmp_path):
    with pytest.raises(ValueError, match="training set or the path of a saved model"):
        train_and_score(odd_visits, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no saved conversion model"):
        train_and_score(odd_visits, str(tmp_path), model_path=str(tmp_path))
    with pytest.raises(MissingColumnsError, match="device_model"):
        train_and_score(
            odd_visits.drop("device_model"), str(tmp_path), model_path=saved[0]
        )


def test_streaming_scores_match_batch_after_crash_and_restart(
    spark, small_dir, odd_visits, saved, tmp_path
):
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=3)
    work_dir = str(tmp_path / "work")
    null_marker = get(lit(["", "NA", "NaN", "null"]), pmod(F.hash("session_id"), 40))
    raw_df = odd_visits.union(read_table(spark, small_dir, "web_sessions")).coalesce(1)
    visits_df = raw_df.withColumns(
        {name: coalesce(null_marker, name) for name in ("utm_medium", "device_brand")}
    )
    in_first_upload = col("session_id") < "b"
    append_csv(
        visits_df.filter(in_first_upload)
        .select(visits_df.columns[::-1])
        .repartition(4),
        landing.path,
    )
    start_scoring_stream(spark, landing, work_dir, saved[0]).awaitTermination()

    delete_last_commit(work_dir)
    append_csv(
        visits_df.filter(~in_first_upload).drop("client_id", "utm_keyword").coalesce(1),
        str(tmp_path / "late"),
    )
    (tmp_path / "landing" / "VISITS.CSV").write_bytes(
        next((tmp_path / "late").glob("*.csv")).read_bytes()
    )
    model = ConversionModel.load(spark, saved[0])
    batch_input_df = read_visit_files(spark, landing.path)
    append_csv(
        visits_df.drop("visit_time").withColumnRenamed("geo_city", "Geo_City"),
        f"{landing.path}/nested",
    )
    (tmp_path / "landing" / "sheet.xlsx").write_bytes(bytes(range(256)))
    start_scoring_stream(spark, landing, work_dir, saved[0]).awaitTermination()

    streamed_df = read_predictions(spark, work_dir)
    assert_same_rows(
        streamed_df.select("session_id").collect(),
        visits_df.select("session_id").collect(),
    )
    complete_ids = (
        impute_device_os(batch_input_df, model.statistics.brand_systems)
        .dropna(subset=DEVICE_PAIR_COLUMNS)
        .select("session_id")
    )
    batch_df = model.score(batch_input_df)
    assert_same_rows(
        streamed_df.join(complete_ids, "session_id").collect(),
        batch_df.join(complete_ids, "session_id").collect(),
    )
    missing_by_file = sorted(
        (row.missing_columns for row in read_rejected_files(spark, work_dir).collect()),
        key=len,
    )
    assert missing_by_file[0] == ["visit_time", "geo_city"] and list(
        map(len, missing_by_file)
    ) == [2, 16]
    with pytest.raises(MissingColumnsError, match="visit_time, geo_city"):
        read_visit_files(spark, landing.path)


def block_until_step_starts(monkeypatch, blocked_step, awaited_step):
    """Patch `blocked_step` to wait until `awaited_step` starts, so it can only finish if they run concurrently."""
    started = Event()
    awaited_fn = getattr(steps, awaited_step)
    blocked_fn = getattr(steps, blocked_step)

    def wait_then_run(*args):
        assert started.wait(300), f"{awaited_step} waits for {blocked_step}"
        return blocked_fn(*args)

    monkeypatch.setattr(
        steps, awaited_step, lambda *args: started.set() or awaited_fn(*args)
    )
    monkeypatch.setattr(steps, blocked_step, wait_then_run)


def test_scoring_does_not_wait_for_cross_validation(spark, small_dir, monkeypatch):
    block_until_step_starts(monkeypatch, "cross_validate", "_score")
    scored_df = queries.conversion_train_and_score(spark, small_dir, settings=FEW_TREES)
    assert scored_df.count() == read_table(spark, small_dir, "web_sessions").count()


def test_train_from_files_does_not_wait_for_session_preparation(
    spark, small_dir, tmp_path, monkeypatch
):
    training_dir, visits_dir, output = (
        str(tmp_path / name) for name in ("training", "visits", "output")
    )
    session_training_set(spark, small_dir, training_dir)
    append_csv(visits_df := read_table(spark, small_dir, "web_sessions"), visits_dir)
    block_until_step_starts(monkeypatch, "prepare_sessions", "fit_with_holdout")
    assert (
        train_from_files(spark, training_dir, visits_dir, output, FEW_TREES).count()
        == visits_df.count()
    )
