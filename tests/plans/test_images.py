"""Tests for the image jobs: validation accuracy, splits, augmentation and output files."""

import logging
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tablemill.models.inference import load_model
from tablemill.models.training import TrainingSettings
from tablemill.plans.images import queries
from tablemill.plans.images.classification import (
    COLOUR_TASK,
    compute_learning_curves,
    split_images,
    train_best_checkpoint,
)
from tablemill.plans.images.deliveries import predict_arrays
from tablemill.sources.versions import list_committed_versions
from tests.functions.test_pixels import jitter_by_hand, rotate_by_hand
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    read_output_csv,
    read_output_report,
)


def validation_accuracy(rows):
    return np.mean(
        [row.prediction == row.label for row in rows if row.split == "validation"]
    )


def assert_submission_consistent(spark, rows, submission_path, prediction_col):
    assert all((row.prediction is None) == (row.split == "skipped") for row in rows)
    validation_counts = Counter(row.label for row in rows if row.split == "validation")
    for label, count in Counter(
        row.label for row in rows if row.split in ("train", "validation")
    ).items():
        assert abs(validation_counts[label] - count / 10) <= 0.5
    written = [
        (int(row["image_id"]), int(row[prediction_col]))
        for row in read_output_csv(spark, submission_path)
    ]
    assert_same_rows(
        written, [(row.image_id, row.prediction) for row in rows if row.split == "test"]
    )
    assert read_output_report(submission_path)["validation_accuracy"] == pytest.approx(
        validation_accuracy(rows)
    )


def test_grey_classifier_is_accurate_on_validation_split(spark, medium_dir, tmp_path):
    rows = queries.grey_image_classify(spark, medium_dir, str(tmp_path)).collect()
    _, labels = run_sql(medium_dir, "SELECT image_id, label FROM grey_images")
    assert_same_rows([(row.image_id, row.label) for row in rows], labels)
    assert_submission_consistent(spark, rows, tmp_path / "submission", "label")
    assert validation_accuracy(rows) > 0.8


def test_skips_corrupt_invalid_label_and_last_labelled_images(
    spark, awkward_dir, awkward_rows, tmp_path
):
    images = awkward_rows["grey_images"]
    last_labelled_id = max(
        image["image_id"] for image in images if image["label"] is not None
    )
    rows = sorted(
        queries.grey_image_classify(spark, awkward_dir, str(tmp_path)).collect()
    )
    assert_submission_consistent(spark, rows, tmp_path / "submission", "label")

    predictions = {}
    for image, row in zip(images, rows, strict=True):
        pixels = tuple(image.get(f"pixel{i}") for i in range(1, 785))
        is_valid = (
            None not in pixels
            and image["label"] in (None, *range(10))
            and image["image_id"] != last_labelled_id
        )
        assert (row.split != "skipped") == is_valid and (row.split == "test") == (
            is_valid and row.label is None
        )
        assert (
            not is_valid
            or predictions.setdefault(pixels, row.prediction) == row.prediction
        )


def test_colour_classifier_predicts_with_best_checkpoint(
    spark, medium_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tablemill"):
        rows = queries.colour_image_classify(spark, medium_dir, str(tmp_path)).collect()
    assert_submission_consistent(spark, rows, tmp_path / "submission", "Category")

    accuracies = [
        record.args[1] for record in caplog.records if record.msg.startswith("Saved")
    ]
    assert accuracies == sorted(set(accuracies)) and len(accuracies) == len(
        list_committed_versions(spark, str(tmp_path / "model"))
    )
    assert (
        validation_accuracy(rows) == pytest.approx(accuracies[-1])
        and accuracies[-1] > 0.7
    )

    predictions = {
        row.image_id: row.prediction for row in sorted(rows) if row.split != "skipped"
    }
    pixels = dict(run_sql(medium_dir, "SELECT image_id, pixels FROM colour_images")[1])
    (tmp_path / "new").mkdir()
    np.save(
        tmp_path / "new" / "images.npy",
        np.uint8([pixels[key] for key in predictions]).reshape(-1, 32, 32, 3),
    )
    (tmp_path / "template.csv").write_text(
        "Id,Category\n" + "".join(f"{key},0\n" for key in predictions)
    )
    submission_df = predict_arrays(
        spark,
        *(str(tmp_path / name) for name in ("model", "new", "template.csv", "filled")),
    )
    assert {
        int(row.Id): row.prediction for row in submission_df.collect()
    } == predictions


def test_colour_learning_curves_improve_and_materialize_pixels_once(
    spark, medium_dir, whole_plan
):
    curve_df = queries.colour_training_curve(spark, medium_dir)
    curve = {(row.epoch, row.split): row for row in curve_df.collect()}
    assert set(curve) == {
        (epoch, split) for epoch in range(1, 31) for split in ("train", "validation")
    }
    assert (
        0 < curve[30, "train"].loss < curve[1, "train"].loss
        and curve[30, "validation"].accuracy > 0.7
    )
    *materialized_plans, final_plan = whole_plan(curve_df).split("== Physical Plan ==")[
        1:
    ]
    assert (
        sum(
            "ArrowEvalPython" in plan and "verdicts" not in plan
            for plan in materialized_plans
        )
        == 1
    )
    assert "posexplode" in final_plan and not any(
        "explode" in plan for plan in materialized_plans
    )


def test_grey_learning_curves_improve(spark, medium_dir):
    curve = {
        (row.epoch, row.split): row
        for row in queries.image_training_curve(spark, medium_dir).collect()
    }
    assert set(curve) == {
        (epoch, split) for epoch in range(1, 21) for split in ("train", "validation")
    }
    split_sizes = {(row.split, row.images) for row in curve.values()}
    assert (
        sum(size for _, size in split_sizes)
        == queries.grey_image_pack(spark, medium_dir).filter("label >= 0").count()
    )
    assert (
        0 < curve[20, "train"].loss < curve[1, "train"].loss
        and curve[20, "validation"].accuracy > 0.8
    )


@pytest.mark.parametrize("count", [0, 3], ids=["no pictures", "no validation pictures"])
def test_training_handles_empty_splits(spark, tmp_path, count):
    task = replace(COLOUR_TASK, training=TrainingSettings(epochs=2, augment=True))
    rows = [(key, key, [key] * 3072) for key in range(count)]
    images_df = table(spark, rows, "image_id int, label int, pixels array<int>")
    split_df = split_images(images_df, task)
    curve = [
        (row.split, row.images, row.loss is None)
        for row in compute_learning_curves(split_df, task).collect()
    ]
    assert_same_rows(curve, [("train", count, not count), ("validation", 0, True)] * 2)
    assert train_best_checkpoint(split_df, task, str(tmp_path))(
        np.zeros((1, 32, 32, 3))
    ).shape == (1, 26)
    if count:
        assert load_model(spark, str(tmp_path)).epochs == 2
    else:
        with pytest.raises(ValueError, match="untrained"):
            load_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "by_hand", "neutral", "reach"),
    [
        (queries.image_rotate, rotate_by_hand, (0,), (30,)),
        (queries.image_colour_jitter, jitter_by_hand, (1, 0, False), (0.5, 0.3, 1)),
    ],
)
def test_augments_only_complete_labelled_images(
    spark, awkward_dir, awkward_rows, job, by_hand, neutral, reach
):
    originals = {
        image["image_id"]: image["pixels"]
        for image in awkward_rows["colour_images"][6:]
    }
    rows = job(spark, awkward_dir).collect()
    assert sorted(row.image_id for row in rows) == sorted(originals)
    for row in rows:
        params = row[2:-1]
        assert (params == neutral) == (row.label is None) and (
            np.abs(np.subtract(params, neutral)) <= reach
        ).all()
        expected = by_hand(np.reshape(originals[row.image_id], (32, 32, 3)), *params)
        assert np.abs(expected.ravel() - row.pixels).max() <= 0.501
    assert sorted(job(spark, awkward_dir).collect()) == sorted(rows)
    assert sorted(job(spark, awkward_dir, epoch=2).collect()) != sorted(rows)


def test_every_epoch_batches_all_labelled_images(spark, awkward_dir, awkward_rows):
    labelled_ids = [
        row["image_id"]
        for row in awkward_rows["grey_images"]
        if row["label"] is not None
    ]
    unlabelled_ids = [
        row["image_id"] for row in awkward_rows["grey_images"] if row["label"] is None
    ]
    rows = (
        queries.image_epoch_batches(spark, awkward_dir)
        .orderBy("batch", "slot")
        .collect()
    )
    assert [row.image_id for row in rows if row.epoch == 0] == unlabelled_ids
    for epoch in range(21):
        epoch_rows = [row for row in rows if row.epoch == epoch]
        assert sorted(row.image_id for row in epoch_rows) == (
            labelled_ids if epoch else unlabelled_ids
        )
        assert [row[2:] for row in epoch_rows] == [
            divmod(i, 16) for i in range(len(epoch_rows))
        ]
