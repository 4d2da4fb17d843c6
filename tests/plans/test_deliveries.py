"""Tests for the ingestion and prediction jobs that read NumPy array files."""

import numpy as np
import pytest

from tablemill.cli import main
from tablemill.models.inference import LinearModel, persist_model
from tablemill.plans.images.deliveries import ingest_arrays, predict_arrays
from tablemill.plans.images.queries import image_normalize
from tests.support import assert_same_rows, get_current_version_dir, read_output_csv

IMAGES = np.random.default_rng(0).integers(0, 256, (12, 32, 32, 3), dtype=np.uint8)
MODEL = LinearModel(np.random.default_rng(1).integers(-9, 9, (3072, 26)))


def save_arrays(directory, arrays):
    directory.mkdir()
    for name, array in arrays.items():
        np.save(directory / name, array)
    return str(directory)


@pytest.mark.parametrize(
    "cuts",
    [{"": (0, 9)}, {"-b": (2, 9), "-a": (0, 2), "-ab": (2, 2)}],
    ids=["whole", "cut"],
)
def test_ingest_arrays_writes_table_readable_by_downstream_jobs(spark, tmp_path, cuts):
    arrays = {"images_sub.npy": IMAGES[9:]}
    for suffix, bounds in cuts.items():
        arrays |= {
            f"images{suffix}.npy": IMAGES[slice(*bounds)],
            f"labels{suffix}.npy": np.arange(*bounds) % 4,
        }
    df = ingest_arrays(
        spark, save_arrays(tmp_path / "arrays", arrays), str(tmp_path / "table")
    )
    metadata_rows = [("train", index, index % 4) for index in range(9)] + [
        ("test", index, None) for index in range(3)
    ]
    expected = [
        (*metadata, 32, 32, 3, image.ravel().tolist())
        for metadata, image in zip(metadata_rows, IMAGES)
    ]
    assert_same_rows(df.drop("image_id").collect(), expected)
    assert (
        image_normalize(spark, str(get_current_version_dir(tmp_path / "table")))
        .select("image_id")
        .distinct()
        .count()
        == 12
    )


def test_predictions_are_matched_to_template_rows_by_position(
    spark, at_scale, tmp_path
):
    model_path, template_dir, output = (
        str(tmp_path / name) for name in ("model", "template", "filled")
    )
    persist_model(spark, MODEL, model_path)
    arrays_dir = save_arrays(
        tmp_path / "arrays", {"images_2.npy": IMAGES[5:], "images_1.npy": IMAGES[:5]}
    )
    ids = ["NA", *map(str, range(99, 88, -1))]
    (tmp_path / "template").mkdir()
    for name, file_ids in {"b.csv": ids[8:], "a.csv": ids[:8]}.items():
        (tmp_path / "template" / name).write_text(
            "Id,Category\n" + "".join(f"{row_id},0\n" for row_id in file_ids)
        )
    main(
        [
            "predict-pictures",
            "--model",
            model_path,
            "--arrays",
            arrays_dir,
            "--template",
            template_dir,
            "--output",
            output,
        ]
    )
    expected = [
        {"Id": row_id, "Category": str(prediction)}
        for row_id, prediction in zip(ids, MODEL(IMAGES).argmax(axis=1))
    ]
    assert read_output_csv(spark, output) == expected

    with pytest.raises(ValueError, match="12 pictures but 8 template rows"):
        predict_arrays(spark, model_path, arrays_dir, f"{template_dir}/a.csv", output)
    with pytest.raises(ValueError, match="not of Shape"):
        predict_arrays(
            spark,
            model_path,
            save_arrays(tmp_path / "grey", {"images.npy": IMAGES[..., 0]}),
            template_dir,
            output,
        )
    with pytest.raises(FileNotFoundError):
        predict_arrays(spark, output, arrays_dir, template_dir, output)
