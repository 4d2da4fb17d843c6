"""Tests for the command-line interface."""

import pytest

from tablemill.cli import main
from tablemill.jobs import JOBS
from tablemill.plans.games.sql import TOURNAMENT_STANDINGS
from tablemill.sources.csv_files import append_csv
from tablemill.sources.tables import read_table
from tablemill.streaming.scoring import read_predictions
from tests.support import assert_matches_sql, assert_same_rows, read_output_csv


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_run_saves_result_as_parquet(spark, small_dir, tmp_path, capsys):
    main(
        ["run", "tournament_standings", "--data", small_dir, "--result", str(tmp_path)]
    )
    assert_matches_sql(
        spark.read.parquet(capsys.readouterr().out.strip()),
        small_dir,
        TOURNAMENT_STANDINGS,
    )
    with pytest.raises(SystemExit, match="writes no files"):
        main(
            [
                "run",
                "tournament_standings",
                "--data",
                small_dir,
                "--output",
                str(tmp_path),
            ]
        )


def test_max_rounds_option_limits_boosting_rounds(spark, small_dir, tmp_path, capsys):
    main(
        [
            "run",
            "conversion_boosting_rounds",
            "--data",
            small_dir,
            "--result",
            str(tmp_path),
            "--max-rounds",
            "2",
        ]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 2
    with pytest.raises(SystemExit, match="creates no tables"):
        main(
            [
                "run",
                "conversion_boosting_rounds",
                "--data",
                small_dir,
                "--database",
                "shop",
            ]
        )


def test_end_to_end_from_raw_tables_to_predictions(spark, small_dir, tmp_path):
    training_dir, visits_dir, model_dir, first_dir, second_dir, stream_dir = (
        str(tmp_path / name) for name in "abcdef"
    )
    raw_df = read_table(spark, small_dir, "web_sessions")
    append_csv(raw_df, visits_dir)
    main(["run", "session_training_set", "--data", small_dir, "--output", training_dir])
    score_args = [
        "score",
        "--visits",
        visits_dir,
        "--model",
        model_dir,
        "--predictions",
    ]
    main([*score_args, first_dir, "--training-set", training_dir, "--max-rounds", "2"])
    main([*score_args, second_dir])
    main(
        [
            "score-uploads",
            "--landing",
            visits_dir,
            "--model",
            model_dir,
            "--output",
            stream_dir,
        ]
    )

    trained, reloaded = (
        [row.values() for row in read_output_csv(spark, path)]
        for path in (first_dir, second_dir)
    )
    assert_same_rows(reloaded, trained)
    assert len(trained) == read_predictions(spark, stream_dir).count() == raw_df.count()
