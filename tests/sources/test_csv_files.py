"""Tests for CSV round trips, declared types and header-based column mapping. The malformed files are synthetic."""

import gzip
from datetime import date

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st

from tablemill.functions.missing import MISSING_TOKENS
from tablemill.operators.filters import MissingColumnsError
from tablemill.plans.resumes.queries import resume_features
from tablemill.sources import csv_files
from tablemill.sources.csv_files import CsvFormat
from tablemill.sources.tables import get_csv_format, read_csv_export, read_table
from tablemill.sources.uploads import (
    validate_headers,
    validate_uploads,
    read_valid_uploads,
)
from tests.support import assert_same_rows, table

TEXTS = st.none() | st.text(
    st.sampled_from(list("aя ,;\"'\\\n\r\t#\U0001f697")), max_size=6
)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(st.tuples(TEXTS, TEXTS), min_size=30, max_size=60), st.sampled_from(",;")
)
@example(
    [("a\r\nb", "\r"), ("x" * 200_000, " "), (None, None), ("a", "b"), ("", '""')], ";"
)
def test_arbitrary_strings_round_trip(spark, tmp_path, rows, separator):
    csv_format = CsvFormat(separator, missing_tokens=())
    csv_files.write_csv(
        table(spark, rows, "a string, b string"), str(tmp_path), csv_format
    )
    assert_same_rows(
        csv_files.read_csv_text(spark, str(tmp_path), csv_format).collect(), rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "web_sessions",
        "web_hits",
        "learner_log",
        "resumes",
        "exchange_rates",
        "grey_images",
    ],
)
def test_csv_export_matches_source_table(spark, awkward_dir, tmp_path, name):
    df = read_table(spark, awkward_dir, name)
    csv_files.write_csv(
        df.select(df.columns[::-1]), str(tmp_path / f"{name}.csv"), get_csv_format(name)
    )
    missing_tokens = get_csv_format(name).missing_tokens
    expected = [
        [None if value in missing_tokens or value != value else value for value in row]
        for row in df.collect()
    ]
    exported_df = read_table(spark, str(tmp_path), name)
    assert exported_df.dtypes == df.dtypes
    assert_same_rows(exported_df.collect(), expected)


def test_resumes_without_ids_get_surrogate_keys(spark, awkward_dir, tmp_path):
    for name in ("resumes", "exchange_rates"):
        df = read_table(spark, awkward_dir, name).replace("", "blank")
        df.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
        csv_files.write_csv(
            df.drop("resume_id"),
            str(tmp_path / "exports" / f"{name}.csv"),
            get_csv_format(name),
        )
    parquet_rows = resume_features(spark, str(tmp_path / "tables")).collect()
    csv_rows = resume_features(spark, str(tmp_path / "exports")).collect()
    assert_same_rows([row[1:] for row in csv_rows], [row[1:] for row in parquet_rows])
    assert len({row.resume_id for row in csv_rows}) == len(csv_rows)


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("tinyint", "128"),
        ("bigint", "1.5"),
        ("bigint", str(2**63)),
        ("float", "1e39"),
        ("boolean", "2"),
        ("date", "2023"),
    ],
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_value_invalid_for_declared_type_raises(spark, tmp_path, kind, text, ansi):
    (tmp_path / "data.csv").write_text(f"x\n{text}\n")
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(
        Exception, match=f"Column x is declared {kind} but holds: {text}"
    ):
        csv_files.read_csv_typed(session, str(tmp_path), {"x": kind}).collect()


def test_schema_inference_scans_all_rows_and_ignores_missing_tokens(spark, tmp_path):
    null_lines = [",".join([token] * 4) for token in MISSING_TOKENS]
    lines = [
        "whole,real,text,long",
        *["1,1,1,1"] * 2000,
        *null_lines,
        f"-2,2.5,a,{10**20}",
    ]
    (tmp_path / "data.csv").write_text("\n".join(lines))
    df = csv_files.read_csv(spark, str(tmp_path))
    assert_same_rows(
        df.distinct().collect(), [(1, 1.0, "1", 1.0), (-2, 2.5, "a", 1e20), (None,) * 4]
    )


def test_inferred_type_fits_all_values(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        f"a,b,c,d,e\n{2**63 - 1},{2**63},1e-3,1d,\n{-(2**63)},1,-Infinity,2,NA\n"
    )
    df = csv_files.read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
    ]
    assert df.collect() == [
        (2**63 - 1, 2.0**63, 0.001, "1d", None),
        (-(2**63), 1.0, float("-inf"), "2", None),
    ]


def test_verbatim_columns_preserve_decimal_like_ids(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        "client,share\n1234567890.1234567891,-0.0023076923076923078\n"
    )
    df = csv_files.read_csv(
        spark, str(tmp_path), csv_files.CsvFormat(verbatim=("client",))
    )
    assert df.collect() == [("1234567890.1234567891", -0.0023076923076923078)]


def test_columns_are_selected_by_name_not_position(spark, tmp_path):
    (tmp_path / "data.csv").write_text("a,b,c\n1,2,3\n")
    assert csv_files.read_csv_columns(spark, str(tmp_path), ["c", "a"]).collect() == [
        ("3", "1")
    ]
    with pytest.raises(MissingColumnsError, match="row_id"):
        read_csv_export(spark, str(tmp_path), "learner_log")


def test_mismatched_headers_within_export_raise(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_csv_text(spark, str(tmp_path)).collect()


SCHEMA = {"id": "int", "day": "date", "note": "string"}


def test_each_upload_is_parsed_using_its_own_header(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('id,day,note\n1,2023-01-02,"two\nlines"\n')
    (tmp_path / "odd name [1] 50%.csv").write_bytes(
        "\N{BYTE ORDER MARK}day,ID,id\r\nsoon,9,2\r\n".encode()
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b'"note",day,id\n"",,3\n'))
    (tmp_path / "refused.csv").write_text("Day,note\n2023-01-02,x\n")
    (tmp_path / "void.csv").write_text("")
    uploads = validate_headers(
        spark, sorted(map(str, tmp_path.iterdir())), ["id", "day"]
    )
    assert [upload.missing for upload in uploads] == [
        (),
        (),
        (),
        ("id", "day"),
        ("id", "day"),
    ]
    expected = [(1, date(2023, 1, 2), "two\nlines"), (2, None, None), (3, None, None)]
    assert_same_rows(read_valid_uploads(spark, uploads, SCHEMA).collect(), expected)


def test_upload_is_rejected_if_any_file_is_invalid(spark, tmp_path):
    for name, headers in {
        "good": ["id,day", "day,id"],
        "bad": ["id,day", "id,note"],
        "empty": [],
    }.items():
        (tmp_path / name).mkdir()
        for i, header in enumerate(headers):
            (tmp_path / name / f"{i}.csv").write_text(f'{header}\n"a\nb",c\n')
    results_df = validate_uploads(
        spark,
        {path.name: str(path) for path in tmp_path.iterdir()},
        SCHEMA,
        ["id", "day"],
    )
    expected = [
        ("good", True, "", 2),
        ("bad", False, "day", 0),
        ("empty", False, "id, day", 0),
    ]
    assert_same_rows(results_df.collect(), expected)
