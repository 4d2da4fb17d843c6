"""Validate and read uploaded CSV files, which may differ in column order or have missing columns."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tablemill.operators.filters import MissingColumnsError, missing_columns
from tablemill.sources import files
from tablemill.sources.csv_files import (
    DEFAULT_FORMAT,
    CsvFormat,
    parse_columns,
    read_csv_fields,
)
from tablemill.sources.schemas import Schema
from tablemill.sources.versions import resolve_current_version

_HEADER_READER_THREADS = 16


@dataclass(frozen=True)
class UploadedFile:
    """An uploaded file's path, header and missing required columns."""

    path: str
    header: tuple[str, ...]
    missing: tuple[str, ...]


def validate_headers(
    spark: SparkSession,
    paths: Sequence[str],
    required_columns: Sequence[str],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> list[UploadedFile]:
    """Validate each file's header line, regardless of file name. Column names must match exactly, in any order."""

    def validate_header(path: str) -> UploadedFile:
        line = files.read_first_line(spark, path).removeprefix("\N{BYTE ORDER MARK}")
        try:
            header = tuple(next(csv.reader([line], delimiter=csv_format.separator)))
        except csv.Error:
            header = ()
        return UploadedFile(
            path, header, tuple(missing_columns(header, required_columns))
        )

    with ThreadPoolExecutor(_HEADER_READER_THREADS) as pool:
        return list(pool.map(validate_header, paths))


def read_uploads(
    spark: SparkSession,
    path: str,
    schema: Schema,
    required_columns: Sequence[str],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read all files at ``path`` with ``read_valid_uploads``. Raise if any file is missing a required column."""
    uploads = validate_headers(
        spark,
        files.list_data_files(spark, resolve_current_version(spark, path)),
        required_columns,
        csv_format,
    )
    if not uploads:
        raise FileNotFoundError(f"There are no files at {path}")
    for upload in uploads:
        if upload.missing:
            error = MissingColumnsError(upload.missing)
            error.add_note(f"In the file {upload.path}")
            raise error
    return read_valid_uploads(spark, uploads, schema, csv_format)


def read_valid_uploads(
    spark: SparkSession,
    uploads: Sequence[UploadedFile],
    schema: Schema,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read the files that have all required columns. Missing optional columns and malformed values become null."""
    paths_by_header = defaultdict(list)
    for upload in uploads:
        if not upload.missing:
            paths_by_header[upload.header].append(upload.path)

    dfs = [
        spark.range(0).select([lit(None).cast("string").alias(name) for name in schema])
    ]
    for header, paths in paths_by_header.items():
        # Read fields by position, since a header may contain duplicate names or names that differ only in case.
        raw_df = read_csv_fields(
            spark, paths, csv_format, [f"field_{i}" for i in range(len(header))]
        )
        dfs.append(
            raw_df.select(
                [
                    raw_df[header.index(name)].alias(name)
                    for name in schema
                    if name in header
                ]
            )
        )
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return parse_columns(csv_format.interpret(combined_df), schema, strict=False)


def validate_uploads(
    spark: SparkSession,
    upload_dirs: Mapping[str, str],
    schema: Schema,
    required_columns: Sequence[str],
) -> DataFrame:
    """Return one validation result per named directory of CSV files, with its missing columns and accepted row count.

    Data rows of rejected uploads are never read.
    """
    result_dfs = []
    for name, upload_dir in upload_dirs.items():
        uploads = validate_headers(
            spark, files.list_data_files(spark, upload_dir), required_columns
        )
        missing = [
            column
            for column in required_columns
            if not uploads or any(column in file.missing for file in uploads)
        ]
        result_dfs.append(
            read_valid_uploads(spark, [] if missing else uploads, schema).select(
                lit(name).alias("upload"),
                lit(not missing).alias("accepted"),
                lit(", ".join(missing)).alias("missing_columns"),
                count("*").alias("accepted_rows"),
            )
        )
    return reduce(DataFrame.unionByName, result_dfs)
