"""Read and write CSV files with a header row. Columns are matched by name, and strings round-trip unchanged."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from tablemill.functions.columns import as_column
from tablemill.functions.missing import MISSING_TOKENS, tokens_to_null
from tablemill.operators.filters import require_columns
from tablemill.operators.profiling import infer_narrowest_types, infer_text_column_kinds
from tablemill.operators.ranking import Ranking
from tablemill.sources.files import escape_glob
from tablemill.sources.schemas import Schema, schema_to_ddl
from tablemill.sources.scratch import materialize
from tablemill.sources.versions import resolve_current_version, new_version

# A nullValue that never occurs in the data lets Spark distinguish an empty field (null) from a quoted empty string.
_UNUSED_NULL_MARKER = "\x00null\x00"


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a CSV export.

    ``multi_line`` allows line breaks inside quoted fields. It makes files non-splittable, so disable it for
    exports without free text. ``headers`` maps column names to CSV headers; readers accept either.
    ``missing_tokens`` are read as null in all columns except those listed in ``verbatim``, such as ids.
    """

    separator: str = ","
    multi_line: bool = True
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    headers: Mapping[str, str] = field(default_factory=dict)
    verbatim: tuple[str, ...] = ()

    def reader_options(self) -> dict[str, object]:
        """Return batch and streaming reader options that preserve each field exactly as written."""
        base_options = {
            "header": True,
            "sep": self.separator,
            "multiLine": self.multi_line,
        }
        return {**base_options, "escape": '"', "nullValue": _UNUSED_NULL_MARKER}

    def interpret(self, raw_df: DataFrame) -> DataFrame:
        """Rename CSV headers to column names and replace missing-value tokens with null."""
        names_by_header = {header: name for name, header in self.headers.items()}
        renamed_df = raw_df.toDF(
            *[names_by_header.get(header, header) for header in raw_df.columns]
        )
        columns_to_clean = [
            name for name in renamed_df.columns if name not in self.verbatim
        ]
        return renamed_df.withColumns(
            {
                name: tokens_to_null(name, self.missing_tokens)
                for name in columns_to_clean
            }
        )


DEFAULT_FORMAT = CsvFormat()


def write_csv(
    df: DataFrame,
    path: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
    report: dict | None = None,
) -> str:
    """Write ``df`` as a new version of ``path``, superseding earlier versions. Return the version directory."""
    with new_version(df.sparkSession, path, report=report) as version_dir:
        append_csv(df, version_dir, csv_format)
    return version_dir


def append_csv(
    df: DataFrame, directory: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> None:
    """Append ``df`` to ``directory`` as one file per partition, each with a header."""
    df.withColumnsRenamed(dict(csv_format.headers)).write.options(
        header=True,
        sep=csv_format.separator,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(directory, mode="append")


def read_csv_text(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read a file, a directory or the current version of an output, with all columns as strings."""
    return csv_format.interpret(
        read_csv_fields(spark, [resolve_current_version(spark, path)], csv_format)
    )


def read_csv_with_row_numbers(
    spark: SparkSession,
    path: str,
    output_col: str,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read raw fields and add a zero-based row number in ``output_col``, ordered by file name, then position."""
    raw_df = read_csv_fields(spark, [resolve_current_version(spark, path)], csv_format)
    sort_key = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    keyed_df = materialize(
        raw_df.select(struct("*").alias("row"), sort_key.alias("origin"))
    )
    return (
        Ranking.sorted(keyed_df, ["origin"])
        .numbered()
        .select("row.*", col("place").alias(output_col))
    )


def read_csv_fields(
    spark: SparkSession,
    paths: Sequence[str],
    csv_format: CsvFormat,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read raw fields from files that share a header. A header mismatch fails the job unless ``header`` is given."""
    schema = schema_to_ddl(dict.fromkeys(header, "string")) if header else None
    patterns = [escape_glob(path) for path in paths]
    return spark.read.csv(
        patterns, schema, enforceSchema=bool(header), **csv_format.reader_options()
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: Schema,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read the columns in ``schema`` by name and cast them to their types. Malformed values fail the job."""
    return parse_columns(read_csv_text(spark, path, csv_format), schema)


def read_csv_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Read only the given columns of a wide export, as strings."""
    return read_csv_typed(spark, path, dict.fromkeys(columns, "string"), csv_format)


def read_csv(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Read an export, inferring each column's type as the narrowest of ``bigint``, ``double`` and ``string``.

    Inference scans all rows without sampling. Columns listed as ``verbatim``, such as numeric-looking ids, stay strings.
    """
    string_df = read_csv_text(spark, path, csv_format)
    column_types = infer_narrowest_types(string_df) | dict.fromkeys(
        csv_format.verbatim, "string"
    )
    return string_df.select(
        [
            as_column(name).cast(column_types[name]).alias(name)
            for name in string_df.columns
        ]
    )


def csv_column_info(
    spark: SparkSession, path: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Profile all rows of an export, returning each column's inferred type and its non-null and null counts."""
    return infer_text_column_kinds(read_csv_text(spark, path, csv_format))


def parse_columns(df: DataFrame, schema: Schema, strict: bool = True) -> DataFrame:
    """Cast string columns to ``schema``. Malformed values fail the job if ``strict``, and otherwise become null."""
    require_columns(df, schema)
    return df.select(
        [
            _parse_column(name, data_type, strict).alias(name)
            for name, data_type in schema.items()
        ]
    )


def _parse_column(name: str, data_type: str, strict: bool) -> Column:
    raw_col = as_column(name)
    if data_type == "string":
        return raw_col
    parsed_col = raw_col.try_cast(data_type)
    if data_type in ("float", "double"):
        # Reject values that overflow, which the cast would turn into infinity.
        parsed_col = when(
            (F.abs(parsed_col) != math.inf) | raw_col.rlike("(?i)inf"), parsed_col
        )
    elif data_type == "date":
        # Reject partial dates, which the cast would default to the first day of the year or month.
        parsed_col = when(raw_col.rlike(r"\d-\d+-\d"), parsed_col)
    if not strict:
        return parsed_col
    error_message = concat(
        lit(f"Column {name} is declared {data_type} but holds: "), raw_col
    )
    return when(raw_col.isNotNull(), coalesce(parsed_col, raise_error(error_message)))
