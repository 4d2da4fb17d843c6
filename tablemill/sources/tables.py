"""Read raw tables from a data directory, each stored as ``NAME.parquet`` or as a ``NAME.csv`` export."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tablemill.operators.filters import require_columns
from tablemill.sources import files
from tablemill.sources.csv_files import (
    DEFAULT_FORMAT,
    CsvFormat,
    parse_columns,
    read_csv_text,
)
from tablemill.sources.schemas import RESUME_HEADERS, TABLE_SCHEMAS, Schema
from tablemill.sources.scratch import store

# Exports without free text have one row per line, so Spark can split their files across tasks.
_CSV_FORMATS = {
    "web_sessions": CsvFormat(verbatim=("session_id",)),
    "web_hits": CsvFormat(verbatim=("session_id",)),
    "resumes": CsvFormat(separator=";", headers=RESUME_HEADERS),
    "learner_log": CsvFormat(multi_line=False, headers={"timestamp_ms": "timestamp"}),
    "exchange_rates": CsvFormat(
        multi_line=False, headers={"rate_date": "date", "close_price": "close"}
    ),
    "grey_images": CsvFormat(multi_line=False),
}

# Key columns that an export may omit. If so, a surrogate key is generated on read, increasing within each file.
_ROW_ORDER_KEYS = {"resumes": "resume_id", "grey_images": "image_id"}


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a raw table, or only ``columns``, with its declared schema. Either format can be a file or a directory.

    CSV exports are parsed once and materialized as Parquet, so later scans benefit from column pruning.
    """
    path = resolve_table_path(spark, data_dir, table_name)
    if path.endswith(".csv"):
        return store(_parse_csv_export(spark, path, table_name, columns))
    return _cast_to_schema(
        spark.read.parquet(files.escape_glob(path)),
        _get_declared_schema(table_name, columns),
    )


def resolve_table_path(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Return the table's path, preferring Parquet over CSV. Raise ``FileNotFoundError`` if neither exists."""
    parquet_path = f"{data_dir}/{table_name}.parquet"
    csv_path = f"{data_dir}/{table_name}.csv"
    for path in (parquet_path, csv_path):
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"Found neither {parquet_path} nor {csv_path}")


def read_csv_export(
    spark: SparkSession,
    path: str,
    table_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table's CSV export with its declared schema, matching columns by header."""
    df = _parse_csv_export(spark, path, table_name, columns)
    # Materialize so that generated keys stay stable across downstream reads.
    return store(df) if table_name in _ROW_ORDER_KEYS else df


def get_csv_format(table_name: str) -> CsvFormat:
    """Return the format of a table's CSV export."""
    return _CSV_FORMATS.get(table_name, DEFAULT_FORMAT)


def _parse_csv_export(
    spark: SparkSession, path: str, table_name: str, columns: Sequence[str] | None
) -> DataFrame:
    string_df = read_csv_text(spark, path, get_csv_format(table_name))
    key_col = _ROW_ORDER_KEYS.get(table_name)
    if key_col and key_col not in string_df.columns:
        string_df = string_df.withColumn(
            key_col, monotonically_increasing_id().cast("string")
        )
    return parse_columns(string_df, _get_declared_schema(table_name, columns))


def _get_declared_schema(table_name: str, columns: Sequence[str] | None) -> Schema:
    return {
        column: TABLE_SCHEMAS[table_name][column]
        for column in columns or TABLE_SCHEMAS[table_name]
    }


def _cast_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    if df.dtypes == list(schema.items()):
        return df
    return require_columns(df, schema).select(
        [df[name].cast(data_type) for name, data_type in schema.items()]
    )
