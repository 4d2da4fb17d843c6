"""Schemas, loading and key audits for the five retail tables normalised from the two wide extracts."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, length, lit, zeroifnull

from tablemill.functions.columns import quoted, translate_values
from tablemill.operators.frequencies import value_counts
from tablemill.operators.integrity import (
    find_foreign_key_orphans,
    find_primary_key_violations,
    filter_unique_key_rows,
)
from tablemill.operators.joins import lookup_join
from tablemill.parallel import run_together
from tablemill.sources.schemas import Schema, schema_to_ddl
from tablemill.sources.scratch import store
from tablemill.sources.versions import new_version


@dataclass(frozen=True)
class RetailTable:
    """A table definition with its source extract and schema. The first column is the primary key."""

    name: str
    extract: str
    columns: Schema

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))

    @property
    def text_limits(self) -> dict[str, int]:
        """The maximum length in characters of each ``varchar`` column."""
        matches = {
            name: re.fullmatch(r"varchar\((\d+)\)", data_type)
            for name, data_type in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    def candidates(self, extracts: Mapping[str, DataFrame]) -> DataFrame:
        """Select this table's columns from its extract, dropping duplicates and all-null rows."""
        any_not_null = reduce(or_, (col(name).isNotNull() for name in self.columns))
        return (
            extracts[self.extract].select(*self.columns).filter(any_not_null).distinct()
        )

    def fits(self) -> Column:
        """Return a predicate checking that all ``varchar`` values are within their limits, counting trailing spaces."""
        checks = [
            zeroifnull(length(name)) <= limit
            for name, limit in self.text_limits.items()
        ]
        return reduce(and_, checks, lit(True))


RETAIL_TABLES = (
    RetailTable(
        "transactions",
        "retail_transactions",
        {
            "transaction_id": "bigint",
            "product_id": "bigint",
            "customer_id": "bigint",
            "transaction_date": "date",
            "online_order": "boolean",
            "order_status": "varchar(20)",
        },
    ),
    RetailTable(
        "products",
        "retail_transactions",
        {
            "product_id": "bigint",
            "brand": "varchar(20)",
            "product_line": "varchar(20)",
            "product_class": "varchar(20)",
            "product_size": "varchar(20)",
            "list_price": "float",
            "standard_cost": "float",
        },
    ),
    RetailTable(
        "customers",
        "retail_customers",
        {
            "customer_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "gender": "string",
            "dob": "timestamp_ntz",
            "job_title": "string",
            "wealth_segment": "string",
            "deceased_indicator": "boolean",
            "owns_car": "boolean",
            "address": "string",
        },
    ),
    RetailTable(
        "jobs",
        "retail_customers",
        {"job_title": "varchar(50)", "job_industry_category": "varchar(20)"},
    ),
    RetailTable(
        "addresses",
        "retail_customers",
        {
            "address": "varchar(50)",
            "postcode": "int",
            "state": "varchar(20)",
            "country": "varchar(20)",
            "property_valuation": "int",
        },
    ),
)

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    ("transactions", "product_id", "products"),
    ("transactions", "customer_id", "customers"),
    ("customers", "job_title", "jobs"),
    ("customers", "address", "addresses"),
)


def normalize_retail(extracts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the valid rows that would be loaded into each table, without writing them."""
    return {
        table.name: table.candidates(extracts).filter(table.fits())
        for table in RETAIL_TABLES
    }


def create_retail_tables(
    spark: SparkSession, database: str, folder: str, suffix: str = ""
) -> dict[str, str]:
    """Create the five tables under ``folder``, or update the location of existing ones. Return their qualified names."""
    qualified_names = {
        table.name: f"{quoted(database)}.{table.name}{suffix}"
        for table in RETAIL_TABLES
    }
    for table in RETAIL_TABLES:
        name = qualified_names[table.name]
        location = _quote_sql_string(f"{folder}/{table.name}")
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
        else:
            spark.sql(
                f"CREATE TABLE {name} ({schema_to_ddl(table.columns)}) USING parquet LOCATION {location}"
            )
    return qualified_names


def load_retail_tables(
    spark: SparkSession, extracts: Mapping[str, DataFrame], database: str, path: str
) -> DataFrame:
    """Overwrite the five tables and report ``loaded_rows`` and ``rejected_rows`` for each.

    Rows that exceed a length limit are never truncated; they are quarantined as Parquet under ``rejected``, next to
    the table data. Valid rows are inserted through staging tables, and the target tables switch to the new files
    only after all five loads succeed.
    """

    def load_table(table: RetailTable) -> DataFrame:
        df = store(table.candidates(extracts))
        df.filter(table.fits()).write.insertInto(staging_tables[table.name])
        df.filter(~table.fits()).write.parquet(f"{folder}/rejected/{table.name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/rejected/{table.name}")

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {_quote_sql_string(path)}"
    )
    with new_version(spark, path) as folder:
        staging_tables = create_retail_tables(
            spark, database, folder, suffix=f"_staging_{uuid.uuid4().hex[:8]}"
        )
        rejected_dfs = run_together(
            spark, *[partial(load_table, table) for table in RETAIL_TABLES]
        )
    target_tables = create_retail_tables(spark, database, folder)
    for name in staging_tables.values():
        # The staging tables are external, so dropping them does not delete their files.
        spark.sql(f"DROP TABLE {name}")

    reports = [
        _build_load_report(name, spark.table(target_tables[name]), rejected)
        for name, rejected in zip(target_tables, rejected_dfs)
    ]
    return reduce(DataFrame.unionByName, reports)


def audit_text_lengths(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Report each value that exceeds its column's ``max_length``, with the number of ``rejected_rows`` containing it."""

    def find_length_violations(table: RetailTable) -> DataFrame:
        counts = value_counts(
            table.candidates(extracts).filter(~table.fits()), list(table.text_limits)
        )
        max_length = translate_values("column_name", table.text_limits)
        return counts.filter(length("value") > max_length).select(
            lit(table.name).alias("table_name"),
            "column_name",
            "value",
            max_length.alias("max_length"),
            col("rows").alias("rejected_rows"),
        )

    return reduce(
        DataFrame.unionByName,
        [find_length_violations(table) for table in RETAIL_TABLES if table.text_limits],
    )


def audit_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report null and duplicate primary keys in all five tables, with key values cast to strings."""
    reports = [
        find_primary_key_violations(tables[table.name], [table.key]).select(
            lit(table.name).alias("table_name"),
            "problem",
            coalesce(col(table.key).cast("string"), lit("")).alias("key_value"),
            "row_count",
        )
        for table in RETAIL_TABLES
    ]
    return reduce(DataFrame.unionByName, reports)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report orphaned values of all four foreign keys, cast to strings."""
    reports = [
        find_foreign_key_orphans(tables[child], tables[parent], [key]).select(
            lit(child).alias("child_table"),
            lit(key).alias("key_column"),
            col(key).cast("string").alias("key_value"),
            "row_count",
        )
        for child, key, parent in FOREIGN_KEYS
    ]
    return reduce(DataFrame.unionByName, reports)


def denormalize_retail(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join transactions to their product, customer, job and address, keeping one row per transaction.

    A parent row is joined only if its key is unique. Otherwise its columns, and those of its own parents, are null.
    """

    def join_parents(table_name: str, df: DataFrame) -> DataFrame:
        joined = df
        for child, key, parent in FOREIGN_KEYS:
            if child == table_name:
                parent_df = join_parents(
                    parent, filter_unique_key_rows(tables[parent], key)
                )
                joined = lookup_join(
                    joined, parent_df, [key], spread_by=df.columns, key_source=df
                )
        return joined

    return join_parents("transactions", tables["transactions"])


def _build_load_report(
    table_name: str, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    load_flags = loaded.select(lit(True).alias("loaded")).union(
        rejected.select(lit(False))
    )
    return load_flags.select(
        lit(table_name).alias("table_name"),
        count_if("loaded").alias("loaded_rows"),
        count_if(~col("loaded")).alias("rejected_rows"),
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
