"""Jobs over ``retail_transactions`` and ``retail_customers``."""

import hashlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablemill.plans.retail import questions
from tablemill.plans.retail.schema import (
    audit_foreign_keys,
    audit_primary_keys,
    audit_text_lengths,
    denormalize_retail,
    load_retail_tables,
    normalize_retail,
)
from tablemill.sources.scratch import new_scratch_path
from tablemill.sources.tables import read_table

WIDE_COLUMNS = (
    "transaction_id",
    "product_id",
    "customer_id",
    "transaction_date",
    "online_order",
    "order_status",
    "brand",
    "list_price",
    "standard_cost",
    "first_name",
    "last_name",
    "job_title",
    "address",
    "job_industry_category",
    "postcode",
    "state",
)


def retail_schema_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and load the five typed tables, and return the loaded and rejected row counts for each.

    ``database`` defaults to a name derived from ``output``, so a rerun overwrites the same tables.
    """
    output = (output or new_scratch_path(spark, "retail")).rstrip("/")
    database = database or f"retail_{hashlib.sha256(output.encode()).hexdigest()[:12]}"
    return load_retail_tables(spark, _read_extracts(spark, data_dir), database, output)


def retail_overlong_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlong strings that cause rows to be rejected on load, so they can be fixed or their columns widened."""
    return audit_text_lengths(_read_extracts(spark, data_dir))


def retail_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key values in the five tables that are null or shared by multiple distinct rows."""
    return audit_primary_keys(normalize_retail(_read_extracts(spark, data_dir)))


def retail_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in the five tables that have no matching parent row."""
    return audit_foreign_keys(normalize_retail(_read_extracts(spark, data_dir)))


def retail_denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the five tables into one wide table with exactly one row per loaded transaction."""
    tables = {
        name: df.select([column for column in df.columns if column in WIDE_COLUMNS])
        for name, df in normalize_retail(_read_extracts(spark, data_dir)).items()
    }
    return denormalize_retail(tables).select(*WIDE_COLUMNS)


def brands_above_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands sold with a standard cost above 1,500."""
    return questions.brands_with_cost_above(_read_transactions(spark, data_dir), 1500)


def approved_transactions_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the approved transactions from 1 to 9 April 2017."""
    return questions.transactions_in_period(
        _read_transactions(spark, data_dir),
        date(2017, 4, 1),
        date(2017, 4, 9),
        status="Approved",
    )


def senior_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the senior job titles of customers in IT and financial services."""
    return questions.job_titles_by_prefix(
        _read_customers(spark, data_dir), ["IT", "Financial Services"], "Senior"
    )


def brands_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand of each purchase by a financial services customer, or null for customers with no purchases."""
    return questions.brands_bought_in_industry(
        _read_transactions(spark, data_dir),
        _read_customers(spark, data_dir),
        "Financial Services",
    )


def online_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten online buyers of Giant, Norco or Trek bicycles."""
    brands = ["Giant Bicycles", "Norco Bicycles", "Trek Bicycles"]
    return questions.first_online_buyers(
        _read_transactions(spark, data_dir),
        _read_customers(spark, data_dir),
        brands,
        n=10,
    )


def customers_without_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of customers with no transactions."""
    return questions.customer_names_without_purchases(
        _read_transactions(spark, data_dir), _read_customers(spark, data_dir)
    )


def buyers_of_costliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of IT customers with a purchase at the overall maximum standard cost."""
    max_cost_transactions = questions.highest_cost_transactions(
        _read_transactions(spark, data_dir)
    )
    return questions.buyer_names(
        max_cost_transactions, _read_customers(spark, data_dir), ["IT"]
    )


def buyers_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names of IT and health customers with a purchase between 7 and 17 July 2017."""
    purchases = questions.transactions_in_period(
        _read_transactions(spark, data_dir), date(2017, 7, 7), date(2017, 7, 17)
    )
    return questions.buyer_names(
        purchases, _read_customers(spark, data_dir), ["IT", "Health"]
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_transactions")


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_customers")


def _read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        "retail_transactions": _read_transactions(spark, data_dir),
        "retail_customers": _read_customers(spark, data_dir),
    }
