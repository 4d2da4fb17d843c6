"""Analytical queries over the denormalised retail extracts, which have no enforced keys.

Transactions are deduplicated or pre-aggregated before they are joined to customers, so a skewed customer ID
contributes only a few rows to any join.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    isnan,
    least,
    lit,
    row_number,
    sequence,
)

from tablemill.functions.missing import nan_to_null
from tablemill.operators.duplicates import distinct_keys
from tablemill.operators.filters import filter_by_value, filter_in, sort_rows
from tablemill.operators.joins import SizedTable, lookup_join, repeat_rows
from tablemill.sources.scratch import materialize

CUSTOMER_KEY = "customer_id"
INDUSTRY_COLUMN = "job_industry_category"
NAME_COLUMNS = ("first_name", "last_name")


def brands_with_cost_above(transactions: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct brands sold with a standard cost strictly above the threshold."""
    cost = col("standard_cost")
    return distinct_keys(
        transactions.filter((cost > threshold) & ~isnan(cost)), ["brand"]
    )


def transactions_in_period(
    transactions: DataFrame, start: date, end: date, status: str | None = None
) -> DataFrame:
    """Return transactions from ``start`` to ``end`` inclusive, optionally filtered by order ``status``."""
    in_period = transactions.filter(col("transaction_date").between(start, end))
    return (
        in_period
        if status is None
        else filter_by_value(in_period, "order_status", status)
    )


def job_titles_by_prefix(
    customers: DataFrame, industries: Collection[str], prefix: str
) -> DataFrame:
    """Return the job title of each customer row in the given industries whose title starts with ``prefix``."""
    return (
        filter_in(customers, INDUSTRY_COLUMN, industries)
        .filter(col("job_title").startswith(prefix))
        .select("job_title")
    )


def brands_bought_in_industry(
    transactions: DataFrame, customers: DataFrame, industry: str
) -> DataFrame:
    """Return the brand for each row of the industry's customers left-joined to transactions, or null if unmatched."""
    customer_counts = (
        filter_by_value(customers, INDUSTRY_COLUMN, industry)
        .groupBy(CUSTOMER_KEY)
        .agg(count("*").alias("copies"))
    )
    purchase_counts = transactions.groupBy(CUSTOMER_KEY, "brand").agg(
        count("*").alias("purchases")
    )
    pair_count = F.sum(col("copies") * coalesce("purchases", lit(1))).alias("pairs")
    return repeat_rows(
        customer_counts.join(purchase_counts, CUSTOMER_KEY, "left")
        .groupBy("brand")
        .agg(pair_count),
        "pairs",
    )


def first_online_buyers(
    transactions: DataFrame, customers: DataFrame, brands: Collection[str], n: int
) -> DataFrame:
    """Left-join online orders of the given brands to customers and return the first ``n`` rows by order ID and name.

    An order with no matching customer yields one row with null names.
    """
    sort_columns = ["transaction_id", *NAME_COLUMNS]
    online_orders = filter_in(transactions, "brand", brands).filter("online_order")
    # Every order yields at least one joined row, so only the first n orders are needed.
    cutoff_id = (
        sort_rows(online_orders, ["transaction_id"], n=n)
        .agg(F.max("transaction_id"))
        .scalar()
    )
    first_orders = materialize(
        online_orders.filter(col("transaction_id") <= cutoff_id)
        .groupBy("transaction_id", CUSTOMER_KEY)
        .count()
    )

    # Likewise, only the first n names per customer are needed.
    name_counts = _count_buyer_names(first_orders, customers)
    name_window = Window.partitionBy(CUSTOMER_KEY).orderBy(
        [asc_nulls_last(column) for column in NAME_COLUMNS]
    )
    top_names = name_counts.withColumn(
        "position", row_number().over(name_window)
    ).filter(col("position") <= n)

    top_rows = sort_rows(
        first_orders.join(top_names, CUSTOMER_KEY, "left"), sort_columns, n=n
    )
    repeat_count = least(col("count") * coalesce("copies", lit(1)), lit(n))
    return sort_rows(
        top_rows.withColumn("copy", explode(sequence(lit(1), repeat_count))).select(
            sort_columns
        ),
        sort_columns,
        n=n,
    )


def customer_names_without_purchases(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the distinct names of customers with no transactions, following SQL ``NOT IN`` null semantics.

    A single transaction with a null customer ID makes the result empty. Spark's native ``NOT IN`` would broadcast
    all transactions, so this joins to the distinct buyers and checks for null IDs with a scalar subquery.
    """
    buyers = SizedTable.of(
        distinct_keys(transactions, [CUSTOMER_KEY]).withColumn("bought", lit(True))
    )
    # Null when there are no transactions, in which case every customer qualifies.
    no_null_ids = buyers.rows.agg(bool_and(col(CUSTOMER_KEY).isNotNull())).scalar()
    distinct_customers = distinct_keys(customers, [CUSTOMER_KEY, *NAME_COLUMNS])
    unmatched = lookup_join(
        distinct_customers, buyers, [CUSTOMER_KEY], spread_by=NAME_COLUMNS
    ).filter(col("bought").isNull())
    return distinct_keys(
        unmatched.filter(
            no_null_ids.isNull() | (no_null_ids & col(CUSTOMER_KEY).isNotNull())
        ),
        NAME_COLUMNS,
    )


def highest_cost_transactions(transactions: DataFrame) -> DataFrame:
    """Return all transactions tied for the highest standard cost."""
    return transactions.filter(
        col("standard_cost")
        == transactions.agg(F.max(nan_to_null("standard_cost"))).scalar()
    )


def buyer_names(
    transactions: DataFrame, customers: DataFrame, industries: Collection[str]
) -> DataFrame:
    """Return the distinct names of customers in the given industries with at least one transaction."""
    return distinct_keys(
        _count_buyer_names(
            transactions, filter_in(customers, INDUSTRY_COLUMN, industries)
        ),
        NAME_COLUMNS,
    )


def _count_buyer_names(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Count customer rows per ID and name as ``copies``, for customers with at least one transaction."""
    name_counts = customers.groupBy(CUSTOMER_KEY, *NAME_COLUMNS).agg(
        count("*").alias("copies")
    )
    return lookup_join(
        name_counts,
        distinct_keys(transactions, [CUSTOMER_KEY]),
        [CUSTOMER_KEY],
        spread_by=NAME_COLUMNS,
        how="inner",
    )
