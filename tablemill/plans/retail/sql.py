"""Independent DuckDB reference queries for the retail jobs, used by the tests to verify the Spark results."""

BRANDS_ABOVE_COST = """
SELECT brand FROM retail_transactions WHERE NOT isnan(standard_cost) GROUP BY brand HAVING max(standard_cost) > 1500
"""

APPROVED_TRANSACTIONS_IN_PERIOD = """
SELECT * FROM retail_transactions
WHERE order_status = 'Approved' AND transaction_date >= DATE '2017-04-01' AND transaction_date <= DATE '2017-04-09'
"""

SENIOR_JOB_TITLES = """
SELECT job_title FROM retail_customers
WHERE job_industry_category IN ('IT', 'Financial Services') AND starts_with(job_title, 'Senior')
"""

BRANDS_BY_INDUSTRY = """
SELECT brand FROM retail_customers LEFT JOIN retail_transactions USING (customer_id)
WHERE job_industry_category = 'Financial Services'
"""

ONLINE_BUYERS = """
SELECT transaction_id, first_name, last_name FROM retail_transactions LEFT JOIN retail_customers USING (customer_id)
WHERE online_order AND brand IN ('Giant Bicycles', 'Norco Bicycles', 'Trek Bicycles')
ORDER BY 1, 2 NULLS LAST, 3 NULLS LAST LIMIT 10
"""

CUSTOMERS_WITHOUT_TRANSACTIONS = """
SELECT DISTINCT first_name, last_name FROM retail_customers ANTI JOIN retail_transactions USING (customer_id)
WHERE NOT EXISTS (FROM retail_transactions WHERE customer_id IS NULL)
"""

BUYERS_OF_COSTLIEST = """
WITH costliest AS (
    FROM retail_transactions WHERE NOT isnan(standard_cost) QUALIFY rank() OVER (ORDER BY standard_cost DESC) = 1
)
SELECT DISTINCT first_name, last_name FROM retail_customers SEMI JOIN costliest USING (customer_id)
WHERE job_industry_category = 'IT'
"""

BUYERS_IN_PERIOD = """
SELECT DISTINCT first_name, last_name FROM retail_customers JOIN retail_transactions USING (customer_id)
WHERE job_industry_category IN ('IT', 'Health')
  AND transaction_date >= DATE '2017-07-07' AND transaction_date <= DATE '2017-07-17'
"""

_NORMALIZED_TABLES_CTE = """
WITH all_transactions AS (
    SELECT DISTINCT transaction_id, product_id, customer_id, transaction_date, online_order, order_status,
           length(order_status) > 20 IS TRUE AS rejected
    FROM retail_transactions
),
all_products AS (
    SELECT DISTINCT product_id, brand, product_line, product_class, product_size, list_price, standard_cost,
           greatest(length(brand), length(product_line), length(product_class), length(product_size), 0) > 20
               AS rejected
    FROM retail_transactions
    WHERE coalesce(brand, product_line, product_class, product_size) IS NOT NULL
       OR coalesce(product_id, list_price, standard_cost) IS NOT NULL
),
all_customers AS (
    SELECT DISTINCT customer_id, first_name, last_name, gender, dob, job_title, wealth_segment, deceased_indicator,
           owns_car, address, false AS rejected
    FROM retail_customers
),
all_jobs AS (
    SELECT DISTINCT job_title, job_industry_category,
           (length(job_title) > 50 OR length(job_industry_category) > 20) IS TRUE AS rejected
    FROM retail_customers WHERE coalesce(job_title, job_industry_category) IS NOT NULL
),
all_addresses AS (
    SELECT DISTINCT address, postcode, state, country, property_valuation,
           (length(address) > 50 OR length(state) > 20 OR length(country) > 20) IS TRUE AS rejected
    FROM retail_customers
    WHERE coalesce(address, state, country) IS NOT NULL OR coalesce(postcode, property_valuation) IS NOT NULL
),
transactions AS (FROM all_transactions WHERE NOT rejected),
products AS (FROM all_products WHERE NOT rejected),
customers AS (FROM all_customers),
jobs AS (FROM all_jobs WHERE NOT rejected),
addresses AS (FROM all_addresses WHERE NOT rejected)
"""

_PRIMARY_KEYS = {
    "transactions": "transaction_id",
    "products": "product_id",
    "customers": "customer_id",
    "jobs": "job_title",
    "addresses": "address",
}

RETAIL_SCHEMA_LOAD = _NORMALIZED_TABLES_CTE + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) FILTER (NOT rejected) AS loaded_rows,
           count(*) FILTER (rejected) AS rejected_rows
    FROM all_{table}""" for table in _PRIMARY_KEYS)

RETAIL_OVERLONG_TEXTS = _NORMALIZED_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, column_name, value,
           CASE WHEN column_name IN ('job_title', 'address') THEN 50 ELSE 20 END AS max_length,
           count(*) AS rejected_rows
    FROM all_{table} UNPIVOT (value FOR column_name IN ({text_columns})) WHERE length(value) > max_length GROUP BY ALL"""
    for table, text_columns in {
        "transactions": "order_status",
        "products": "brand, product_line, product_class, product_size",
        "jobs": "job_title, job_industry_category",
        "addresses": "address, state, country",
    }.items()
)

RETAIL_KEY_VIOLATIONS = _NORMALIZED_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, CASE WHEN {key} IS NULL THEN 'null' ELSE 'duplicate' END AS problem,
           coalesce({key}::VARCHAR, '') AS key_value, count(*) AS row_count
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in _PRIMARY_KEYS.items()
)

RETAIL_ORPHAN_KEYS = _NORMALIZED_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{_PRIMARY_KEYS[parent]}' AS key_column, {_PRIMARY_KEYS[parent]}::VARCHAR AS key_value,
           count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({_PRIMARY_KEYS[parent]}) WHERE {_PRIMARY_KEYS[parent]} IS NOT NULL GROUP BY ALL"""
    for child, parents in (
        ("transactions", ("products", "customers")),
        ("customers", ("jobs", "addresses")),
    )
    for parent in parents
)

RETAIL_DENORMALIZE = f"""{_NORMALIZED_TABLES_CTE}
SELECT transaction_id, product_id, customer_id, transaction_date, online_order, order_status, brand, list_price,
       standard_cost, first_name, last_name, job_title, address, job_industry_category, postcode, state
FROM transactions
LEFT JOIN (FROM products QUALIFY count(*) OVER (PARTITION BY product_id) = 1) USING (product_id)
LEFT JOIN (FROM customers QUALIFY count(*) OVER (PARTITION BY customer_id) = 1) USING (customer_id)
LEFT JOIN (FROM jobs QUALIFY count(*) OVER (PARTITION BY job_title) = 1) USING (job_title)
LEFT JOIN (FROM addresses QUALIFY count(*) OVER (PARTITION BY address) = 1) USING (address)
"""
