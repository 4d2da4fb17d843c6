"""Retail jobs: a normalized five-table schema, primary and foreign key audits, and customer and brand queries."""
