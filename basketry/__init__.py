"""basketry: e-commerce analytics on Spark DataFrames.

The library loads five raw shop tables (orders, customers, order lines,
products and reviews), coerces their dirty text into typed values and answers
sales, review, delivery, seller and customer questions as lazy DataFrames.
Every report is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst plans it and the same code runs on one
machine or a cluster.
"""

from basketry.sources.tables import ShopTables, load_tables

__all__ = ["ShopTables", "load_tables"]
