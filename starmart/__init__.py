"""starmart: an e-commerce marketplace warehouse and its reports, on Spark.

Raw marketplace extracts (orders, items, payments, reviews, customers,
products, sellers, category names) are cleaned, modelled as a star schema
of one order-item fact and four dimensions, written as Parquet, exported
and loaded into catalog tables, checked with load diagnostics, and
reported on. Every step is a function from DataFrames to DataFrames.
"""

__version__ = "0.1.0"
