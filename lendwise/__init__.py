"""lendwise: a PySpark warehouse for library lending.

Raw topic records (loans, returns, ratings, new customers), the stock and
customer files and a persisted loan ledger are decoded, cleaned, paired and
shaped into core tables and a loan star schema with reports on availability,
geography and popularity.  Every operator is a DataFrame -> DataFrame or
Column -> Column function, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
