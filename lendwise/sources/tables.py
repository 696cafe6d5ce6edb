"""Reading the raw input tables of a load folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the warehouse, each a Parquet table named after itself.
TOPIC_LOG = "topic_log"
STOCK_FILE = "stock_file"
CUSTOMER_FILE = "customer_file"
LEDGER_SNAPSHOT = "ledger_snapshot"
LANDING_FILES = "landing_files"
LOAN_PERIODS = "loan_periods"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
