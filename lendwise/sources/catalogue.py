"""Warehouse tables under the names of databases in Spark's catalogue.

A catalogue may store names in lower case, so each database and table carries
its name as spelled in its description.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.sources.warehouse import Warehouse


def publish(wh: Warehouse, database: str, tables: list[str]) -> None:
    """Makes warehouse tables readable as ``database``.``table``.

    The database is created if it is absent.  A name that exists is pointed at
    the table's current version, so rows are replaced and never added.
    """
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT '{database}' LOCATION '{wh.path(database)}.db'")
    for table in tables:
        name = f"`{database}`.`{table}`"
        if spark.catalog.tableExists(name):
            if spark.table(name).schema == wh.read(table).schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{wh.location(table)}'")
                spark.catalog.refreshTable(name)
                continue
            spark.sql(f"DROP TABLE {name}")  # its files belong to the warehouse and stay
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{wh.location(table)}' COMMENT '{table}'")


def table_counts(spark: SparkSession, databases: list[str]) -> DataFrame:
    """One row per table that the catalogue lists for the databases: database_name, table_name, n_rows."""
    counts = []
    for database in databases:
        spelled = spark.catalog.getDatabase(database).description or database
        for table in spark.catalog.listTables(database):
            if not table.isTemporary:
                counts.append(spark.table(f"`{database}`.`{table.name}`").agg(F.count(F.lit(1)).alias("n_rows")).select(
                    F.lit(spelled).alias("database_name"), F.lit(table.description or table.name).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, counts)
