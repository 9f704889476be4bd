"""Catalog tables of delimited text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_create(spark: SparkSession, name: str, ddl: str, sep: str = ",", location: str | None = None) -> None:
    """Create a delimited-text catalog table unless one of that name exists.

    Fields are stored and read as written: no quote or escape character,
    no trimming of surrounding spaces (the CSV writer trims by default), and rows end at line feeds alone.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING csv "
        f"OPTIONS (sep '{sep}', lineSep '\\n', quote '', escape '', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'){loc}"
    )


def table_load_overwrite(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Replace every row of catalog table ``name`` with ``rows`` and read it back.

    Loading the same rows twice gives the same table as loading them once.
    """
    columns = spark.table(name).columns
    rows.select(*columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)
