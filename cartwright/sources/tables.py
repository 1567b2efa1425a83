"""Reading warehouse tables: from one data folder, or by name from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``.

    Parquet keeps projection and filter push-down: later selects and filters
    reach the scan as ``ReadSchema`` and ``PushedFilters``.
    """
    return spark.read.parquet(table_path(data_dir, name))


def save_catalog_table(df: DataFrame, name: str, path: str, file_format: str = "orc") -> None:
    """Register ``df`` as the catalog table ``name``, with its files in a new folder ``path``."""
    df.write.format(file_format).mode("errorifexists").option("path", path).saveAsTable(name)


def read_catalog_table(spark: SparkSession, name: str, file_format: str = "orc") -> DataFrame:
    """The catalog table ``name``, which must be kept in ``file_format``."""
    provider = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Provider'").first()
    if provider is not None and provider["data_type"].lower() != file_format:
        raise ValueError(f"table {name} is kept as {provider['data_type']}, not {file_format}")
    return spark.read.format(file_format).table(name)
