"""Read Parquet tables from a folder, where each table is a file or subfolder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cartorio.model.tables import RAW_RECORDS, Table, to_ddl
from cartorio.operators.parsing import rebalance_records
from cartorio.sources.files import stream_reader


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(to_ddl(table.columns)).parquet(
        f"{folder}/{table.name}.parquet"
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, folder, table) for table in tables]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records table and rebalance it for parsing."""
    return rebalance_records(read_table(spark, folder, RAW_RECORDS).drop("arrived_at"))


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    reader = stream_reader(spark, files_per_batch).schema(to_ddl(table.columns))
    # A glob pattern lets the path be either a single file or a folder.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")
