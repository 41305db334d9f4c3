"""Queries that export raw tables to staged files and read them back as typed tables."""

from pyspark.sql import DataFrame, SparkSession

from labor_signals.sources import files
from labor_signals.sources.tables import HEADLINES, LAYOFFS, Table, read_table
from labor_signals.storage.folders import new_scratch_path


def scan_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the layoff events as JSON arrays and read them back with the declared schema."""
    events_df = _rows_to_stage(spark, data_dir, LAYOFFS)
    staging_path = new_scratch_path(spark, "json")
    files.write_json_arrays(events_df, staging_path)
    return files.read_json_arrays(spark, staging_path, events_df.schema)


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the headlines as quoted CSV files and read them back with the declared schema."""
    headlines_df = _rows_to_stage(spark, data_dir, HEADLINES)
    staging_path = new_scratch_path(spark, "csv")
    files.write_csv(headlines_df, staging_path)
    return files.read_csv(spark, staging_path, headlines_df.schema)


def _rows_to_stage(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the table's data columns, repartitioning if there are too few partitions.

    Each staged file is read by a single task, so even small tables are written as several files.
    """
    df = read_table(spark, data_dir, table).select(table.data_columns)
    min_partitions = max(spark.sparkContext.defaultParallelism, 2)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )
