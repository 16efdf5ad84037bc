"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str, schema=None, **options: str) -> DataFrame | None:
    """A Parquet folder, or None if nothing is there yet; any other failure is raised."""
    reader = spark.read.options(**options)
    try:
        return (reader.schema(schema) if schema is not None else reader).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.EVENT_LOG).parquet(table_path(data_dir, "event_log"))


def read_metadata_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(schemas.METADATA_LOG).parquet(table_path(data_dir, "metadata_log"))


def _file_system(spark: SparkSession, path: str):
    """The store that holds ``path``, and the path as it names it."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), located


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, located = _file_system(spark, path)
    return fs.exists(located) and fs.getFileStatus(located).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, located = _file_system(spark, path)
    return fs.exists(located)


def publish_folder(spark: SparkSession, staged: str, target: str) -> None:
    """Move a finished folder to where readers look, in one step on file systems that rename in one step."""
    fs, to = _file_system(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.rename(_file_system(spark, staged)[1], to):
        raise OSError(f"cannot move {staged} to {target}")


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_event_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream of Parquet files with the envelope schema.

    ``path`` is a folder of log files (files added later are picked up by
    later micro-batches) or a single file.
    """
    return _stream(spark, schemas.EVENT_LOG, path, max_files_per_trigger)


def read_metadata_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _stream(spark, schemas.METADATA_LOG, path, max_files_per_trigger)
