"""The stored observation table: Parquet folder, catalog table or JDBC database.

Appends only add rows; a table that does not exist yet is created by the first
append, as the ingest job's database sink does.
"""

from __future__ import annotations

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendfeed.schemas import OBSERVATION_SCHEMA

_MISSING_CONDITIONS = {"PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"}
# SQL states for a table that does not exist: PostgreSQL, the SQL standard, Derby.
_MISSING_SQL_STATES = {"42P01", "42S02", "42X05"}


def _writer(df: DataFrame, fmt: str, options: dict[str, str] | None):
    return df.write.format(fmt).options(**(options or {}))


def append_table(
    df: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    table: str | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Append rows to a Parquet folder (``path``), a catalog ``table`` or a JDBC table
    (``fmt="jdbc"`` with url and dbtable in ``options``), creating it if absent."""
    writer = _writer(df, fmt, options).mode("append")
    if table is not None:
        writer.saveAsTable(table)
    elif path is not None:
        writer.save(path)
    else:
        writer.save()


def write_table(
    df: DataFrame,
    fmt: str = "parquet",
    path: str | None = None,
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace a table's contents (or, with dynamic partition overwrite set, only the
    partitions written)."""
    writer = _writer(df, fmt, options).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer.save(path)
    else:
        writer.save()


def _is_missing_table(error: Exception) -> bool:
    if isinstance(error, AnalysisException) and error.getCondition() in _MISSING_CONDITIONS:
        return True
    cause = error.java_exception if isinstance(error, Py4JJavaError) else None
    while cause is not None:
        if is_instance_of(SparkContext._gateway, cause, "java.sql.SQLException"):
            return cause.getSQLState() in _MISSING_SQL_STATES
        cause = cause.getCause()
    return False


def read_table(
    spark: SparkSession,
    fmt: str = "parquet",
    path: str | None = None,
    table: str | None = None,
    options: dict[str, str] | None = None,
    schema: StructType = OBSERVATION_SCHEMA,
) -> DataFrame:
    """Read the stored table's columns; a table not created yet reads as zero rows of
    ``schema``. Any other error propagates."""
    try:
        if table is not None:
            df = spark.table(table)
        else:
            reader = spark.read.format(fmt).options(**(options or {}))
            if fmt != "jdbc":
                reader = reader.schema(schema)
            df = reader.load(path) if path is not None else reader.load()
    except Exception as error:
        if _is_missing_table(error):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[df[field.name].cast(field.dataType).alias(field.name) for field in schema.fields])
