"""Strict readers for the input feeds and size-checked access to small tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from askwell.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet set each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, (T.TimestampType, T.TimestampNTZType))
    return type(declared) is type(found)


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or differs."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, by_name[field.name]):
            problems.append(
                f"column {field.name} is {by_name[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_parquet(
    spark: SparkSession, path: str, schema: T.StructType, strict: bool = True
) -> DataFrame:
    """Scan Parquet files with a declared schema.

    With ``strict`` the stored schema (read from file footers only) is checked
    first, so a type change in the feed fails the job before any work is done
    instead of surfacing as nulls or a cast error mid-stage.
    """
    if strict:
        check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(
    spark: SparkSession, data_dir: str, name: str, strict: bool = True
) -> DataFrame:
    """Read one of the known input feeds from a data folder."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLES[name], strict)


def few_rows(df: DataFrame, most: int) -> list | None:
    """The rows of a small table, or None if it has more than ``most``."""
    rows = df.limit(most + 1).collect()
    return rows if len(rows) <= most else None
