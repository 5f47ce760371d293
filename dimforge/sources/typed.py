"""Reads under a declared schema, with rows lacking a required field set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def required_fields(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]


def typed_read(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` under ``schema`` (columns outside it are pruned from the scan).

    Readers accept a non-nullable declaration without enforcing it, so the
    required fields are checked by ``split_valid`` or ``strict``.
    """
    reader = spark.read.format(fmt).schema(_nullable(schema))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _nullable(schema: StructType) -> StructType:
    return StructType([f.__class__(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def missing_field(schema: StructType):
    """Column naming the first required field that is null (null when none is)."""
    expr = None
    for name in required_fields(schema):
        cond = F.col(name).isNull()
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def split_valid(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Rows with every required field, and the rejected rows with the failed field."""
    flagged = df.withColumn("_failed_field", missing_field(schema))
    valid = flagged.where(F.col("_failed_field").isNull()).drop("_failed_field")
    rejected = flagged.where(F.col("_failed_field").isNotNull()).withColumnRenamed("_failed_field", "failed_field")
    return valid, rejected


def strict(df: DataFrame, schema: StructType) -> DataFrame:
    """Fail the job on the first row lacking a required field."""
    failed = missing_field(schema)
    guard = F.when(failed.isNotNull(), F.raise_error(F.concat(F.lit("required field is null: "), failed)))
    return df.where(guard.isNull())


def csv_scan(spark: SparkSession, path: str, infer: bool = False, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header, as strings, with inferred types, or under ``schema`` (fail fast)."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
