"""Projection to a column list or to a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def align_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Project to an ordered name list; absent names become untyped NULL
    columns. No casts."""
    present = set(df.columns)
    return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in columns])


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Order and cast to a declared schema: extra columns are dropped,
    missing ones added as typed NULL, and casts that cannot succeed give NULL
    instead of failing the job."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            source = df.schema[field.name].dataType
            col = F.col(field.name)
            cols.append((col if source == field.dataType else col.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
