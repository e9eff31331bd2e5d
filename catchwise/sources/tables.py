"""Parquet readers with declared schemas.

`read_raw` returns a table exactly as stored (NaN kept, for audits).  `read`
also turns NaN into null in every double column, so that ordering and
comparisons treat a NaN coordinate or distance as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from catchwise.functions.columns import nan_to_null
from catchwise.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (one parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet") if "://" not in base_dir else f"{base_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, values unchanged."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column."""
    cols = [nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields]
    return df.select(*cols)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, NaN read as null."""
    return normalise_nan(read_raw(spark, base_dir, name))


class Tables:
    """Lazy accessor for the input tables of one folder: `Tables(spark, dir).receipt_lines`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read(self.spark, self.base_dir, name)
        raise AttributeError(name)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.base_dir, name)
