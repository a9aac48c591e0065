"""Typed scans of the stored tables.

Every table is read with its declared schema, so no schema is inferred from
data and a column missing from the files comes back typed (null, or the
declared default through ``load_table``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frontdesk.schema import DEFAULTS, schema_of


def table_path(data_dir: str, name: str) -> str:
    """Where a table lives in a data folder: ``<dir>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored table with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(data_dir, name))


def load_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed scan that fills the declared default for every column the files lack.

    Present values pass through unchanged, nulls included; missing columns
    without a declared default are null.  Repeated rows are kept.
    """
    declared = schema_of(name)
    present = {f.name for f in spark.read.parquet(path).schema.fields}
    df = spark.read.schema(declared).parquet(path)
    defaults = DEFAULTS.get(name, {})
    cols = []
    for f in declared.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)
