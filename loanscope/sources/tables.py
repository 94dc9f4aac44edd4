"""Table locations and the plain readers."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table of a data folder.  Filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_loan_csv(spark: SparkSession, path: str, *, schema=None, **options) -> DataFrame:
    """Read loan CSV files with a header and inferred types, as the study does.

    Default quoting applies: no escape character and no multi-line records, so
    a doubled quote or a line break inside a field shifts the columns.  Pass
    ``escape='"'`` and ``multiLine=True`` to read such files correctly (a
    multi-line file cannot be split between tasks).  With ``schema`` the
    inference pass over the data is skipped, which matters on large inputs.
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def read_text_columns(spark: SparkSession, location: str, columns: tuple[str, ...]) -> DataFrame:
    """The named columns of CSV files with a header, as text; an empty field is null.

    Quoted fields may hold commas, doubled quotes and line breaks.  Other columns are ignored.  All files must have the
    same header.  A missing location or column is an error that names it."""
    try:
        rows = spark.read.options(header=True, enforceSchema=False, multiLine=True, escape='"').csv(location)
    except AnalysisException as err:
        raise FileNotFoundError(f"no CSV files found at {location}") from err
    if missing := [c for c in columns if c not in rows.columns]:
        raise ValueError(f"columns missing in {location}: {', '.join(missing)}")
    return rows.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in columns])
