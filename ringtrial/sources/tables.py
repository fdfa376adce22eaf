"""Readers for the tables the jobs consume.

All readers take the folder or path as an argument.  Filters and column
lists passed in reach the Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from ..schemas import EXTRACT_RESULTS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: Sequence[str] | None = None,
               predicate: Column | str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Scan one table of a folder, optionally with a pushed-down predicate and projection."""
    path = table_path(tables_dir, name) if fmt == "parquet" else f"{tables_dir.rstrip('/')}/{name}"
    df = spark.read.format(fmt).load(path)
    if predicate is not None:
        df = df.where(predicate)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_reports(spark: SparkSession, tables_dir: str,
                 columns: Sequence[str] | None = None,
                 predicate: Column | str | None = None) -> DataFrame:
    """The report store: one row per stored write of a report."""
    return read_table(spark, tables_dir, "report_store", columns, predicate)


def read_text_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet export with every column forced to the given (text) schema."""
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offline result extract with an explicit all-text schema."""
    return read_text_table(spark, table_path(tables_dir, "extract_results"), EXTRACT_RESULTS_SCHEMA)


def read_csv(spark: SparkSession, path: str, *, encoding: str = "UTF-8",
             infer: bool = False, schema: T.StructType | None = None,
             header: bool = True) -> DataFrame:
    """CSV with a header: all text by default, or inferred types.

    For GBK or other legacy charsets set ``spark.sql.legacy.javaCharsets=true``.
    """
    reader = spark.read.option("header", str(header).lower()).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    return reader.csv(path)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: T.StructType) -> DataFrame:
    """Text lines split on ``sep`` into the named, typed columns of ``schema``."""
    return spark.read.schema(schema).option("sep", sep).option("header", "false").csv(path)


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, *,
              properties: dict[str, str] | None = None,
              custom_schema: str | None = None,
              partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a relational table, or a subquery when the text starts with SELECT.

    ``custom_schema`` gives the analysis types of the columns (for example
    ``"group_id BIGINT, lab_id BIGINT, item_id INT"``).  A partition column
    with bounds splits a large table over several parallel reads.
    """
    reader = spark.read.format("jdbc").option("url", url)
    if table_or_query.lstrip().lower().startswith("select"):
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def conform_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns named in ``schema`` to its types; other columns pass through."""
    types = {f.name.lower(): f.dataType for f in schema.fields}
    return df.select(*[
        df[c].cast(types[c.lower()]).alias(c.lower()) if c.lower() in types else df[c]
        for c in df.columns
    ])
