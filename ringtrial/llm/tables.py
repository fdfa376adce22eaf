"""Reading tables, staging intermediate ones, and the shape of Arrow functions used by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringtrial.session import run_folder


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts.

    Spark's default of 10,000 rows per Arrow batch suits numbers; of whole
    texts it can be more than a worker's memory.  If the session has that
    default, it gets 500.
    """
    if spark.conf.get(ARROW_ROWS) == "10000":
        spark.conf.set(ARROW_ROWS, "500")
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in slices of few rows, so that a worker holds what it makes of few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    This cuts the lineage with files that outlive executors, and computes a
    table once that several later steps read.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
