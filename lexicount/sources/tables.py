"""Read the Parquet tables a word-statistics job starts from."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Table ``name`` of ``folder``, optionally projected to ``columns``.

    Projecting here lets the Parquet scan read only those columns; filters
    written later still reach the scan through Catalyst.
    """
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


INPUT_PARTITIONS = "spark.lexicount.inputPartitions"


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt round-robin over as many partitions as the session asks for.

    Scans are left as they are unless ``spark.lexicount.inputPartitions`` is set.
    Set it when the input has fewer splits than the cluster has cores: one large
    gzip file, or Parquet files with a single row group.  Call it on a plain scan,
    before any shuffle.
    """
    partitions = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
