"""Find the output folders of earlier word-count runs, and read their lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.sources.text import qualified_uri, relative_path, replace_invalid_bytes


class RunFolder(NamedTuple):
    """A run's output folder: its name, whether it has a success marker, and its number of output files."""

    run: str
    finished: bool
    n_files: int


def hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def run_folders(spark: SparkSession, root: str) -> list[RunFolder]:
    """The folders directly in ``root`` that are not hidden, by name.

    Only file names are listed, as Spark does before every scan.  Output files
    are the files directly in a run's folder that are not hidden, empty ones included.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = []
    for folder in fs.listStatus(path):
        if folder.isDirectory() and not hidden(folder.getPath().getName()):
            files = [f.getPath().getName() for f in fs.listStatus(folder.getPath()) if f.isFile()]
            runs.append(RunFolder(folder.getPath().getName(), "_SUCCESS" in files, sum(not hidden(f) for f in files)))
    return sorted(runs)


def read_run_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the output files of every run below ``root``: ``(run, path, split, line)``.

    ``path`` is relative to ``root``.  ``split`` is the byte at which the part of the
    file starts that one task reads; lines come in order within it.  Lines end at LF
    only, so a trailing CR stays in the line.  Each byte outside a valid UTF-8
    sequence becomes U+FFFD.  The text reader drops a byte order mark at the very
    start of a file.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    path = relative_path(F.col("_metadata.file_path"), qualified_uri(spark, root))
    parts = F.split("path", "/")
    return (
        raw.select(path.alias("path"), F.col("_metadata.file_block_start").alias("split"),
                   replace_invalid_bytes("value").alias("line"))
        .where((F.size(parts) == 2) & ~F.exists(parts, lambda part: part.rlike("^[_.]")))
        .select(F.substring_index("path", "/", 1).alias("run"), "path", "split", "line"))
