"""Write counts as sorted ``key<TAB>count`` text files, and read them back.

The layout is the classic word-count output: one directory, part files
without header or quoting, each file sorted by the UTF-8 bytes of its keys,
plus a ``_SUCCESS`` marker.  An existing output directory is refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_lines(df: DataFrame, key: str, cnt_col: str = "cnt") -> DataFrame:
    """Column ``value`` holding ``key<TAB>count`` for every row, key written verbatim."""
    return df.select(F.concat_ws("\t", F.col(key), F.col(cnt_col).cast("string")).alias("value"))


def sort_within_shards(df: DataFrame, key: str) -> DataFrame:
    """Order the rows of every partition by ``key``, leaving rows in their partitions.

    Spark's string order is the order of UTF-8 bytes, so each output file comes
    out sorted as a byte-wise merge would expect.  A local sort per partition,
    no shuffle.
    """
    return df.sortWithinPartitions(key)


def refuse_existing(spark: SparkSession, *paths: str) -> None:
    """Fail before anything is written when one of the output folders exists."""
    for name in paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            raise FileExistsError(f"output folder {name} exists")


def write_counts_text(df: DataFrame, key: str, path: str, cnt_col: str = "cnt") -> None:
    """Write each partition of ``df`` as one file of ``key<TAB>count`` lines.

    Rows are sorted by ``key`` inside each partition (Spark's string order is
    UTF-8 byte order).  Refuses an existing ``path`` with ``PATH_ALREADY_EXISTS``.
    """
    ordered = sort_within_shards(df, key)
    count_lines(ordered, key, cnt_col).write.mode("errorifexists").text(path)


def write_single_file(df: DataFrame, key: str, path: str, cnt_col: str = "cnt") -> None:
    """The whole result in one key-ordered file.

    Meant for small results such as class counts; the final rows move to one
    task after the aggregation, never before it.
    """
    write_counts_text(df.repartition(1), key, path, cnt_col)


def write_hashed_shards(
    df: DataFrame, key: str, path: str, num_shards: int = 1, cnt_col: str = "cnt"
) -> None:
    """Key-ordered files whose keys are disjoint, placed by a hash of the key.

    Each key lands in exactly one of ``num_shards`` files; raise ``num_shards``
    for a large vocabulary, since one shard is written by one task.
    """
    if num_shards < 1:
        raise ValueError(f"num_shards must be at least 1, got {num_shards}")
    write_counts_text(df.repartition(num_shards, key), key, path, cnt_col)


def hashed_shard_sizes(df: DataFrame, key: str, num_shards: int, cnt_col: str = "cnt") -> DataFrame:
    """What :func:`write_hashed_shards` would put in each file: ``(shard, n_words, n_bytes)``.

    Spark places a row by its key's ``hash`` modulo the number of partitions.
    Shards without a key are listed with zeros.
    """
    line_bytes = F.octet_length(key) + F.octet_length(F.col(cnt_col).cast("string")) + 2
    shard = F.pmod(F.hash(key), F.lit(num_shards)).alias("shard")
    sizes = df.select(shard, line_bytes.cast("long").alias("size"))
    every = df.sparkSession.range(num_shards).select(
        F.col("id").cast("int").alias("shard"), F.lit(None).cast("long").alias("size"))
    return sizes.unionByName(every).groupBy("shard").agg(
        F.count("size").alias("n_words"), F.coalesce(F.sum("size"), F.lit(0)).alias("n_bytes"))


def write_routed_shards(
    df: DataFrame,
    key: str,
    path: str,
    shard_col: str = "shard",
    num_shards: int = 2,
    cnt_col: str = "cnt",
) -> None:
    """One key-ordered file per explicitly assigned shard.

    Rows go to the partition named by ``shard_col`` itself (not a hash of it),
    so file ``part-0000i`` holds exactly the rows of shard ``i``.  A shard with
    no rows writes no file.
    """
    routed = df.repartitionById(num_shards, F.col(shard_col))
    write_counts_text(routed, key, path, cnt_col)


def read_counts_text(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Read counts written by this module: ``(shard, key, cnt)``.

    ``shard`` is the part number in the file name.  Each line is split at its
    last tab, so a key may hold any character but LF and CR.
    """
    raw = spark.read.text(path)
    line = F.col("value")
    shard = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int")
    return raw.select(
        shard.alias("shard"),
        F.regexp_extract(line, r"(?s)^(.*)\t[^\t]*\z", 1).alias(key),
        F.substring_index(line, "\t", -1).cast("bigint").alias("cnt"),
    )


def read_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every part file under ``path``: ``(file, shard, pos, value)``.

    ``shard`` is the part number in the file name and ``pos`` the line's place
    in its file, counted from 0 in the order the file is read, so the rows
    describe the files exactly as written.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("int").alias("shard"),
        F.monotonically_increasing_id().alias("_read_order"),
        "value",
    )
    pos = F.row_number().over(Window.partitionBy("file").orderBy("_read_order")) - 1
    return raw.select("file", "shard", pos.cast("int").alias("pos"), "value")
