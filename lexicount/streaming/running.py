"""Running word statistics over arriving data, with Structured Streaming.

A running query is a streaming aggregation (Spark keeps the per-key totals in
its state store, checkpointed with the query's progress) whose changed rows
are written after every micro-batch to a changelog folder: ``batch_id=N/``
holds the keys updated by batch ``N`` with their new totals.  A batch replayed
after a failure overwrites its own folder, so every row counts exactly once
across stops and restarts, and :func:`read_running_totals` takes the latest
value of each key.  The state grows with the number of distinct keys (the
vocabulary for word counts); :func:`lexicount.build_session` keeps it in the
RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexicount import operators as ops
from lexicount.functions import utc_hour
from lexicount.sources.text import direct_lines, fixed_folder, qualified_uri, replace_invalid_bytes

# A file's age never keeps it from being read.
ANY_AGE = "36500d"


def word_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Running occurrences of every raw word: ``(word, cnt)``."""
    return ops.word_count(lines, text_col)


def length_class_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Running word occurrences per length class: ``(category, cnt)``."""
    return ops.count_by_length(lines, text_col)


def first_char_counts(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Running vowel- and consonant-initial word occurrences: ``(category, cnt)``."""
    return ops.count_by_first_char(lines, text_col)


def routed_length_counts(lines: DataFrame, text_col: str = "text", num_shards: int = 2) -> DataFrame:
    """Running length-class counts with their fixed shard: ``(shard, category, cnt)``."""
    return ops.count_by_length_partitioned(lines, text_col, num_shards)


# Hourly word counts over a ``text_lines`` view: what the running hourly count
# holds once every line has arrived, late ones included.
HOURLY_WORD_COUNTS_SQL = r"""
SELECT time_bucket(INTERVAL '1 hour', written_at) AS hour, word, count(*) AS cnt
FROM (SELECT written_at, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
      FROM text_lines WHERE written_at IS NOT NULL)
GROUP BY 1, 2
"""


def hourly_word_counts(
    lines: DataFrame, text_col: str = "text", time_col: str = "written_at"
) -> DataFrame:
    """Running word counts per UTC hour of writing: ``(hour, word, cnt)``.

    A line counts in its own hour however late it arrives, so every hour's
    state is kept for good; lines without a write time are left out.
    """
    timed = lines.where(F.col(time_col).isNotNull())
    stamped = timed.select(utc_hour(time_col).alias("hour"), text_col)
    return ops.word_count(stamped, text_col, by=["hour"])


def hourly_word_counts_watermarked(
    lines: DataFrame,
    lateness: str = "2 hours",
    text_col: str = "text",
    time_col: str = "written_at",
) -> DataFrame:
    """Word counts per UTC hour that close once the stream has moved ``lateness`` past the hour.

    The watermark trails the latest write time seen by ``lateness``; an hour
    whose end falls behind it is final, its state is dropped, and lines for it
    that arrive later are ignored.  Memory stays bounded by the open hours.
    Returns ``(hour, word, cnt)``.
    """
    timed = lines.where(F.col(time_col).isNotNull()).withWatermark(time_col, lateness)
    tokens = ops.tokenize(timed, text_col, keep=[time_col])
    hourly = tokens.groupBy(F.window(time_col, "1 hour"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return hourly.select(F.col("window.start").alias("hour"), "word", "cnt")


def merged_counts(partials: DataFrame, key: str = "word", cnt_col: str = "cnt") -> DataFrame:
    """Running totals of already-made partial counts: ``(key, cnt)``."""
    return ops.merge_counts(partials, key, cnt_col)


def start_changelog(
    running: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str | None = None,
    output_mode: str = "update",
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start writing a running aggregation's changed rows to ``sink_dir``, batch by batch.

    ``checkpoint_dir`` keeps the source offsets and the aggregation state, so a
    restarted query resumes where it stopped.  With ``available_now`` the query
    processes what has arrived and stops; otherwise it runs every
    ``processing_time`` until stopped.

    ``state_partitions`` sets how many partitions hold the aggregation state
    (by default ``spark.sql.shuffle.partitions``).  It is fixed when the
    checkpoint is first written and kept on every restart, so size it for the
    largest state the query will reach: every micro-batch visits every state
    partition.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir.rstrip('/')}/batch_id={batch_id}")

    writer = (
        running.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    # The query plans on its own copy of the session's settings, taken when it
    # starts, so the setting only needs to hold while it starts.
    spark = running.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _latest(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A batch holds a key once, so all values come from the same row.  One aggregate for
    # each lets Spark hash the rows; it would have to sort them to keep whole structs.
    values = [c for c in log.columns if c not in set(keys) | {"batch_id"}]
    return log.groupBy(*keys).agg(
        *[F.max_by(c, "batch_id").alias(c) for c in values], F.max("batch_id").alias("batch_id"))


def _finished_batches(
    spark: SparkSession, sink_dir: str, snapshot_dir: str | None
) -> DataFrame:
    """The snapshot's rows and those of the finished batches after it, up to the first unfinished one.

    Folders that the snapshot covers are not even listed.
    """
    snapshot = spark.read.parquet(snapshot_dir) if snapshot_dir is not None else None
    covered = snapshot.agg(F.max("batch_id")).first()[0] if snapshot is not None else None
    first = batch = 0 if covered is None else covered + 1
    sink = sink_dir.rstrip("/")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(sink).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while fs.exists(path(f"{sink}/batch_id={batch}/_SUCCESS")):
        batch += 1
    if batch == first and snapshot is not None:
        return snapshot
    if batch == first:
        raise FileNotFoundError(f"{sink} holds no finished batch")
    folders = [f"{sink}/batch_id={number}" for number in range(first, batch)]
    log = spark.read.option("basePath", sink).parquet(*folders)
    return log if snapshot is None else snapshot.unionByName(log)


def read_running_totals(
    spark: SparkSession,
    sink_dir: str,
    keys: Sequence[str],
    snapshot_dir: str | None = None,
) -> DataFrame:
    """The latest published value of every key in a changelog folder.

    For each key, the row of the highest batch that updated it.  One shuffle
    by key.  With ``snapshot_dir`` (written by :func:`write_snapshot`), only the
    batches after the snapshot are listed and read, so the cost stays bounded
    however long the query has run.  A batch still being written is left out.
    """
    return _latest(_finished_batches(spark, sink_dir, snapshot_dir), keys).drop("batch_id")


def write_snapshot(
    spark: SparkSession,
    sink_dir: str,
    keys: Sequence[str],
    snapshot_dir: str,
    previous_snapshot: str | None = None,
) -> None:
    """Write the latest value of every key, with the batch it came from, to a new folder.

    Pass the last snapshot as ``previous_snapshot`` so that only newer
    batches are read.  The changelog itself is left untouched; batches up to
    the snapshot's highest ``batch_id`` need not be read again.
    """
    log = _finished_batches(spark, sink_dir, previous_snapshot)
    _latest(log, keys).write.mode("errorifexists").parquet(snapshot_dir)


def text_lines_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def text_file_lines_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the lines of text files as they appear in ``path``: ``(text)``.

    Each file is read once, in order of modification time, with the same rules
    as the batch reader (line ends, byte order mark, compression, hidden names,
    U+FFFD for bad bytes).  The checkpoint lists the files already read, so a
    restart skips them.  Files are read however old they are, so Spark remembers
    the name of every file it has read.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, levels = fixed_folder(path)
    lines = direct_lines(reader.text(path), qualified_uri(spark, folder), levels)
    return lines.select(replace_invalid_bytes("value").alias("text"))
