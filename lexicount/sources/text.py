"""Read directories of plain and compressed text files into one row per line."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified_uri(spark: SparkSession, path: str) -> str:
    """``path`` fully qualified by its Hadoop file system, as Spark reports file paths.

    Relative paths resolve against the file system's working directory.  Where
    the session gives no access to the JVM (Spark Connect), an absolute
    ``path`` is returned as it is.
    """
    try:
        jvm = spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.makeQualified(hadoop_path).toUri().toString()
    except Exception:
        return path


# Scheme and authority at the start of a URI, such as ``file:`` or ``hdfs://host:8020``.
URI_SCHEME_AND_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def relative_path(file_uri: Column, root_uri: str) -> Column:
    """The part of ``file_uri`` below ``root_uri``, percent-decoded.

    Only the path parts of the two URIs are compared, since a file system may
    spell the same location ``file:/x`` or ``file:///x``.  A literal ``+`` is
    protected before decoding, since URL decoding would turn it into a space.
    An input that is a single file yields its file name.
    """
    prefix = urlparse(root_uri).path.rstrip("/") + "/"
    file_path = F.regexp_replace(file_uri, URI_SCHEME_AND_AUTHORITY, "")
    below = F.when(
        file_path.startswith(prefix), F.substr(file_path, F.lit(len(prefix) + 1))
    ).otherwise(F.substring_index(file_path, "/", -1))
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def fixed_folder(path: str) -> tuple[str, int]:
    """The folder above the first wildcard of ``path``, and how many levels below it a match lies."""
    parts = path.rstrip("/").split("/")
    fixed = next((i for i, part in enumerate(parts) if re.search(r"[*?\[{]", part)), len(parts))
    return "/".join(parts[:fixed]) or ("/" if path.startswith("/") else "."), len(parts) - fixed


def direct_lines(lines: DataFrame, root_uri: str, levels: int) -> DataFrame:
    """Rows of ``lines`` whose file lies directly in a folder ``levels`` below ``root_uri``, or is a match itself."""
    below = relative_path(F.col("_metadata.file_path"), root_uri)
    return lines.where(F.size(F.split(below, "/")) <= levels + 1)


# One well-formed sequence of two to four bytes in hexadecimal, or else any single byte.
UTF8_SEQUENCE = (
    r"(?:C[2-9A-F]|D.)[89AB].|E0[AB].[89AB].|E[1-9A-CEF](?:[89AB].){2}|ED[89].[89AB]."
    r"|F0[9AB].(?:[89AB].){2}|F[1-3](?:[89AB].){3}|F48.(?:[89AB].){2}|.."
)


def replace_invalid_bytes(text: str) -> Column:
    """``text`` with U+FFFD for each byte outside a valid UTF-8 sequence.

    ``make_valid_utf8`` gives one U+FFFD for all bytes of a cut-off character.
    Lines that are valid, nearly all, are only checked.
    """
    sequences = F.regexp_extract_all(F.hex(text), F.lit(UTF8_SEQUENCE), F.lit(0))
    whole = F.transform(sequences, lambda s: F.when((F.length(s) == 2) & (s >= "80"), "EFBFBD").otherwise(s))
    return F.when(F.is_valid_utf8(text), F.col(text)).otherwise(F.unhex(F.array_join(whole, "")).cast("string"))


def read_text_lines(
    spark: SparkSession, path: str, recursive: bool = False, with_path: bool = True
) -> DataFrame:
    """One row per line of the text files under ``path``: ``(path, text)``.

    Uses Spark's text source, which reads the files in parallel splits and
    follows the usual Hadoop rules: a line ends at LF, CR or CRLF and the last
    may lack one; a leading UTF-8 byte order mark is dropped; ``.gz`` and
    ``.bz2`` files are decompressed (a gzip file is one split); names starting
    with ``_`` or ``.`` are hidden and skipped.  Subdirectories are skipped
    unless ``recursive`` is set.  Each byte outside a valid UTF-8 sequence becomes
    U+FFFD.  An empty file gives no row, a file of one line end one empty line.

    ``path`` in the result is the file's path relative to ``path``, or to the folder
    above its first wildcard; pass
    ``with_path=False`` to get ``text`` alone.  A missing ``path`` raises
    Spark's ``PATH_NOT_FOUND`` error.
    """
    # Listing every level keeps files that lie beside folders named key=value.
    raw = spark.read.option("recursiveFileLookup", "true").text(path)
    folder, levels = fixed_folder(path)
    root = qualified_uri(spark, folder)
    if not recursive:
        raw = direct_lines(raw, root, levels)
    text = replace_invalid_bytes("value").alias("text")
    if not with_path:
        return raw.select(text)
    return raw.select(relative_path(F.col("_metadata.file_path"), root).alias("path"), text)


def read_saved_count_files(spark: SparkSession, run_dirs: list[str]) -> DataFrame:
    """The lines of earlier ``word<TAB>count`` output folders: ``(run_id, file, line)``.

    ``run_id`` is the folder's position in ``run_dirs`` and ``file`` the part
    file as ``<folder name>/<file name>``.  Lines end at LF only, so a
    trailing CR stays in the line and marks it malformed, as it should.  One
    difference from the stored bytes remains: the text reader drops a byte
    order mark at the very start of a file, so such a first line is parsed
    (and quarantined) without it.
    """
    runs = []
    for run_id, run_dir in enumerate(run_dirs):
        folder = run_dir.rstrip("/").rsplit("/", 1)[-1]
        lines = direct_lines(
            spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(run_dir),
            qualified_uri(spark, run_dir), 0)
        runs.append(
            lines.select(
                F.lit(run_id).cast("bigint").alias("run_id"),
                F.concat(F.lit(folder + "/"), F.col("_metadata.file_name")).alias("file"),
                replace_invalid_bytes("value").alias("line"),
            )
        )
    if not runs:
        raise ValueError("run_dirs names no output folder")
    saved = runs[0]
    for more in runs[1:]:
        saved = saved.unionByName(more)
    return saved
