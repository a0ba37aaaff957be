"""Word lists from counts: how large a list must be, and which words set a source apart.

Each query is a function of ``(spark, tables_dir)``; the SQL beside it states its answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount import operators as ops
from lexicount.plans.text_lines import lines
from lexicount.session import written
from lexicount.sources import read_table, spread

VOCABULARY_COVERAGE_SQL = r"""
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM text_lines),
counts AS (SELECT count(*) AS cnt FROM tok GROUP BY word),
ranked AS (
  SELECT cnt, row_number() OVER w AS place, sum(cnt) OVER (w ROWS UNBOUNDED PRECEDING) AS reached
  FROM counts WINDOW w AS (ORDER BY cnt DESC))
SELECT CAST(p AS INT) AS percent, min(place) AS n_words, max(cnt) AS min_cnt
FROM ranked, range(1, 101) AS percents(p)
WHERE 100 * reached >= p * (SELECT sum(cnt) FROM counts) GROUP BY p
"""


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the most frequent words make up each percentage of the text: ``(percent, n_words, min_cnt)``.

    Words with the same count are interchangeable, so the running total is taken over
    one row per distinct count.  There are far fewer of these than words: a corpus of
    ``n`` tokens has at most ``sqrt(2 * n)`` distinct counts.
    """
    same = written(ops.word_count(lines(spark, tables_dir, "text")).groupBy("cnt").agg(F.count("*").alias("words")), "counts")
    total = same.agg(F.sum(F.col("cnt") * F.col("words"))).first()[0]
    if total is None:
        return spark.createDataFrame([], "percent int, n_words long, min_cnt long")
    earlier = Window.orderBy(F.desc("cnt")).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    steps = same.withColumn("size", F.col("cnt") * F.col("words")).withColumns(
        {"words_before": before("words"), "reached": before("size")})
    # The percentages that are reached within the words of one count.
    reached = lambda tokens: F.expr(f"cast(cast(100 as decimal(38, 0)) * ({tokens}) div {total} as int)")
    inside = steps.withColumn("first", reached("reached") + 1).withColumn("last", reached("reached + size")).where("first <= last")
    return inside.select(F.explode(F.sequence("first", "last")).alias("percent"), "*").select(
        "percent",
        # Whole words needed beyond those before: the missing tokens divided by the count, rounded up.
        F.expr(f"words_before + cast((cast(percent as decimal(38, 0)) * {total} - cast(100 as decimal(38, 0)) * reached"
               " + cast(100 as decimal(38, 0)) * cnt - 1) div (cast(100 as decimal(38, 0)) * cnt) as long)").alias("n_words"),
        F.col("cnt").alias("min_cnt"))


DISTINCTIVE_WORDS_BY_SOURCE_SQL = r"""
WITH tok AS (SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
counts AS (SELECT source, word, count(*) AS a FROM tok GROUP BY ALL),
parts AS (
  SELECT source, word, a, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY source) AS c, sum(a) OVER () AS n
  FROM counts),
scored AS (
  SELECT source, word, a, b, c / n * (a + b) AS e,
         2 * (a * ln(a / (c / n * (a + b))) + CASE WHEN b > 0 THEN b * ln(b / ((n - c) / n * (a + b))) ELSE 0 END) AS score
  FROM parts WHERE c < n)
SELECT source, word, CAST(a AS BIGINT) AS cnt, CAST(b AS BIGINT) AS other_cnt, score FROM scored WHERE a > e AND score >= 15.13
"""


def distinctive_words_by_source(spark: SparkSession, tables_dir: str, min_score: float = 15.13) -> DataFrame:
    """Words that a source uses significantly more often than all others: ``(source, word, cnt, other_cnt, score)``.

    ``score`` is the log-likelihood ratio of the word's counts in the source and outside
    of it; the default limit corresponds to a significance of 0.01%.  Documents without
    a source form one of their own.
    """
    docs = read_table(spark, tables_dir, "documents", ["source", "text"])
    counts = written(ops.word_count(spread(docs), by=["source"]), "words-by-source")
    words = written(counts.groupBy("word").agg(F.sum("cnt").alias("all_cnt")), "word-totals")
    sizes = written(counts.groupBy("source").agg(F.sum("cnt").alias("size")), "source-sizes").withColumnRenamed("source", "same")
    total = sizes.agg(F.sum("size")).scalar()
    score = F.expr("""
        2 * (cnt * ln(cnt / expected) + if(other_cnt > 0, other_cnt * ln(other_cnt / (all_cnt - expected)), 0))""")
    return (
        counts.join(words, "word").join(sizes, F.col("source").eqNullSafe(F.col("same")))
        .withColumn("total", total).where("size < total")
        .withColumn("other_cnt", F.col("all_cnt") - F.col("cnt"))
        .withColumn("expected", F.col("size") / F.col("total") * F.col("all_cnt"))
        .withColumn("score", score).where(F.expr("cnt > expected") & (F.col("score") >= min_score))
        .select("source", "word", "cnt", "other_cnt", "score"))
