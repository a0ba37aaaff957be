"""Mix sources to target weights, and deal the mix out to shards by a splitting tree.

*Targets.*  Sources, ordered by code point with null last, weigh 3, 1, 2, 3, 1, 2
and so on, and share ``share`` times the corpus's words.  No source gets more than
``most`` times its own words; what is above is shared again by weight.

*Documents.*  Each source falls into random leaves of about :data:`LEAF` documents,
and leaves into blocks.  Whole passes over the source come first; the rest of its
target is filled by whole blocks, then whole leaves of the next block, then the
largest fitting documents of one leaf.  Documents longer than what is left are passed
over, and filling goes on until no document fits: the words missing from the target
are fewer than the smallest document left out has.

*Shards.*  A source's taken blocks are its quota.  From the root of a binary tree,
every node splits its quotas between two halves as if all its blocks were drawn
blindly from one urn (a multivariate hypergeometric draw), until each shard has an
exact number of blocks from every source.  Shards then take disjoint blocks in a
random order.  All draws come from hashes: reruns agree.

Everything is built from SQL functions.  A null text has no words and is taken
like an empty one; a source's rows with the same id, or with none, are taken alike.
An empty table gives an empty result.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from lexicount.llm.tables import settled
from lexicount.llm.texts import WORD_PATTERN
from lexicount.sources import read_table

WEIGHTS = (3, 1, 2)
LEAF = 64


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (``source``, ``source_size``, one row each) with ``origin``, their number, and ``target``.

    Filling stops at one common level ``target / weight`` for all sources below
    their limit; it is found by passing the sources in the order they reach theirs.
    """
    everything = Window.partitionBy()
    by_limit = everything.orderBy("full_at", "origin")
    filled = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (share * F.sum("source_size").over(everything) - filled) / F.sum("weight").over(
        by_limit.rowsBetween(0, Window.unboundedFollowing))
    weights = F.array(*map(F.lit, WEIGHTS))
    return (
        sources.withColumn("origin", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.get(weights, F.col("origin") % len(WEIGHTS)))
        .withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # The level is right at the first source that it does not fill.
        .withColumn("level", F.min_by(F.when(F.col("level") <= F.col("full_at"), F.col("level")),
                                      F.when(F.col("level") <= F.col("full_at"), F.col("full_at"))).over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("limit")))
        .drop("weight", "limit", "full_at", "level"))


def _last_part(docs: DataFrame, part: str) -> DataFrame:
    """Each source's first ``part`` that what is left to take does not fill, with what is left then."""
    before = Window.partitionBy("origin").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return (
        docs.groupBy("origin", part).agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
        .withColumn("rest", F.col("rest") - F.coalesce(F.sum("size").over(before), F.lit(0)))
        .filter("rest >= 0 and rest < size").select("origin", F.col(part).alias(f"last_{part}"), "rest"))


def _fill(docs: DataFrame) -> DataFrame:
    """One round of filling from ``docs``, none of which is longer than its source's ``rest``.

    Per source the ``limit`` on a document's words, the block and leaf where filling
    stops (null if all documents fit), and the ids that still fit in that leaf.
    """
    last_block = settled(_last_part(docs, "block"), "last-block")
    inside = docs.drop("rest").join(last_block, "origin").filter("block = last_block")
    last_leaf = settled(_last_part(inside, "leaf"), "last-leaf")
    # A leaf holds about LEAF documents; take the largest that still fit.
    extra = """
        aggregate(docs, named_struct('rest', rest, 'ids', slice(docs.id, 1, 0)), (have, doc) ->
            if(doc.unit <= have.rest,
               named_struct('rest', have.rest - doc.unit, 'ids', array_append(have.ids, doc.id)), have)).ids"""
    fitting = (
        inside.drop("rest").join(last_leaf, "origin").filter("leaf = last_leaf")
        .groupBy("origin").agg(
            F.sort_array(F.collect_set(F.struct("unit", "id")), asc=False).alias("docs"), F.first("rest").alias("rest"))
        .select("origin", F.expr(extra).alias("extra")))
    return (
        docs.groupBy("origin").agg(F.first("rest").alias("limit"))
        .join(last_block.drop("rest"), "origin", "left").join(last_leaf.drop("rest"), "origin", "left")
        .join(fitting, "origin", "left")
        .select("origin", F.struct("limit", "last_block", "last_leaf", "extra").alias("fill")))


# Whether the round ``f`` takes a document.
_TAKEN = """
    unit > 0 and unit <= f.limit and (
        f.last_block is null or block < f.last_block or block = f.last_block and (
            leaf < f.last_leaf or leaf = f.last_leaf and exists(f.extra, one -> one <=> id)))"""


def choose_copies(sized: DataFrame) -> DataFrame:
    """``sized`` (``id``, ``source``, ``size``) with its source's target, and ``block`` and ``copies``."""
    sources = source_targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / LEAF).alias("leaves")))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = settled(
        sources.withColumn("passes", passes.cast("int"))
        .withColumn("missing", F.col("target") - F.col("passes") * F.col("source_size")), "source-plan")
    random = F.pmod(F.xxhash64("id", F.lit("leaf")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    placed = settled(
        sized.join(plan.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
        .withColumn("unit", F.sum("size").over(Window.partitionBy("origin", "id")))
        .withColumn("leaf", F.floor(random * F.col("leaves")))
        .withColumn("block", F.floor(F.col("leaf") / F.ceil(F.sqrt("leaves")))), "placed")

    # Leaves are random, so each round leaves far fewer documents that still fit; only these go on.
    columns = ["origin", "id", "size", "unit", "block", "leaf"]
    fitting = placed.filter("unit > 0 and unit <= missing").select(*columns, F.col("missing").alias("rest"))
    rounds = []
    while not fitting.isEmpty():
        rounds.append(settled(_fill(fitting), "fill"))
        judged = fitting.join(rounds[-1].withColumnRenamed("fill", "f"), "origin").withColumn("more", F.expr(_TAKEN))
        taken = judged.filter("more").groupBy("origin").agg(F.sum("size").alias("taken"))
        fitting = settled(
            judged.filter("not coalesce(more, false)").join(taken, "origin")
            .withColumn("rest", F.col("rest") - F.col("taken")).filter("unit <= rest").select(*columns, "rest"), "fitting")
    more = F.lit(0)
    if rounds:
        fills = settled(functools.reduce(DataFrame.union, rounds).groupBy("origin").agg(
            F.collect_list("fill").alias("fills")), "fills")
        placed = placed.join(fills, "origin", "left")
        more = F.coalesce(F.expr(f"exists(fills, f -> {_TAKEN})"), F.lit(False)).cast("int")
    return placed.select(
        "id", "size", "origin", "source_size", "target", "block", (F.col("passes") + more).alias("copies"))


# One node's quotas with the blocks that go to its left half.  Blocks are drawn one
# by one from what remains in the node; each goes left with the probability that the
# half's remaining room allows.
_LEFT_HALF = """
    aggregate(
        quotas,
        named_struct('room', total div 2, 'rest', total, 'left', slice(quotas, 1, 0)),
        (have, quota) -> transform(
            array(aggregate(
                if(quota > 0, sequence(1L, quota), slice(quotas, 1, 0)),
                named_struct('room', have.room, 'rest', have.rest),
                (urn, block) -> named_struct(
                    'room', urn.room - if(
                        pmod(xxhash64(shard, total, size(have.left), block), 1L << 52) / double(1L << 52)
                            * urn.rest < urn.room, 1L, 0L),
                    'rest', urn.rest - 1L))),
            urn -> named_struct('room', urn.room, 'rest', urn.rest,
                                'left', array_append(have.left, have.room - urn.room)))[0]
    ).left"""


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """``(origin, quota)`` rows split into ``(shard, origin, quota)`` for ``2 ** levels`` shards."""
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("origin", "quota"))).alias("all")).select(
        F.lit(1).alias("shard"), F.col("all.origin").alias("origins"), F.col("all.quota").alias("quotas"))
    for _ in range(levels):
        nodes = nodes.withColumn("total", F.expr("aggregate(quotas, 0L, (a, q) -> a + q)")).withColumn(
            "left", F.expr(_LEFT_HALF))
        rest = F.zip_with("quotas", "left", lambda quota, left: quota - left)
        nodes = nodes.select("origins", F.explode(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.col("left").alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), rest.alias("quotas")))).alias("half")
        ).select("origins", "half.*")
    return nodes.select((F.col("shard") - 2**levels).alias("shard"), F.explode(
        F.arrays_zip(F.col("origins").alias("origin"), F.col("quotas").alias("quota"))).alias("one")).select("shard", "one.*")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source", levels: int = 4
) -> DataFrame:
    """``(id, size, source_size, target, taken, shards)`` per document.

    ``taken`` counts the words that the mix takes from it, and ``shards`` names
    the output shard of each copy, out of ``2 ** levels``.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    chosen = settled(choose_copies(settled(docs.select(
        F.col(id_col).alias("id"), F.col(source).cast("string").alias("source"), size.alias("size")), "sizes")), "copies")
    block = ["origin", "block", "copy"]
    order = Window.partitionBy("origin").orderBy(F.xxhash64("block", "copy"), "block", "copy")
    blocks = settled(
        chosen.groupBy("origin", "block").agg(F.max("copies").alias("copies")).filter("copies > 0")
        .select("origin", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .withColumn("turn", F.row_number().over(order).cast("long")), "blocks")
    shares = split_quotas(blocks.groupBy("origin").agg(F.count("*").alias("quota")), levels)
    turns = shares.withColumn("end", F.sum("quota").over(Window.partitionBy("origin").orderBy("shard"))).filter(
        "quota > 0").select("shard", "origin", F.expr("explode(sequence(end - quota + 1, end))").alias("turn"))
    of_block = settled(
        blocks.join(turns, ["origin", "turn"]).groupBy("origin", "block").agg(
            F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
        .select("origin", "block", F.col("dealt.shard").alias("dealt")), "dealt-blocks")
    none = F.array().cast("array<int>")
    return chosen.join(of_block, ["origin", "block"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.coalesce(F.slice("dealt", 1, F.col("copies")), none).alias("shards"))


def mixed_sources_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix with 150% of the corpus's words takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents", ["doc_id", "text", "source"]))
