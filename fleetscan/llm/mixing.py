"""Mixing sources to target weights, with a cap on how often a source repeats.

Capped water-filling: each source gets words in proportion to its weight, but
no more than ``max_epochs`` times what it holds; what is cut off there is shared
again among the others by weight, until no target is above its cap. With the
sources sorted by cap / weight this has a closed form over running sums: the
sources that reach their cap come first, and the rest share one level of words
per weight.

Each document is then taken a whole number of times, and the rest of a source's
target is filled with one more copy of some documents in an order set by a
seeded hash. The cut in that order is found from sums over fixed hash ranges;
only the documents in the range that holds the cut are summed up one by one.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscan.llm.text import WORD_PATTERN, read_table
from fleetscan.session import checkpoint_root

#: Hash ranges per source.
RANGES = 4096


def water_fill(sources: DataFrame, total_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (key, weight, source_size): words to take of each."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(cap / F.col("weight"), "key")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * F.lit(float(total_share))
    # The level rises while sources reach their caps and falls after the first that does not.
    level = F.greatest((wanted - before) / rest, F.lit(0.0))
    return sources.withColumn("level", level).withColumn("level", F.max("level").over(everything)).withColumn(
        "target", F.least(cap, F.col("level") * F.col("weight"))).drop("level")


def allot(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), total_share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often each document goes into the mix.

    The sources, sorted by code point with null last, take ``weights`` in turn
    and share ``total_share`` times all words. Returns each input row as the
    struct ``row`` with ``size`` (words in the text), ``source_size``,
    ``target`` (words wanted of its source), ``copies`` and ``taken`` (size
    times copies). A source's taken words differ from its
    target by half of one document at most. A null or blank text has size 0;
    a null source is a source of its own. The same rows and seed always give
    the same mix; which of several equal rows gets the extra copy is open.
    """
    checkpoint_root(docs.sparkSession)
    key = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    sized = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), place.alias("place"), size.alias("size"))
    sized = sized.withColumn("range", F.floor(F.col("place") / ((1 << 40) // RANGES)))

    ranges = sized.groupBy("key", "range").agg(F.sum("size").alias("words")).checkpoint()
    sources = ranges.groupBy("key").agg(F.sum("words").alias("source_size"))
    turn = F.pmod(F.row_number().over(Window.orderBy("key")) - 1, F.lit(len(weights)))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    filled = water_fill(sources, total_share, max_epochs)
    filled = filled.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    filled = filled.withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
    # Ranges fill up in order; the first that exceeds the extra words holds the cut.
    upto = F.sum("words").over(Window.partitionBy("key").orderBy("range"))
    cuts = ranges.withColumn("upto", upto).join(filled.select("key", "extra"), "key").filter("upto > extra").groupBy("key").agg(
        F.min(F.struct("range", (F.col("upto") - F.col("words")).alias("before"))).alias("cut"))
    plan = filled.join(cuts, "key", "left").select(
        "key", "source_size", "target", "whole", "extra", F.coalesce("cut.range", F.lit(RANGES)).alias("cut"),
        F.coalesce("cut.before", F.lit(0)).alias("before")).checkpoint()

    joined = sized.join(F.broadcast(plan), "key")  # one row per source
    clear = joined.filter("range != cut").withColumn("more", (F.col("range") < F.col("cut")).cast("int"))
    running = F.sum("size").over(Window.partitionBy("key").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before") + running - F.col("size") / 2
    at_cut = joined.filter("range = cut").withColumn("more", ((middle < F.col("extra")) & (F.col("size") > 0)).cast("int"))
    copies = (F.col("whole") + F.col("more")).cast("long")
    return clear.unionByName(at_cut).select("row", "size", "source_size", "target", copies.alias("copies"),
                                            (copies * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The mix itself: each document as many times as ``allot`` takes it, with the columns of ``docs``."""
    taken = allot(docs, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document when its source's weights 5, 2, 1 share 150% of all words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return allot(docs).select("row.doc_id", "size", "source_size", "target", "taken")
