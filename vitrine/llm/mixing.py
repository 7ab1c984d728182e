"""Mixing sources to target shares along a curriculum that changes over time.

Every source gets a share of all words by its weight, at most a few passes
over its own text. A source's demand for words over training time follows its
schedule; its documents, in a fixed random order and repeated as needed, are
placed where the accumulated demand reaches them.

Everything here is DataFrame functions. Running sums over a source are taken
in two steps (within hash ranges, then over the ranges), so a source that
holds a third of all documents is spread over as many tasks as the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.columns import BLANKS, WORD, word_count

WEIGHTS = (5, 2, 1)
# Heavily weighted sources are used more at the start, lightly weighted ones at the end.
TILTS = (-0.3, 0.0, 0.6)
RANGE_BITS = 12


def source_targets(source_sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   tilts: Sequence[float] = TILTS, passes: int = 3) -> DataFrame:
    """Words to take from each source, from one row (source, source_size) per source.

    Sources in code point order, missing last, take the weights in turn and
    share the words of all sources by them. No source gives more than
    ``passes`` times its own words; what it cannot give goes to the others by
    weight. Adds target, taken_words (the target in whole words) and tilt.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    turn = (F.row_number().over(everything) - 1) % len(weights) + 1
    # Sources that reach their limit first come first: from the first source
    # that does not, all share what is left at the same rate per weight.
    rate = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
            / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (source_sizes
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
            .withColumn("tilt", F.element_at(F.array(*[F.lit(float(tilt)) for tilt in tilts]), turn))
            .withColumn("limit", F.col("source_size") * passes)
            .withColumn("rate", rate)
            .withColumn("free_rate", F.min(F.when(F.col("rate") <= F.col("limit") / F.col("weight"),
                                                  F.struct(F.col("limit") / F.col("weight"), "rate"))).over(whole)["rate"])
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("free_rate") * F.col("weight")))
            .select("source", "source_size", "target", F.round("target").cast("long").alias("taken_words"), "tilt"))


def reached_at(share: Column, tilt: Column) -> Column:
    """Training time (0 to 1) at which a source has used ``share`` of its words.

    The schedule's weight is 1 + tilt * (2 t - 1), so its integral is
    t + tilt * (t * t - t); this is the inverse of that integral.
    """
    flat = 1 - tilt
    return 2 * share / (flat + F.sqrt(flat * flat + 4 * tilt * share))


def mix_sources(docs: DataFrame, carry: Sequence[str] = ("doc_id",), weights: Sequence[int] = WEIGHTS,
                tilts: Sequence[float] = TILTS, passes: int = 3, seed: int = 7) -> DataFrame:
    """The words taken from every document and the training positions of its repeats.

    Returns one row per document: ``doc`` (a struct of the columns in
    ``carry``), size, source_size, target, taken, and ``uses``, an array with
    the position and number of words of each use in order. Every source's
    taken words add up to its target rounded to a whole word: where the target
    ends inside a document, only its first words are taken in that use. A
    missing or blank text has no words and no uses. Repeated rows count as
    documents of their own. Runs over the same rows agree.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = docs.select(F.struct(*carry).alias("doc"), "doc_id", "source", word_count(F.col("text")).alias("size"),
                        order.alias("order"),
                        F.shiftrightunsigned(order, 64 - RANGE_BITS).alias("range"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, tilts, passes)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .select(F.col("source").alias("of_source"), F.col("range").alias("of_range"), "range_start"))
    ranges = ranges.join(targets, F.col("of_source").eqNullSafe(F.col("source"))).drop("source")
    within = (Window.partitionBy("source", "range").orderBy("order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(ranges, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("range") == F.col("of_range"))))
    start = F.col("range_start") + F.col("before")

    def use(turn: Column) -> Column:
        begins = turn * F.col("source_size") + start
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.col("taken_words") - begins))
        return F.struct(reached_at(begins / F.greatest(F.col("taken_words"), F.lit(1)), F.col("tilt")).alias("position"),
                        words.cast("long").alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), use), lambda one: one["words"] > 0)
    return (placed.withColumn("uses", uses)
            .select("doc", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda total, one: total + one["words"]).alias("taken"),
                    "uses"))


def mixed_documents(docs: DataFrame, columns: Sequence[str], **options) -> DataFrame:
    """The mix itself: ``columns`` of one row per use of a document, in training order.

    A document used several times comes several times; the text of a use that
    takes only some of its words ends after the last of them.
    """
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"{BLANKS}*{WORD}"), F.lit(0)),
                                       1, F.col("use.words").cast("int")), "")
    text = F.when(F.col("use.words") < F.col("size"), first_words).otherwise(F.col("text"))
    used = (mix_sources(docs, carry=columns, **options)
            .select("doc", "size", F.col("doc.text").alias("text"), F.explode("uses").alias("use")))
    return (used.select(F.col("use.position").alias("position"), F.col("doc").withField("text", text).alias("doc"))
            .orderBy("position", "doc.doc_id").select("doc.*"))
