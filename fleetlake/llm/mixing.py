"""Mixing sources of documents to target weights.

Every source gets a share of all words by its weight, but at most ``repeats``
times its own words; what it cannot use is shared out again among the others.
A document is then taken a whole number of times, the share of its source
rounded down or up.

Which documents are rounded up is drawn by pivotal rounding. Two documents of a
source meet, each with the words that it still has to give by its fraction.
Words move at random from one to the other, such that each keeps its
expectation, until one of them gives all of its words or none. That one is
settled and the other meets the next. So the words of the source stay what they
were, and only one document is left at the end: it gives that part of its words.

The documents meet in small groups, whose leftovers meet in groups again, up to
one group for each source. A source of any size is thereby spread over all
tasks. The draws come from hashes of the documents: the same rows give the same
mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.words import let
from fleetlake.operators.ranking import with_positions
from fleetlake.storage import stored

FAN_IN = 32  # documents that meet in one group, on average in the first round
WEIGHTS = (1, 2, 3)
REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (``source, source_size, ...``) with ``target``, the words that each source gives to the mix.

    The sources take the ``weights`` in turn, in code-point order with a null
    source last. The targets add up to all words.
    """
    named = with_positions(sources.where("source IS NOT NULL"), ["source"], "position")
    unnamed = sources.where("source IS NULL").withColumn("position", F.lit(named.count()).cast("bigint"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    weighted = stored(named.unionByName(unnamed).withColumn("weight", weight.cast("double"))
                      .withColumn("most", F.col("source_size") * F.lit(float(repeats))), "mix_sources")

    # The level is the words for a weight of 1. Sources that it would take above
    # their most are set to that, and the rest is shared anew until none is above.
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * F.lit(level)
        row = weighted.agg(F.count_if(above).alias("full"), F.sum(F.when(above, F.col("most"))).alias("used"),
                           F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if row.full == full or not row.weight:
            break
        full, level = row.full, (total - (row.used or 0.0)) / row.weight
    return weighted.select(*sources.columns, F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """One meeting: ``left`` and ``other`` move words until one of them is settled."""
    def moved(draw: Column) -> Column:
        left = state["left"]
        up = F.least(left["size"] - left["part"], other["part"])  # words that can go to the left one
        down = F.least(left["part"], other["size"] - other["part"])  # and to the other one
        words = F.when(draw * (up + down) < down, up).otherwise(-down)
        a, b = left.withField("part", left["part"] + words), other.withField("part", other["part"] - words)
        # The sums above are inexact, so the limit reached is set as it is.
        left_full, left_empty = (words >= 0) & (up < other["part"]), (words < 0) & (down == left["part"])
        a = a.withField("part", F.when(left_full, a["size"]).when(left_empty, 0.0).otherwise(a["part"]))
        other_empty, other_full = (words >= 0) & (up == other["part"]), (words < 0) & (down < left["part"])
        b = b.withField("part", F.when(other_empty, 0.0).when(other_full, b["size"]).otherwise(b["part"]))
        left_done = left_full | left_empty
        return F.struct(F.when(left_done, b).otherwise(a).alias("left"),
                        F.concat(state["done"], F.array(F.when(left_done, a).otherwise(b))).alias("done"))

    draw = F.pmod(F.xxhash64(state["left"]["key"], other["key"], F.lit("draw")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return let(draw, moved)


def _round_groups(rows: DataFrame) -> DataFrame:
    """One row per ``source`` and ``group`` with the settled documents ``done`` and the one ``left``."""
    members = F.sort_array(F.collect_list("member"))
    grouped = rows.groupBy("source", "target", "source_size", "group").agg(members.alias("members"))
    start = F.struct(F.get("members", F.lit(0)).alias("left"), F.slice("members", 1, 0).alias("done"))
    rest = F.slice("members", F.lit(2), F.size("members"))
    return grouped.select("source", "target", "source_size", "group", F.aggregate(rest, start, _meet).alias("state")).select(
        "source", "target", "source_size", "group", "state.*")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``doc_id, size, source, source_size, target, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``size`` counts the text's words, 0 for a null text. ``taken`` is the words
    that the mix takes, repeats counted: a whole number of copies, but for at
    most one document of each source. Repeated rows count as documents of their
    own; no rows give no rows.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("bigint")
    same = ["doc_id", "source", "size", "digest"]
    sized = stored(docs.select("doc_id", "source", words.alias("size"), F.xxhash64("text").alias("digest"))
                   .groupBy(*same).agg(F.count("*").alias("copies")), "mix_sizes")
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).cast("bigint").alias("source_size"),
                                          F.sum("copies").alias("n"))
    targets = stored(source_targets(sources, weights, repeats), "mix_targets")

    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    key = F.xxhash64("doc_id", "digest", "copy")
    named = targets.withColumnRenamed("source", "name")
    rows = (sized.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .join(named, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("share", share).withColumn("whole", F.floor("share"))
            .select("source", "target", "source_size",
                    F.pmod(F.xxhash64(key), F.ceil(F.col("n") / FAN_IN).cast("bigint")).alias("group"),
                    F.struct(key.alias("key"), "doc_id", F.col("size").cast("double").alias("size"),
                             (F.col("size") * (F.col("share") - F.col("whole"))).alias("part"), "whole").alias("member")))
    most = targets.agg(F.max("n")).first()[0] or 0

    settled, groups = [], -(-most // FAN_IN)
    while True:
        level = stored(_round_groups(rows), "mix_rounds")
        settled.append(level.select("source", "target", "source_size", F.explode("done").alias("doc")))
        if groups <= 1:
            break
        groups = -(-groups // FAN_IN)
        rows = level.select("source", "target", "source_size", F.floor(F.col("group") / FAN_IN).alias("group"),
                            F.col("left").alias("member"))
    mixed = level.select("source", "target", "source_size", F.col("left").alias("doc"))
    for done in settled:
        mixed = mixed.unionByName(done)
    taken = F.col("doc.whole") * F.col("doc.size") + F.col("doc.part")
    return mixed.select("doc.doc_id", F.col("doc.size").cast("bigint").alias("size"), "source", "source_size", "target",
                        F.round(taken).cast("bigint").alias("taken"))
