"""Mix of sources with given shares of all words, by entropy balancing.

How often a document is taken should stay as close to once as the target of its source allows.
In terms of relative entropy, the best rates are exponentials of a document's size times one
multiplier per source, up to the largest number of repeats. The multipliers solve a convex dual
problem, one equation per source, by Newton steps that sum over the whole collection. The
rates are then rounded to whole copies. Everything is built-in column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import stored
from marketlens.llm.tables import rank_in_groups

STEPS_PER_JOB = 4
JOBS = 8
CLOSE = 1e-6


def word_count(text: Column) -> Column:
    """Words of a text: runs other than space and tab to carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeat: int) -> DataFrame:
    """Words each source should give: (source, place, source_size, target).

    ``sizes`` has one row per source (source, source_size). Sources in code point order, null
    last, take ``weights`` in turn and share the total by them. None gives more than
    ``max_repeat`` times its size; what it cannot give is shared again among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int") + 1)
    shares = sizes.withColumn("place", place).withColumn("weight", turn).withColumn("most", F.col("source_size") * float(max_repeat))
    first_full = Window.orderBy(F.col("most") / F.col("weight"), "place")
    upto, every = first_full.rowsBetween(Window.unboundedPreceding, 0), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.sum("most").over(upto) + F.col("most"))
             / (F.sum("weight").over(every) - F.sum("weight").over(upto) + F.col("weight")))
    shares = (shares.withColumn("turn", F.row_number().over(first_full)).withColumn("level", level)
              .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("turn", "level"))).over(every)["level"]))
    return shares.select("source", "place", "source_size",
                         F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))


def _rate(multiplier: Column, size: Column, max_repeat: int) -> Column:
    return F.when(multiplier * size >= log(max_repeat), F.lit(float(max_repeat))).otherwise(F.exp(multiplier * size))


def _newton_step(state: DataFrame, cells: DataFrame, max_repeat: int) -> DataFrame:
    """One Newton step for all sources at once, kept within the bounds known for each multiplier."""
    rate = _rate(F.col("multiplier"), F.col("x"), max_repeat)
    words = F.col("n") * F.col("size")
    sums = (cells.join(state.select("place", "multiplier"), "place").groupBy("place")
            .agg(F.sum(words * rate).alias("got"), F.sum(F.when(rate < max_repeat, words * F.col("x") * rate)).alias("slope")))
    over = F.col("got") > F.col("target")
    step = F.col("multiplier") + (F.col("target") - F.col("got")) / F.col("slope")
    low, high = F.when(over, F.col("low")).otherwise(F.col("multiplier")), F.when(over, F.col("multiplier")).otherwise(F.col("high"))
    middle = (F.when(F.col("high").isNull(), F.greatest(F.lit(1.0), F.col("low") * 2))
              .when(F.col("low").isNull(), F.least(F.lit(-1.0), F.col("high") * 2)).otherwise((F.col("low") + F.col("high")) / 2))
    return (state.select("place", "target", "multiplier", "low", "high").join(sums, "place")
            .withColumn("error", F.abs(F.col("got") - F.col("target")) / F.greatest(F.lit(1.0), "target"))
            .withColumns({"low": low, "high": high, "step": step})
            .withColumn("multiplier", F.when(F.col("error") <= CLOSE, F.col("multiplier"))
                        .when(F.coalesce((F.col("step") > F.coalesce("low", F.lit(float("-inf"))))
                                         & (F.col("step") < F.coalesce("high", F.lit(float("inf")))), F.lit(False)), F.col("step"))
                        .otherwise(middle))
            .select("place", "target", "multiplier", "low", "high", "error"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeat: int = 3) -> DataFrame:
    """Choose how often each document is taken so that every source gives its target of words.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input row: doc_id,
    source, size (words), source_size, target (of its source), copies (whole ones) and taken (words, repeats
    counted). ``taken`` is copies times size except for at most one document per source, of which
    part of a copy is added or left out so that the source meets its target to the word. No
    document gives more than ``max_repeat`` times its size. Documents without words give 0;
    a null source is a source of its own. The result depends only on the rows, not on their order.
    """
    rows = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size")), "mix")
    counted = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = stored(source_targets(counted.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size")), weights, max_repeat), "mix")
    cells = (counted.join(sources, counted["source"].eqNullSafe(sources["source"]))
             .select("place", "size", "n", "source_size", "target"))
    mean = Window.partitionBy("place")
    cells = stored(cells.withColumn("x", F.col("size") * F.sum("n").over(mean) / F.greatest(F.lit(1), "source_size")), "mix")

    open_sources = sources.where(F.col("target") < F.col("source_size") * max_repeat)
    nothing = F.lit(None).cast("double")
    state = open_sources.select("place", "target", F.lit(0.0).alias("multiplier"), nothing.alias("low"), nothing.alias("high"))
    for _ in range(JOBS):
        for _ in range(STEPS_PER_JOB):
            state = _newton_step(state, cells, max_repeat)
        state = stored(state, "mix")
        if not state.where(F.col("error") > CLOSE).head(1):
            break

    rate = F.when(F.col("multiplier").isNull(), F.lit(float(max_repeat))).otherwise(_rate(F.col("multiplier"), F.col("x"), max_repeat))
    upto = Window.partitionBy("place").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    due = F.round(F.sum(F.col("n") * rate).over(upto), 6) + 0.5
    plan = (cells.join(state.select("place", "multiplier"), "place", "left").withColumn("due", F.floor(due))
            .withColumn("given", F.col("due") - F.coalesce(F.lag("due").over(Window.partitionBy("place").orderBy("size")), F.lit(0)))
            .select("place", "size", "n", F.least("given", F.col("n") * max_repeat).alias("given")))

    numbered = (rows.join(sources, rows["source"].eqNullSafe(sources["source"]))
                .select("doc_id", rows["source"], "size", "place", "source_size", "target"))
    numbered = rank_in_groups(numbered, ["place", "size"], ["doc_id"], "rank")
    copies = F.floor(F.col("given") / F.col("n")) + (F.col("rank") <= F.pmod("given", "n")).cast("long")
    taken = stored(numbered.join(plan, ["place", "size"]).withColumn("copies", copies)
                   .withColumn("taken", F.col("copies") * F.col("size")).drop("given", "n"), "mix")

    room = lambda words: F.max(F.struct(words.alias("room"), "size", "rank"))
    totals = taken.groupBy("place").agg((F.round(F.first("target")) - F.sum("taken")).cast("long").alias("missing"),
                                        room(F.col("size") * max_repeat - F.col("taken")).alias("more"), room(F.col("taken")).alias("less"))
    mended = (totals.where("missing <> 0").withColumn("at", F.when(F.col("missing") > 0, F.col("more")).otherwise(F.col("less")))
              .select("place", "at.size", "at.rank", (F.signum("missing") * F.least(F.abs("missing"), "at.room")).cast("long").alias("part")))
    return (taken.join(mended, ["place", "size", "rank"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("taken") + F.coalesce("part", F.lit(0))).alias("taken")))
