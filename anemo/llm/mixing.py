"""Mix sources to target weights along a time-varying curriculum.

Each source has a weight and a schedule by which the weight rises or falls
over the run.  Integrated, the schedule gives the tokens the source must have
delivered at any time; inverted, it gives the time at which each document is
due.  Sorting by that time lays out the training order.  Everything is done
with DataFrame functions on rows without text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.llm.columns import keeping_columns
from anemo.llm.text import word_count
from anemo.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
#: Change of a weight over the run: -0.5 starts at 1.5 times its mean and ends at half of it.
SLOPES = (0.5, 0.0, -0.5)
SHARE = 1.5
MAX_REPEATS = 2


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Tokens to take from each source: ``source``, ``source_size``, ``target``, ``rank``.

    Weights repeat over the sources in code point order, null last.  A target
    stops at ``max_repeats`` times the source; what is over goes to the
    others by weight, until none is above.  That is a common level times the
    weight, for all but the sources that fill up first, so one sorted pass
    over the sources finds it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights)).cast("int") + 1)
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fills_at", "rank")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        ranked.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * float(max_repeats))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.col("others"))
    )
    # The first source that does not fill up has the common level.
    common = F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "rank", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(common * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"), "rank")


def due_time(done: Column, slope: Column) -> Column:
    """The time (0 to 1) at which a source has delivered the share ``done``.

    With a weight of ``1 + slope * (2 t - 1)`` the share delivered by time t
    is ``(1 - slope) t + slope t^2``; this solves it for t.
    """
    return 2 * done / ((1 - slope) + F.sqrt((1 - slope) * (1 - slope) + 4 * slope * done))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, slopes: Sequence[float] = SLOPES,
    share: float = SHARE, max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Decide how much of each document a mix takes, and when.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row, in training order: ``doc_id``, ``size`` in
    words, ``source_size``, ``target`` (both of its source), ``taken`` (words
    the mix takes, repeats counted) and ``due`` (times between 0 and 1, one
    for each pass that takes words of it).  A source is walked in an order
    fixed by hashed ids, again from its start when it ends, and cut at its
    target.  Documents without words, and those past the target, have
    ``taken`` 0 and no time; they come last.  No rows give no rows.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text").cast("string")).alias("size"),
    ).withColumn("turn", F.xxhash64("doc_id")).checkpoint()
    targets = source_targets(sizes, weights, share, max_repeats)
    # A source is summed in spans of its hash order, so that no task holds a whole source.
    spanned = sizes.withColumn("span", F.shiftrightunsigned("turn", 56))
    spans = spanned.groupBy("source", "span").agg(F.sum("size").alias("span_size"))
    earlier = Window.partitionBy("source").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.withColumn("span_start", F.coalesce(F.sum("span_size").over(earlier), F.lit(0))).join(
        targets, spans.source.eqNullSafe(targets.source)
    ).select(spans.source.alias("of"), F.col("span").alias("at"), "span_start", "source_size", "target", "rank")
    order = F.shiftrightunsigned("turn", 0)
    inside = Window.partitionBy("source", "span").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        spanned.withColumn("before", F.coalesce(F.sum("size").over(inside), F.lit(0)))
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("span") == F.col("at")))
        .withColumn("start", F.col("span_start") + F.col("before"))
    )
    slope = F.element_at(F.array(*[F.lit(float(s)) for s in slopes]), (F.col("rank") % len(slopes)).cast("int") + 1)
    whole = F.round("target").cast("long")
    passes = [F.col("start") + F.col("source_size") * n for n in range(max_repeats)]
    took = [F.greatest(F.least(whole - start, F.col("size")), F.lit(0)) for start in passes]
    times = F.array(*[F.when(words > 0, due_time(start / whole, slope)) for start, words in zip(passes, took)])
    mixed = placed.select(
        "doc_id", "size", "source_size", "target", sum(took[1:], took[0]).cast("long").alias("taken"),
        F.filter(times, lambda t: t.isNotNull()).alias("due"),
    )
    return mixed.orderBy(F.get("due", F.lit(0)).asc_nulls_last(), "doc_id")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The documents of a mix in training order, one row for each time a document is due.

    Keeps the columns of ``docs``, whatever their names.  A document at the cut of its source's
    target is taken whole.  Rows that repeat an id and size share its passes.
    """
    return keeping_columns(docs, ("doc_id", "text", "source"), lambda rows: _repeat_by_mix(rows, settings))


def _repeat_by_mix(docs: DataFrame, settings: dict) -> DataFrame:
    mix = mix_sources(docs, **settings).where("taken > 0").select(
        F.col("doc_id").alias("mixed_id"), F.col("size").alias("mixed_size"), F.col("due").alias("mixed_due")
    )
    nth = lambda keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    mix = mix.withColumn("mixed_nth", nth(["mixed_id", "mixed_size"]))
    sized = docs.withColumn("_size", word_count(F.col("text").cast("string")))
    sized = sized.withColumn("_nth", nth(["doc_id", "_size"]))
    on = F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("_size") == F.col("mixed_size")) & (F.col("_nth") == F.col("mixed_nth"))
    repeated = sized.join(mix, on).withColumn("_due", F.explode("mixed_due"))
    return repeated.orderBy("_due", "mixed_id").select(*[docs[c] for c in docs.columns])
