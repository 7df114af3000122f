"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, which may run
through more than once. A document's virtual finish time is the number of words
its source has sent up to its end, divided by the source's weight. Sorted by
that time, all sources advance at their weighted rates, and a source that has
run out leaves its share to the others. The mix is everything up to the time at
which the budget is spent.

Everything is a DataFrame expression. Running totals within a large source come
from sums of small hash ranges, so no source is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatrack.llm.splitters import KEY_BITS, split_points, unit_key
from seatrack.llm.words import word_count
from seatrack.session import cut_lineage

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
PASSES = 2
#: Documents per hash range in which running totals are taken, on average.
RANGE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, passes: int = PASSES) -> DataFrame:
    """One row per source: source, source_size, source_rows, weight, target, end.

    Sources take the weights in turn, by name, null last. They share ``budget``
    times all words by weight; none gets over ``passes`` times its own words,
    and what that frees is shared again. ``end`` is the virtual time at which
    the shares are spent.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(turn, F.lit(len(weights))) + 1).cast("double"))
    totals = totals.withColumn("full", passes * F.col("source_size")).withColumn("runs_out", F.col("full") / F.col("weight"))
    early = Window.orderBy("runs_out", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    spent = F.coalesce(F.sum("full").over(early.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(early.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("time", (budget * F.sum("source_size").over(everything) - spent) / rest)
    # The shares end between the times at which one source and the next run out.
    totals = totals.withColumn("last", F.coalesce(F.lag("runs_out").over(early), F.lit(0.0)))
    end = F.coalesce(F.min(F.when(F.col("time").between(F.col("last"), F.col("runs_out")), F.col("time"))).over(everything), F.max("runs_out").over(everything))
    return (totals.withColumn("end", end).withColumn("target", F.least(F.col("full").cast("double"), F.col("weight") * F.col("end")))
            .select("source", "source_size", "source_rows", "weight", "target", "end"))


def _queued(rows: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Rows with ``sent``, the words of their source up to and with them, in shuffled order."""
    same = rows["source"].eqNullSafe(targets["source"])
    ranges = F.ceil(F.col("source_rows") / RANGE_ROWS)
    rows = (rows.join(targets, same).drop(targets["source"]).withColumn("order", unit_key(F.lit(seed), "source", "doc_id"))
            .withColumn("range", F.floor(F.col("order") / float(1 << KEY_BITS) * ranges)))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("s"), F.col("range").alias("r"), F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "range").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("within", F.sum("size").over(within))
            .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("range") == F.col("r")))
            .withColumn("sent", F.col("before") + F.col("within")).drop("s", "r", "before", "within", "range", "order"))


def mix_plan(docs: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, passes: int = PASSES, seed: int = 5) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size,
    target (its source's), finish (virtual time of the first pass, 1.0 at the
    time the shares are spent), lap (the time from one pass to the next), times and
    taken (words, repeats counted).

    ``docs`` needs doc_id, text and source. Size is the number of words, 0 for
    null; such documents are never taken. The same input gives the same plan.
    Rows that repeat a doc_id are queued one after the other.
    """
    rows = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = cut_lineage(source_targets(rows, weights, budget, passes), "targets")
    rows = cut_lineage(_queued(rows, targets, seed), "queues")

    scale = 1 << (KEY_BITS - 22)  # virtual times up to a million times the end have keys of their own

    def key(turn: int) -> F.Column:
        time = (F.col("sent") + turn * F.col("source_size")) / F.col("weight") / F.col("end")
        return F.least(F.coalesce(F.ceil(time * scale), F.lit(0)), F.lit((1 << KEY_BITS) - 1)).cast("long")

    keys = rows.where("size > 0").select(F.explode(F.array(*(key(k) for k in range(passes)))).alias("key"), F.col("size").alias("weight"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    stop = split_points(keys, [budget * total], total / 1e5)[0] if total else 0
    times = sum((F.when(key(k) < stop, 1).otherwise(0) for k in range(passes)), F.lit(0))
    return (rows.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0)).withColumn("taken", F.col("times") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", (key(0) / scale).alias("finish"),
                    F.try_divide(F.col("source_size").cast("double"), F.col("weight") * F.col("end")).alias("lap"), "times", "taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the plan takes it and every
    time at its own virtual finish time, so the shares hold in any part of the mix.
    Settings are those of ``mix_plan``."""
    plan = mix_plan(docs, **settings).where("times > 0").groupBy("doc_id").agg(
        F.max("times").alias("__times"), F.min("finish").alias("__finish"), F.max("lap").alias("__lap"))
    plan = plan.withColumnRenamed("doc_id", "__doc_id")
    taken = docs.join(plan, docs["doc_id"].eqNullSafe(plan["__doc_id"])).withColumn("__turn", F.explode(F.sequence(F.lit(0), F.col("__times") - 1)))
    return taken.orderBy(F.col("__finish") + F.col("__turn") * F.col("__lap"), "__doc_id", "__turn", F.xxhash64("text")).select(*(docs[c] for c in docs.columns))
