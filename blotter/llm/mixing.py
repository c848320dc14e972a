"""Mix sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight, at most ``MAX_COPIES`` times
what it has. A source whose target is q times its size takes each document floor(q)
times for certain. For the rest, documents are ranked by their random odds divided by
the odds of their own inclusion, and taken in that order until the target is met.
Longer documents are likelier to be included, because they hold more connected text. The
random numbers are hashes of the ids, so the same documents give the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.common import WORD_GAP, hashed_share, stored, unused

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: A text of this many bytes has half the pull of an endless one.
HALF_PULL_BYTES = 2_000


def word_count(text: str | Column) -> Column:
    """Words of a text, runs of anything but ASCII white space; 0 for null."""
    words = F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), WORD_GAP)
    return F.size(F.array_remove(words, "")).cast("long")


def _pull() -> Column:
    """How much a text's length speaks for it, in thousandths; whole, so that sums don't depend on their order."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return F.floor(size * 1000 / (size + HALF_PULL_BYTES)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """Words that each source has and should give: source, source_size, n_docs, mean_pull, target.

    ``sizes`` has columns source, size and pull; ``mean_pull`` is the pull of a source's average word. Sources take the weights in turn, in code
    point order, a missing source last. What exceeds ``most`` times a source's size is
    shared again by weight among the others, until none exceeds it.
    """
    one = Window.partitionBy(F.lit(0))  # the windows hold one row a source
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"),
                                         F.coalesce(F.try_divide(F.sum(F.col("size") * F.col("pull")), F.sum("size")), F.lit(0.0)).alias("mean_pull"))
    turn = (F.row_number().over(one.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    # Sources reach their limits in the order of limit / weight. The level at a source is what each unit
    # of weight gets if all before it are at their limits; the right one is the highest that holds.
    limit = (most * F.col("source_size")).cast("double")
    rising = one.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    earlier, later = rising.rowsBetween(Window.unboundedPreceding, -1), rising.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(one) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(later))
    holds = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(one)
    return levels.select("source", "source_size", "n_docs", "mean_pull", F.least(holds * F.col("weight"), limit).alias("target"))


def _chance() -> Column:
    return hashed_share("doc_id", seed=11)


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_COPIES) -> DataFrame:
    """How each source is sampled: source, source_size, target, whole, last.

    A document is taken ``whole`` times, and once more if its rank (see ``copies``)
    is at most ``last``. ``sizes`` has columns doc_id, source, size and pull.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(source_targets(sizes, weights, most).withColumn("whole", F.floor(share)).withColumn(
        "inclusion", share - F.col("whole")), "mixing-targets")
    # Running sums over a source in two levels: over its buckets of ranks, then inside each. With as many
    # buckets as a bucket has documents, no window is large even if one source holds most of the corpus.
    ranked = _beside(sizes, targets.filter("inclusion > 0")).withColumn("rank", _rank(F.col("inclusion"), F.col("mean_pull"), F.col("pull")))
    buckets = F.ceil(F.sqrt("n_docs"))
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") * buckets))
    in_order = Window.partitionBy("source").orderBy("bucket")
    # Stored, because the join would else deal all documents out by source alone, as this window does.
    starts = stored(ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
                    .select("source", "bucket", (F.sum("words").over(in_order) - F.col("words")).alias("before")), "mixing-buckets")
    inside = Window.partitionBy("source", "bucket").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    summed = (ranked.withColumn("upto", F.sum("size").over(inside)).alias("r")
              .join(starts.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.bucket") == F.col("s.bucket")))
              .select("r.*", "s.before"))
    # The document across the target is taken if that comes nearer to it.
    taken = F.col("before") + F.col("upto") - F.col("size") / 2 <= F.col("target") - F.col("whole") * F.col("source_size")
    last = summed.filter(taken).groupBy("source").agg(F.max("rank").alias("last"))
    plan = targets.alias("t").join(last.alias("l"), F.col("t.source").eqNullSafe(F.col("l.source")), "left")
    # Stored, so that its size is known before documents are joined to it: a small plan is sent to them instead.
    return stored(plan.select("t.source", "source_size", "target", F.struct(*PLAN).alias("plan")), "mixing-plan")


# What a document's copies depend on beside its own length.
PLAN = ("whole", "inclusion", "mean_pull", "last")


def own_inclusion(inclusion: Column, mean_pull: Column, pull: Column) -> Column:
    """How likely a document is included, given its source's share of words to include.

    It lies up to half way from that share to 0 or 1, by the document's pull against its source's. The
    documents' expected words add up to the source's share.
    """
    return inclusion + F.least(inclusion, 1 - inclusion) / 2 * (pull - mean_pull) / 1000


def _rank(inclusion: Column, mean_pull: Column, pull: Column) -> Column:
    """Random odds over inclusion odds: the lower, the sooner a document is taken.

    Scaled to lie between 0 and 1, where it is spread about evenly over a source.
    """
    u, own = _chance(), own_inclusion(inclusion, mean_pull, pull)
    later, sooner = u * (1 - own) * inclusion, (1 - u) * own * (1 - inclusion)
    return F.try_divide(later, later + sooner)


def _beside(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with their source's columns; a missing source counts as one source."""
    other = sources.withColumnRenamed("source", "_source")
    return rows.join(other, rows["source"].eqNullSafe(other["_source"])).drop("_source")


def copies(plan: Column, pull: Column) -> Column:
    """How often a document is taken, given its source's plan from ``mixing_plan``."""
    extra = (plan["inclusion"] > 0) & (_rank(plan["inclusion"], plan["mean_pull"], pull) <= plan["last"])
    return plan["whole"] + F.coalesce(extra, F.lit(False)).cast("int")


def _sizes(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count("text").alias("size"), _pull().alias("pull")), "mixing-sizes")


def mix_sources(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken.

    ``taken`` is its size (in words) times its copies. Empty texts take nothing;
    repeated rows are treated alike.
    """
    sizes = _sizes(docs)
    return _beside(sizes, mixing_plan(sizes)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("plan"), F.col("pull"))).cast("long").alias("taken"))


def repeat_by_plan(docs: DataFrame) -> DataFrame:
    """``docs`` with every row as often as the mix takes it, and its columns as they are."""
    sizes = _sizes(docs)
    key, plan, n = (unused(docs.columns, c) for c in ("_of", "_plan", "_copies"))
    plans = mixing_plan(sizes).select(F.col("source").alias(key), F.col("plan").alias(plan))
    joined = docs.join(plans, docs["source"].eqNullSafe(plans[key]))
    return (joined.withColumn(n, F.explode(F.array_repeat(F.lit(0), copies(F.col(plan), _pull()).cast("int"))))
            .drop(key, plan, n))
