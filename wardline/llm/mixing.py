"""Mix sources to target word counts by entropy balancing.

Each document gets a rate: how often the mix takes it on average. Among all rates between 0 and
``most`` that give a source its target, the chosen ones are closest to 1 in relative entropy. They
have the form ``min(most, exp(tilt * length))`` with one tilt for each source, the solution of a
convex dual problem, found by Newton steps. Rates depend on a document's source and length only, so
the steps run on one row for each pair of these; a source never has more such rows than its longest
document has words.

Rates become whole copies from the longest documents to the shortest; what one length gets too much
or too little, the next ones make up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.ranks import rank_in_group

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 24


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row for each source (``source``, ``source_size``).

    Sources in code-point order, null last, get the weights in turn. ``share`` of all words is
    dealt by weight; no source gets more than ``most`` times its own words, and the excess goes to
    the others by weight.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    by_limit = Window.orderBy("_limit", F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(everything) - 1, F.lit(len(weights)))
    total = Window.partitionBy()
    so_far = by_limit.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dealt = (
        sources.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("_cap", most * F.col("source_size"))
        .withColumn("_limit", F.col("_cap") / F.col("_weight"))
        .withColumn("_all", share * F.sum("source_size").over(total))
        .withColumn("_caps", F.sum("_cap").over(so_far))
        .withColumn("_rest", F.sum("_weight").over(total) - F.sum("_weight").over(so_far))
        .withColumn("_full", F.col("_caps") + F.col("_limit") * F.col("_rest") <= F.col("_all"))
        .withColumn("_level", F.try_divide(F.col("_all") - _sum_if("_full", "_cap", total), _sum_if("not _full", "_weight", total)))
    )
    return dealt.select(
        "source",
        "source_size",
        F.when(F.col("_full") | F.col("_level").isNull(), F.col("_cap"))
        .otherwise(F.least("_cap", F.col("_level") * F.col("_weight")))
        .alias("target"),
    )


def _sum_if(condition: str, value: str, window) -> Column:
    return F.sum(F.when(F.expr(condition), F.col(value)).otherwise(0.0)).over(window)


def tilted_rates(cells: DataFrame, most: float) -> DataFrame:
    """Add ``rate`` to rows of (``source_key``, ``size``, ``n``, ``source_size``, ``target``)."""
    source = Window.partitionBy("source_key")
    length = F.col("_length")
    words = F.col("n") * F.col("size")
    mean = F.try_divide(F.sum(words * F.col("size")).over(source), F.col("source_size"))  # null in a source without words
    cells = (
        cells.withColumn("_mean", mean)
        .withColumn("_length", F.try_divide("size", "_mean"))
        .withColumn("_low", F.lit(-1e6))
        .withColumn("_high", F.lit(1e6))
        .withColumn("_tilt", F.log(F.try_divide("target", "source_size")))
    )
    for _ in range(NEWTON_STEPS):
        grown = F.exp(F.least(F.col("_tilt") * length, F.lit(700.0)))
        cells = (
            cells.withColumn("_grown", grown)
            .withColumn("_got", F.sum(words * F.least(F.col("_grown"), F.lit(most))).over(source) - F.col("target"))
            .withColumn("_slope", F.sum(F.when(F.col("_grown") < most, words * length * F.col("_grown")).otherwise(0.0)).over(source))
            .withColumn("_low", F.when(F.col("_got") < 0, F.col("_tilt")).otherwise(F.col("_low")))
            .withColumn("_high", F.when(F.col("_got") >= 0, F.col("_tilt")).otherwise(F.col("_high")))
            .withColumn("_step", F.col("_tilt") - F.try_divide(F.col("_got"), F.col("_slope")))
            .withColumn(
                "_tilt",
                F.when((F.col("_step") > F.col("_low")) & (F.col("_step") < F.col("_high")), F.col("_step"))
                .when(F.col("_high") == 1e6, 2 * F.abs(F.col("_low")) + 1)
                .when(F.col("_low") == -1e6, -2 * F.abs(F.col("_high")) - 1)
                .otherwise((F.col("_low") + F.col("_high")) / 2),
            )
        )
    rate = F.least(F.lit(most), F.exp(F.least(F.col("_tilt") * length, F.lit(700.0))))
    full = F.col("target") >= most * F.col("source_size")
    return cells.withColumn("rate", F.when(full, F.lit(float(most))).otherwise(F.coalesce(rate, F.lit(0.0)))).drop(
        "_mean", "_length", "_low", "_high", "_tilt", "_grown", "_got", "_slope", "_step"
    )


def whole_copies(cells: DataFrame, most: int) -> DataFrame:
    """``copies`` of all documents of one source and length together, from their ``rate``.

    Running sums of the rates are rounded and their differences taken, so that a source misses its
    target by half its longest document at most. Documents without words are taken once.
    """
    longest_first = Window.partitionBy("source_key").orderBy(F.col("size").desc())
    wanted = F.when(F.col("size") > 0, F.col("n") * F.col("rate")).otherwise(0.0)
    so_far = F.sum(wanted).over(longest_first)
    copies = F.round("_so_far") - F.round(F.coalesce(F.lag("_so_far").over(longest_first), F.lit(0.0)))
    return cells.withColumn("_so_far", so_far).select(
        "source_key", "size", "n", "source_size", "target",
        F.when(F.col("size") == 0, F.col("n")).otherwise(F.least(copies, most * F.col("n"))).cast("long").alias("copies"),
    )


def mix_sources(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """For each document: key, size in words, its source's size and target, and ``copies``.

    A null or wordless text has size 0 and is taken once. A null source is a source of its own.
    Rows with equal keys count one by one. An empty table gives an empty result.
    """
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null"))
    rows = documents.select(
        F.col(key).alias("key"), F.col(source).alias("source"), F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    ).withColumn("source_key", source_key)
    cells = rows.groupBy("source_key", "size").agg(F.first("source").alias("source"), F.count("*").alias("n"))
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).withColumn("source_key", source_key).drop("source")
    plan = whole_copies(tilted_rates(cells.drop("source").join(targets, "source_key"), most), most)
    order = ["key", "source_key", "size"]
    ranked = rank_in_group(rows, ["source_key", "size"], order, "_rank", plan)
    extra = F.when(F.col("_rank") < F.pmod("copies", "n"), 1).otherwise(0)
    return ranked.select(
        F.col("key").alias(key),
        "size",
        "source_size",
        "target",
        (F.floor(F.col("copies") / F.col("n")) + extra).cast("long").alias("copies"),
    )
