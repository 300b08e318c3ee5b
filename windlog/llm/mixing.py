"""Mixing sources to target weights by entropy balancing, in DataFrame operations alone.

Each document gets a rate, the expected number of copies in the mix. Among all rates that meet the word target of
every source, the balanced ones stay closest (in relative entropy) to the documents' prior preference. The dual of
that problem is convex with one multiplier for each source, and the rates are the prior, tilted exponentially and
held below the largest number of copies: ``most * prior * e^m / (1 + prior * e^m)``. Newton steps find the
multipliers from a histogram of words by source and prior, which has at most ``BINS`` rows for each source.

Rates become copies by one threshold for each source, found from sums over ranges of a document's random rank. The
documents are never sorted or shuffled, and a source that holds most of them is summed in parts. What then is left of
each target is closed by its smallest documents: of all ways to copy these, the one that comes nearest is taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from windlog.llm.staging import documents_of, staged

WORDS = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 20
#: Priors are rounded to this many steps of 0.1 in their natural logarithm, from -5 to 5.
BINS = 101
#: Ranges of the random rank, for each source. A source's documents in one range are sorted together.
RANGES = 1 << 16
#: Most ways to copy a source's smallest documents that are compared. With two copies at most, that is 10 documents.
WAYS = 60_000
#: A text of this many characters is preferred half as much as a very long one.
SHORT = 500


def _rates(most: float) -> Column:
    tilted = F.exp(F.col("multiplier") + F.col("preference"))
    return F.when(F.col("full"), F.lit(float(most))).otherwise(most * tilted / (1 + tilted))


def _rank() -> Column:
    """A number from 0 to 1 whose order draws the documents with a larger fraction first."""
    draw = F.col("ticket") / F.lit(2.0**64) + 0.5
    return F.when(F.col("part") > 0, draw / (draw + F.col("part"))).otherwise(1.0)


def word_targets(totals: DataFrame, weights: tuple[int, ...], percent: int, most: int) -> DataFrame:
    """The target of each source: shares by weight, none above ``most`` times the source's words.

    ``weights`` repeat over the sources in code-point order, null last. What a full source can't take is shared
    again by weight. The input has one row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    table = F.array(*map(F.lit, weights))
    weighted = totals.withColumn("weight", table[(F.row_number().over(order) - 1) % len(weights)]) \
        .withColumn("cap", F.col("source_size") * most)
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Full sources come first in this order; the level is right where the first one that isn't full stands, and lower elsewhere.
    left = F.sum("source_size").over(everything) * (percent / 100) - F.sum("cap").over(by_room) + F.col("cap")
    level = weighted.withColumn("level", left / F.sum("weight").over(rest))
    share = F.col("weight") * F.max("level").over(everything)
    return level.select("source", "source_size", F.least(F.col("cap").cast("double"), share).alias("target"))


def balance(sized: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """One row for each source: its multiplier, and the ranks and the ticket up to which its documents get one copy more."""
    bins = sized.groupBy("source", "preference").agg(F.sum("size").alias("words"))
    gathered = bins.groupBy("source").agg(F.collect_list(F.struct("preference", "words")).alias("bins")).withColumnRenamed("source", "of")
    share = F.try_divide("target", most * F.col("source_size"))

    def step(multiplier: Column, _: Column) -> Column:
        def add(total: Column, x: Column) -> Column:
            p = 1 / (1 + F.exp(-(multiplier + x["preference"])))
            return F.struct((total["words"] + most * x["words"] * p).alias("words"),
                            (total["slope"] + most * x["words"] * p * (1 - p)).alias("slope"))
        zero = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))
        newton = F.aggregate("bins", zero, add, lambda t: (F.col("target") - t["words"]) / F.greatest(t["slope"], F.lit(1e-9)))
        return multiplier + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), newton))

    open_ = (F.col("target") > 0) & (share < 1 - 1e-9)
    start = F.when(open_, F.log(share / (1 - share))).otherwise(-50.0)
    solved = targets.join(gathered, F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "source_size", "target", ((F.col("target") > 0) & ~open_).alias("full"),
        F.when(open_, F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)).otherwise(start).alias("multiplier"))
    solved = staged(solved, "multipliers")

    drawn = rated(sized, solved, most).where(f"size > 0 AND whole < {most}")
    missing = F.col("target") - F.col("whole_words")
    whole = rated(sized, solved, most).groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("whole_words"))
    need = solved.select("source", "target").join(whole.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))) \
        .select(F.col("source").alias("of"), missing.alias("missing"))
    spot = F.floor(F.col("rank") * RANGES)
    ranges = drawn.groupBy("source", spot.alias("spot")).agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("spot")) - F.col("words")
    cut = ranges.withColumn("before", before).join(need, F.col("source").eqNullSafe(F.col("of"))) \
        .where("before <= missing").groupBy("source").agg(
            F.max("spot").alias("cut"), F.max_by(F.col("missing") - F.col("before"), "spot").alias("room"))
    cut = staged(cut.withColumnRenamed("source", "of"), "cuts")
    within = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = drawn.join(cut, F.col("source").eqNullSafe(F.col("of"))).where(spot == F.col("cut")) \
        .withColumn("sum", F.sum("size").over(within)).groupBy("source").agg(
            F.max(F.when(F.col("sum") <= F.col("room"), F.col("rank"))).alias("last"),
            F.coalesce(F.max(F.when(F.col("sum") <= F.col("room"), F.col("sum"))), F.lit(0)).alias("used"))
    last = last.withColumnRenamed("source", "in").join(cut, F.col("in").eqNullSafe(F.col("of"))).select(
        "in", F.coalesce("last", F.col("cut") / RANGES - 1e-12).alias("last"), (F.col("room") - F.col("used")).alias("gap"))
    last = staged(last, "thresholds")
    # One more document, the one whose size is nearest to what is still missing, if it brings the source closer.
    near = F.abs(F.col("size") - F.col("gap"))
    filler = drawn.join(last, F.col("source").eqNullSafe(F.col("in"))).where((F.col("rank") > F.col("last")) & (near < F.col("gap"))) \
        .groupBy("source").agg(F.min(F.struct(near.alias("off"), "ticket")).alias("best")).select(
            F.col("source").alias("by"), F.col("best.ticket").alias("filler"))
    draws = staged(solved.join(last.drop("gap"), F.col("source").eqNullSafe(F.col("in")), "left").drop("in")
                   .join(filler, F.col("source").eqNullSafe(F.col("by")), "left").drop("by"), "draws")
    return draws.join(_closing(rated(sized, draws, most), most), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def _drawn_copies(most: int) -> Column:
    """Copies by rate and threshold alone."""
    more = (F.col("rank") <= F.col("last")) | F.coalesce(F.col("ticket") == F.col("filler"), F.lit(False))
    return F.when(F.col("size") > 0, F.col("whole") + F.when(more & (F.col("whole") < most), 1).otherwise(0)).otherwise(0).cast("int")


def _closing(rates: DataFrame, most: int) -> DataFrame:
    """For each source the copies of its smallest documents, by ticket, that bring it nearest to its target.

    Among equally near ways, the one that changes the fewest copies is taken. The smallest documents are found with a
    limit inside each task; the ways to copy them are compared in one expression for each source.
    """
    rates = rates.where("size > 0").select("source", "target", "size", "ticket", _drawn_copies(most).alias("copies"))
    sums = rates.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"))
    by_size = Window.partitionBy("source").orderBy("size", "ticket")
    small = rates.withColumn("place", F.dense_rank().over(by_size)).where(F.col("place") <= int(math.log(WAYS, most + 1)))
    small = small.groupBy("source", "ticket").agg(F.sum("size").alias("words"), F.first("copies").cast("long").alias("copies"))
    small = small.groupBy(F.col("source").alias("of")).agg(F.array_sort(F.collect_list(F.struct("words", "ticket", "copies"))).alias("small"))
    way = "struct<words: bigint, changes: bigint, copies: array<int>>"

    def extend(ways: Column, document: Column) -> Column:
        def copied(so_far: Column, n: int) -> Column:
            return F.struct((so_far["words"] + n * document["words"]).alias("words"),
                            (so_far["changes"] + F.abs(n - document["copies"])).alias("changes"),
                            F.array_append(so_far["copies"], F.lit(n)).alias("copies")).cast(way)
        return F.flatten(F.transform(ways, lambda so_far: F.array(*[copied(so_far, n) for n in range(most + 1)])))

    none = F.array(F.struct(F.lit(0).alias("words"), F.lit(0).alias("changes"), F.array().alias("copies"))).cast(f"array<{way}>")
    own = F.aggregate("small", F.lit(0).cast("long"), lambda total, d: total + d["words"] * d["copies"])
    nearest = F.array_min(F.transform(F.aggregate("small", none, extend), lambda w: F.struct(
        F.abs(F.col("goal") - w["words"]).alias("off"), w["changes"].alias("changes"), w["copies"].alias("copies"))))
    return small.join(sums, F.col("of").eqNullSafe(F.col("source"))).withColumn("goal", F.col("target") - F.col("taken") + own).select(
        "of", F.map_from_arrays(F.transform("small", lambda d: d["ticket"]), nearest["copies"]).alias("closing"))


def rated(sized: DataFrame, plan: DataFrame, most: int) -> DataFrame:
    """Sized documents with the whole copies and the rank that their rates give them."""
    plan = plan.withColumnRenamed("source", "plan_source")
    rates = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source").withColumn("rate", _rates(most))
    return rates.withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn(
        "part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0))).withColumn("rank", _rank())


def _sized(documents: DataFrame, prior: str | None) -> DataFrame:
    preference = F.lit(0.0) if prior is None else F.round(F.greatest(F.lit(-5.0), F.least(F.lit(5.0), F.log(F.coalesce(F.col(prior), F.lit(1.0))))), 1)
    sized = documents.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"), "preference": F.coalesce(preference, F.lit(0.0))})
    return sized.withColumn("ticket", F.xxhash64("doc_id", "source", "size"))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, most: int = 2,
                prior: str | None = None, others: tuple[str, ...] = ()) -> DataFrame:
    """How often each document enters a mix whose sources meet their word targets.

    Reads ``doc_id``, ``text``, ``source`` and, if named, a positive ``prior`` preference; other columns are
    ignored, but for those in ``others``, which are returned as well. Returns one row for each input row: doc_id, source, size (words), source_size, target, copies (0 to
    ``most``), taken (size times copies) and rate. Null sources form one source, the last. A null text has size 0 and no
    copies, nor has any document of an empty source. Choices follow from the rows alone, so reruns agree, and
    repeated rows are treated alike. An empty table gives no rows.
    """
    columns = ["doc_id", "source", "text", *([prior] if prior else [])]
    sized = staged(_sized(documents.select(*columns), prior).select("doc_id", "source", "size", "preference", "ticket"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = staged(balance(sized, word_targets(totals, weights, percent, most), most), "mix")
    copies = F.when(F.col("size") > 0, F.coalesce(F.try_element_at("closing", "ticket"), _drawn_copies(most))).otherwise(0)
    # Sizes are measured again rather than joined, so that long columns stay where they are.
    rows = _sized(documents.select(*columns, *others), prior) if others else sized
    return rated(rows, plan, most).withColumn("copies", copies.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"), "rate", *others)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents: weights 5, 2, 1 in turn over the sources, 150 % of all words, at most two copies.

    Within a source, short texts are preferred less than long ones.
    """
    documents = documents_of(spark, tables_dir)
    length = F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1))
    return mix_sources(documents.withColumn("preferred", length / (length + SHORT)), prior="preferred").select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")
