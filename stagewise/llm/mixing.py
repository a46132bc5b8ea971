"""Mix document sources to target weights with a low-discrepancy schedule.

Every source gets a target number of words from its weight, but never more than
a few passes over its own text. The documents of a source are shuffled by a
keyed hash and laid end to end; this stream is cut into blocks of equal length.
A schedule of slots decides which source comes next: slot ``i`` maps the golden
ratio point ``frac(i * phi)`` through the cumulative targets, so that every
stretch of the schedule is close to the target mix. The r-th slot of a source
takes that source's r-th block.

Only DataFrame functions are used. No source, however large, is handled by one
task: its documents and slots are split into buckets before they are ranked.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagewise.llm.shared import BLANKS, checkpointed, documents, with_running_start

WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2
BLOCK_WORDS = 1024
BUCKET_ROWS = 4096
# The golden ratio's fraction times 2^31, made odd: multiples modulo 2^31 visit every point once.
GOLDEN_STEP, POINTS = 1327217885, 1 << 31


def word_count(text: str):
    """Number of words, which are runs of anything but ASCII white space; 0 for a null text."""
    trimmed = F.btrim(F.col(text), F.lit(BLANKS))
    words = F.size(F.split(trimmed, "[ \\t-\\r]+"))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", 0).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   passes: int = PASSES) -> DataFrame:
    """Targets for sources given as ``(no_source, src, source_size)``.

    Weights repeat over the sources in code-point order, the missing source last. A source whose part would
    exceed ``passes`` times its size stops there and the others share the rest by weight. With sources in order
    of the level at which they stop, the common level is where the words that are left, divided by the weights
    that are left, no longer reach the next source's stop.
    """
    place = F.row_number().over(Window.orderBy("no_source", "src")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_stop = Window.orderBy("stop", "no_source", "src")
    up_to = by_stop.rowsBetween(Window.unboundedPreceding, 0)
    onward = by_stop.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(Window.partitionBy()) - F.sum("most").over(up_to) + F.col("most")
             ) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", weight.cast("double"))
        .withColumn("most", (F.col("source_size") * passes).cast("double"))
        .withColumn("stop", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .select("no_source", "src", "source_size", "target")
    )


def source_schedule(targets: DataFrame, slots: int, cells: int) -> DataFrame:
    """Slots dealt to sources: ``(no_source, src, slot, turn)``, where ``turn`` counts a source's slots from 0.

    The unit interval is cut into ``cells`` equal cells, which turns the look-up of a point among the sources'
    intervals into a join on the cell.
    """
    order = Window.orderBy("no_source", "src")
    upto = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0))
    whole = F.sum("target").over(Window.partitionBy())
    spans = (
        targets.where("target > 0")
        .withColumn("high", upto / whole).withColumn("low", (upto - F.col("target")) / whole)
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))))
        .select("no_source", "src", "low", "high", "cell")
    )
    points = (
        targets.sparkSession.range(slots).withColumnRenamed("id", "slot")
        .withColumn("point", ((F.col("slot") + 1) % POINTS * GOLDEN_STEP % POINTS) / POINTS)
        .withColumn("cell", F.floor(F.col("point") * cells))
        .withColumn("stretch", F.floor(F.col("slot") / BUCKET_ROWS)).withColumn("one", F.lit(1).cast("long"))
    )
    dealt = points.join(spans, "cell").where("point >= low and point < high")
    ranked = with_running_start(dealt, ["no_source", "src"], "stretch", ["slot"], "one", "turn")
    return ranked.select("no_source", "src", "slot", "turn")


def _planned(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, passes: int = PASSES,
             block_words: int = BLOCK_WORDS, seed: int = 7) -> DataFrame:
    """The columns of ``mix_sources`` and ``places``: where each pass that takes the document begins with it.

    A place is a slot and the position in the source's stream, which orders documents that begin in one slot.
    """
    sized = checkpointed(docs.select(
        "doc_id", F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("src"),
        word_count("text").alias("size")))
    sizes = checkpointed(sized.groupBy("no_source", "src").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")))
    n_sources, words, rows = sizes.agg(F.count("*"), F.coalesce(F.sum("source_size"), F.lit(0)),
                                       F.coalesce(F.sum("n"), F.lit(0))).first()
    targets = checkpointed(source_targets(sizes.drop("n"), weights, share, passes))
    slots = math.ceil(share * words / block_words) + n_sources
    schedule = source_schedule(targets, slots, max(1024, n_sources)).withColumnRenamed("turn", "block")

    bits = max(0, math.ceil(math.log2(max(1, rows / BUCKET_ROWS))))
    placed = with_running_start(
        sized.withColumn("shuffled", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("bucket", F.shiftright("shuffled", 63 - bits)),
        ["no_source", "src"], "bucket", ["shuffled", "doc_id", "size"], "size", "start")
    # Where a document lies in its source's stream, once for each pass over the source, cut at block borders.
    begin = F.col("turn") * F.col("source_size") + F.col("start")
    pieces = (
        placed.join(targets, ["no_source", "src"])
        .withColumn("length", F.round("target").cast("long"))
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
        .withColumn("begin", begin).withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("length")))
        .withColumn("block", F.explode_outer(F.when(
            F.col("end") > F.col("begin"),
            F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))))
        .withColumn("words", F.when(
            F.col("block").isNotNull(),
            F.least("end", (F.col("block") + 1) * block_words) - F.greatest("begin", F.col("block") * block_words)))
    )
    place = F.struct("slot", "begin")
    firsts = [F.min(F.when((F.col("turn") == i) & F.col("slot").isNotNull(), place)) for i in range(passes)]
    return (
        pieces.join(schedule, ["no_source", "src", "block"], "left")
        .withColumn("slot", F.when(F.col("words") > 0, F.coalesce("slot", F.lit(slots) + F.col("block"))))
        .groupBy("no_source", "src", "bucket", "row_in_bucket", "doc_id", "size", "source_size", "target")
        .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken"), F.min("slot").alias("first_slot"),
             F.array_compact(F.array(*firsts)).alias("places"))
        .select("doc_id", "size", "source_size", "target", "taken", "first_slot", "places")
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, and when it first appears in the schedule.

    Reads ``doc_id, text, source`` and returns one row per input row: ``doc_id, size, source_size, target,
    taken, first_slot``. Null, empty and blank texts have size 0 and are never taken; a null source is a source
    of its own. Other columns are ignored. An empty input gives an empty result. The order of a source's
    documents depends on ``seed`` and the rows alone, so reruns agree. Blocks that the schedule left over come
    after its last slot, which makes each source's words equal its target to within one word. Options are
    ``weights``, ``share``, ``passes``, ``block_words`` and ``seed``.
    """
    return _planned(docs, **options).drop("places")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: every row of ``docs`` as often as the mix takes it, in the order of the schedule.

    Each pass over a document has a slot of its own. A document is kept whole where its first block stands, also if
    the end of its source's stream cuts it. Documents that the mix does not take are left out. The columns of
    ``docs`` are kept. If rows share a ``doc_id``, all of them follow the one taken in most passes.
    """
    plan = (
        _planned(docs, **options).where("taken > 0").groupBy("doc_id")
        .agg(F.max(F.struct(F.size("places").alias("n"), "places"))["places"].alias("places"))
        .select(F.col("doc_id").alias("id"), "places")
    )
    # Whole rows travel as one column, so that their names cannot clash with those used here.
    rows = docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))
    return (
        rows.join(plan, F.col("key").eqNullSafe(F.col("id")))
        .withColumn("place", F.explode("places")).orderBy("place", "id").select("row.*")
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the whole documents table: weights 5, 2, 1 in turn, 150% of all words, at most two passes."""
    return mix_sources(documents(spark, data_dir))
