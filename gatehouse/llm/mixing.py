"""Mixing sources to target weights by a low-discrepancy schedule, in DataFrame functions only.

The mix is a row of slots. Slot i belongs to the source into whose share of the
line from 0 to 1 the fraction of i times the golden ratio falls, so every stretch
of the mix is close to the targets. A source's texts follow each other in shuffled
order, again from the start when they end, and its slots cut them into blocks of
equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.llm.components import settle

GOLDEN = 0.6180339887498949
CELLS = 1024


def count_words(text: str) -> Column:
    """Number of runs of characters other than space and the controls 0x09 to 0x0D; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, source: str = "source", size: str = "size", weights: tuple[int, ...] = (5, 2, 1),
                   most_repeats: int = 3) -> DataFrame:
    """How much of each source the mix takes: ``nr``, the source, ``source_size``, ``target``.

    Sources in the order of their names, null last, get the weights in turn, again from the first
    when they end. The targets sum to the size of all sources. None is above most_repeats times its
    source's size; what is over goes to the others by weight.
    """
    sources = sizes.groupBy(source).agg(F.sum(size).alias("source_size"))
    # A handful of rows from here on, one per source.
    named = Window.orderBy(F.col(source).isNull(), source)
    sources = (sources.withColumn("nr", F.row_number().over(named))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("nr") - 1) % len(weights) + 1))
               .withColumn("most", most_repeats * F.col("source_size")))
    before = Window.orderBy(F.col("most") / F.col("weight"), "nr").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If those before a source are at their bound, the rest have this much per weight. The true level is the highest.
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0)))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("nr", source, "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def with_sum_before(rows: DataFrame, group: str, bucket: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the sum of a value over all rows before each one in its group.

    Buckets must follow the order. They are summed first, so no task sorts a whole group.
    """
    rows = rows.withColumn("__value", value)
    past = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, bucket).agg(F.sum("__value").alias("__sum"))
              .select(group, bucket, F.coalesce(F.sum("__sum").over(past), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("__before", F.coalesce(F.sum("__value").over(inside), F.lit(0))).join(starts, [group, bucket])
            .withColumn(name, F.col("__start") + F.col("__before")).drop("__value", "__before", "__start"))


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``nr`` and the source's words ``low`` to ``high`` that fill it, counted over all repeats."""
    past = Window.orderBy("nr")
    total = F.sum("target").over(past.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    shares = (targets.where("target >= 1").withColumn("to", F.sum("target").over(past) / total)
              .withColumn("from", F.coalesce(F.lag("to").over(past), F.lit(0.0)))
              .withColumn("to", F.when(F.lead("nr").over(past).isNull(), 1.0).otherwise(F.col("to"))))
    cells = shares.select("nr", "from", "to", F.explode(F.sequence(
        F.floor(F.col("from") * CELLS), F.floor(F.col("to") * CELLS))).alias("cell"))
    points = spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1).alias("x"))
    drawn = (points.withColumn("cell", F.floor(F.col("x") * CELLS)).join(cells, "cell")
             .where("x >= from AND x < to").select("slot", "nr"))
    # Every source has one slot at the start, however small its share is.
    drawn = drawn.union(shares.select(-F.col("nr"), "nr")).withColumn("stretch", F.floor(F.col("slot") / 512))
    ranked = with_sum_before(drawn, "nr", "stretch", ["slot"], F.lit(1), "rank")
    counts = drawn.groupBy("nr").agg(F.count("*").alias("n"))
    words = F.floor("target")
    edge = lambda rank: rank * F.floor(words / F.col("n")) + F.floor(rank * (words % F.col("n")) / F.col("n"))
    return (ranked.join(counts, "nr").join(targets.select("nr", "target"), "nr")
            .select("slot", "nr", edge(F.col("rank")).alias("low"), edge(F.col("rank") + 1).alias("high")).where("low < high"))


def mix_sources(sizes: DataFrame, targets: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
                slots: int = 1 << 18) -> DataFrame:
    """The mix as pieces of texts: ``slot``, the key, ``start`` and ``length`` in words.

    ``sizes`` has a row per text, ``targets`` comes from source_targets(). Reading the slots in order gives
    the sources in their shares at any point. A source repeats only when all its texts were taken. Texts
    without words and sources with a target below one word aren't in the mix. Repeated rows are texts
    of their own. Every run gives the same mix. An empty table gives an empty result.
    """
    rows, words = sizes.agg(F.count("*"), F.sum(size)).first()
    buckets, width = int(rows ** 0.5) + 1, max(1, -(-(words or 0) // slots))
    texts = (sizes.where(F.col(size) > 0).join(targets.select(F.col(source).alias("__source"), "nr"),
                                               F.col(source).eqNullSafe(F.col("__source")))
             .select("nr", F.col(key).alias("key"), F.col(size).alias("words"), F.xxhash64(F.lit("mix"), key).alias("h"))
             .withColumn("bucket", F.pmod("h", F.lit(buckets))))
    texts = with_sum_before(texts, "nr", "bucket", ["h", "key", "words"], F.col("words"), "begin")
    # Texts and slots meet in stretches of a source about as long as a slot, at the first place they share.
    texts = texts.select("nr", "key", "begin", (F.col("begin") + F.col("words")).alias("end"), F.explode(F.sequence(
        F.floor(F.col("begin") / width), F.floor((F.col("begin") + F.col("words") - 1) / width))).alias("cell"))
    lengths = targets.select("nr", "source_size")
    turns = (schedule(sizes.sparkSession, targets, slots).join(lengths, "nr")
             .withColumn("turn", F.explode(F.sequence(F.floor(F.col("low") / F.col("source_size")), F.floor((F.col("high") - 1) / F.col("source_size")))))
             .select("slot", "nr", F.greatest(F.lit(0), F.col("low") - F.col("turn") * F.col("source_size")).alias("low"),
                     F.least("source_size", F.col("high") - F.col("turn") * F.col("source_size")).alias("high"))
             .select("slot", "nr", "low", "high", F.explode(F.sequence(
                 F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))).alias("cell")))
    first = F.greatest("begin", "low")
    return (texts.join(turns, ["nr", "cell"]).where((first < F.least("end", "high")) & (F.floor(first / width) == F.col("cell")))
            .select("slot", F.col("key").alias(key), (first - F.col("begin")).alias("start"), (F.least("end", "high") - first).alias("length")))


def word_sizes(df: DataFrame, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """The key, source and ``size`` in words of every text, counted once and written."""
    return settle(df.select(key, source, count_words(text).alias("size")), "sizes")
