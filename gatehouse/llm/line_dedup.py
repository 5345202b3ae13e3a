"""Fuzzy line de-duplication over a whole collection, in DataFrame functions only.

A line is the set of all its character shingles. The smallest hashes of its pairs of
words, or of its shingles if it has few words, are its MinHash signature; runs of neighbouring ones are its bands. Lines
that share a band are compared exactly, by their whole sets, unless links to others
have joined them already. Of each group only the first line stays, wherever its
copies stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.bitmaps import mark_possible
from gatehouse.llm.components import connected_components, settle

SIGNATURE = 64
ROWS = 4
# Two neighbouring words say more than a run of characters, and one change loses two pairs of them.
PAIR_ROWS = 2
# Lines with fewer words are signed by all their shingles, those with at least FEW by pairs of words too.
FEW, MANY = 12, 16
# So are lines with more characters a word, as in scripts without spaces.
LONG_WORDS = 10
# Sets below this size also get bands of two, so that no similar pair of them can miss each other.
SMALL = 16
# So often each line is compared with a few others before all pairs are.
TURNS = 3
# A sketch has so many times 64 bits.
SKETCH = 16


def split_lines(df: DataFrame, text: str, key: str) -> DataFrame:
    """``id``, ``nr``, ``line`` and its hash ``h`` for every line with something else than white space."""
    return (df.select(F.col(key).alias("id"), F.posexplode(F.split(text, "\n")).alias("nr", "line"))
            .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("h", F.xxhash64("line")))


def runs(size: int, line: str = "line") -> Column:
    """The hashes of all runs of ``size`` characters in a line, in order; a shorter line is one run."""
    # Characters of four bytes each, so that any run is found at once.
    return F.transform(F.array(F.encode(line, "UTF-32")), lambda units: F.when(
        F.length(units) <= 4 * size, F.array(F.xxhash64(units))).otherwise(F.transform(
            F.sequence(F.lit(1), F.length(units) - (4 * size - 1), F.lit(4)),
            lambda at: F.xxhash64(F.substring(units, at, F.lit(4 * size))))))[0]


def shingles(size: int, line: str = "line") -> Column:
    """The distinct hashes of all runs of ``size`` characters in a line."""
    return F.array_distinct(runs(size, line))


def word_pairs() -> Column:
    """The distinct hashes of every word of ``line`` with the next one."""
    return F.array_distinct(F.transform(F.array(F.split("line", " ")), lambda words: F.transform(
        words, lambda word, at: F.xxhash64(word, F.get(words, at + 1))))[0])


def smallest(hashes: str) -> Column:
    return F.slice(F.sort_array(hashes), 1, SIGNATURE)


def bands(s: str, rows: int) -> Column:
    """A hash of each marked run of so many neighbours among the smallest hashes of a line.

    A run survives only if none of its members changes, and starts where a hash
    says so, not at a fixed place, so that a lost member moves no other run. The
    fewer members a line has, the more of its runs are marked.
    """
    marked = f"({s}[at - 1] & CASE WHEN size({s}) >= 48 THEN 7 WHEN size({s}) >= 24 THEN 3 ELSE 0 END) = 0"
    run = ", ".join(f"{s}[at + {k - 1}]" for k in range(rows))
    return F.expr(f"""CASE WHEN size({s}) <= {rows} THEN array(xxhash64({s})) ELSE transform(
        filter(sequence(1, size({s}) - {rows - 1}), at -> at = 1 OR {marked}), at -> xxhash64({run})) END""")


def small_bands(s: str) -> Column:
    """A hash of every two neighbours in a set below SMALL; larger sets have none."""
    return F.expr(f"""CASE WHEN size({s}) BETWEEN 2 AND {SMALL - 1} THEN
        transform(sequence(1, size({s}) - 1), at -> xxhash64({s}[at - 1], {s}[at])) ELSE array() END""")


def possible(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Most lines whose hash isn't wanted left out, before their text is shuffled."""
    return mark_possible(lines, wanted, "h", "maybe").where("maybe").drop("maybe")


def linked(pairs: DataFrame, texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """The pairs (a, b) that are similar by their whole sets, which have ``n`` members together.

    The lines travel as text, an eighth of the size of their sets.
    """
    sides = pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "two"), "b")
    shared = F.size(F.array_intersect(runs(size, "one"), runs(size, "two")))
    return sides.where(shared * (1 + threshold) >= threshold * F.col("n") - 1e-9).select("a", "b")


def sketch_sets(texts: DataFrame, size: int) -> DataFrame:
    """``n``, the size of each line's set, and bits that tell whether an odd number of its members falls on them."""
    members = texts.select("h", F.explode_outer(shingles(size)).alias("x"))
    bit = F.expr("shiftleft(1L, cast(x & 63 AS int))")
    return members.groupBy("h").agg(F.count("*").alias("n"), *[
        F.coalesce(F.bit_xor(F.when(F.expr(f"(x >> 6 & {SKETCH - 1}) = {k}"), bit)), F.lit(0)).alias(f"bits{k}") for k in range(SKETCH)])


def may_link(threshold: float) -> str:
    """Whether the sketches of x and y leave it open that their sets are similar.

    Sketches never differ in more bits than the sets do in members.
    """
    apart = " + ".join(f"bit_count(x.bits{k} ^ y.bits{k})" for k in range(SKETCH))
    return f"""least(x.n, y.n) >= {threshold - 1e-9} * greatest(x.n, y.n)
        AND ({apart}) * {1 + threshold} <= {1 - threshold + 1e-9} * (x.n + y.n)"""


def close_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (h, end) of lines that may be similar, once each as (a, b), with the size ``n`` of both sets."""
    pairs = pairs.select(F.greatest("h", "end").alias("a"), F.least("h", "end").alias("b")).distinct()
    return (pairs.join(sketches.alias("x"), F.col("a") == F.col("x.h")).join(sketches.alias("y"), F.col("b") == F.col("y.h"))
            .where(may_link(threshold)).select("a", "b", (F.col("x.n") + F.col("y.n")).alias("n")))


def with_group(rows: DataFrame, groups: DataFrame, line: str, name: str) -> DataFrame:
    """Add the group of a line; a line without links is a group of its own."""
    return rows.join(groups.toDF(line, name), line, "left").withColumn(name, F.coalesce(name, line))


def group_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def end_pairs(met: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """Each line with one line of the first and of the last group in each of its bands, if that isn't its own group.

    Every turn and band takes other lines of these groups.
    """
    grouped = with_group(met, groups, "h", "component")
    one = F.struct("component", F.xxhash64("h", "band", F.lit(turn)).alias("order"), "h")
    ends = grouped.groupBy("band").agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low.component != high.component")
    return (grouped.join(ends, "band").select("h", "component", F.explode(F.array("low", "high")).alias("end"))
            .where("component != end.component").select("h", F.col("end.h").alias("end")))


def open_pairs(met: DataFrame, groups: DataFrame, sketches: DataFrame, threshold: float, block: int) -> DataFrame:
    """All pairs that share a band, are in different groups and may be similar.

    Large bands are cut into blocks, and every pair of blocks is joined on its own.
    """
    grouped = with_group(met, groups, "h", "component")
    mixed = (grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("met"))
             .where("low != high").select("band", F.ceil(F.col("met") / block).cast("int").alias("parts")))
    dealt = settle(grouped.join(mixed, "band").select("band", "h", "component", "parts").join(sketches, "h")
                   .withColumn("part", F.pmod(F.xxhash64("h"), "parts").cast("int")), "open_lines")
    one = dealt.withColumn("other", F.explode(F.sequence("part", F.col("parts") - 1))).alias("x")
    two = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), "part"))).alias("y")
    apart = F.expr(f"""x.band = y.band AND x.part = y.other AND x.other = y.part AND x.component != y.component
        AND (x.part != y.part OR x.h > y.h) AND {may_link(threshold)}""")
    return (one.join(two, apart).select(F.greatest("x.h", "y.h").alias("a"), F.least("x.h", "y.h").alias("b"),
                                        (F.col("x.n") + F.col("y.n")).alias("n")).distinct())


def similar_lines(lines: DataFrame, threshold: float, size: int, block: int = 512) -> DataFrame:
    """``node`` and ``component`` for the hashes of all lines that have a near copy."""
    none = F.array().cast("array<bigint>")
    whole = (F.size("w") < MANY) | (F.length("line") > LONG_WORDS * F.size("w"))
    signed = (lines.select("h", "line", word_pairs().alias("w"))
              .select("h", smallest("w").alias("w"), F.when(whole, smallest(shingles(size))).alias("s")))
    own = F.concat(F.when(F.size("w") >= FEW, bands("w", PAIR_ROWS)).otherwise(none),
                   F.when(F.col("s").isNotNull(), F.concat(bands("s", ROWS), small_bands("s"))).otherwise(none))
    # Every line has a band; explode() would compute them twice to make sure.
    banded = signed.select("h", F.explode_outer(own).alias("band")).repartition("band")
    shared = banded.groupBy("band").agg(F.min("h").alias("low"), F.max("h").alias("high")).where("low != high").select("band")
    # Few bands have two lines, so they are looked up without sorting all. Copies of a line are one node.
    met = settle(banded.join(shared.hint("shuffle_hash"), "band").distinct(), "line_bands")
    texts = settle(possible(lines, met.select("h").distinct()).groupBy("h").agg(F.first("line").alias("line")), "line_texts")
    sketches = settle(sketch_sets(texts, size), "line_sketches")
    groups = texts.select(F.col("h").alias("node"), F.col("h").alias("component"))
    # One link is enough to join two large groups, so all pairs are compared only where a few don't do.
    for turn in range(TURNS):
        few = close_pairs(end_pairs(met, groups, turn), sketches, threshold)
        groups = settle(connected_components(group_links(groups).union(linked(few, texts, threshold, size))), "line_groups")
    more = linked(open_pairs(met, groups, sketches, threshold, block), texts, threshold, size)
    return connected_components(group_links(groups).union(more))


def drop_repeated_lines(df: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8,
                        size: int = 7) -> DataFrame:
    """Keep one line of every group of equal or similar lines, the first by key and place.

    All columns stay; ``text`` loses the dropped lines, and ``n_dropped_lines`` says
    how many. Lines of white space only stay as they are. Two lines are similar
    if their sets of ``size``-character shingles have a Jaccard similarity of at
    least the threshold. A null text stays null, an empty one empty. Keys must be
    unique and not null. An input column n_dropped_lines is replaced.
    """
    lines = split_lines(df, text, key)
    groups = similar_lines(lines, threshold, size).withColumnRenamed("node", "h")
    places = settle(lines.select("id", "nr", "h").join(groups, "h", "left")
                    .select("id", "nr", F.coalesce("component", "h").alias("line")), "line_places")
    firsts = places.groupBy("line").agg(F.min(F.struct("id", "nr")).alias("first"), F.count("*").alias("n")).where("n > 1")
    dropped = (places.join(firsts, "line").where(F.struct("id", "nr") != F.col("first"))
               .groupBy("id").agg(F.collect_set("nr").alias("__drop")).withColumnRenamed("id", "__id"))
    rest = F.expr(f"array_join(filter(split(`{text}`, '\n'), (line, nr) -> NOT array_contains(__drop, nr)), '\n')")
    columns = [c for c in df.columns if c != "n_dropped_lines"]
    return (df.join(dropped, F.col(key) == F.col("__id"), "left")
            .select(*[F.when(F.col("__drop").isNull(), F.col(text)).otherwise(rest).alias(text) if c == text else F.col(f"`{c}`")
                      for c in columns], F.coalesce(F.size("__drop"), F.lit(0)).alias("n_dropped_lines")))
