"""Document fingerprints that tell how much two versions of a text differ.

Each sentence or line of a text is hashed into three cells of a small sketch
(an invertible Bloom lookup table). Subtracting two sketches leaves only what
differs; peeling cells that hold a single digest recovers the differing
digests one after another. If too much differs, peeling fails and a larger
sketch, split into groups of cells, is tried, twice as large each time. Only
DataFrame expressions are used, so a sketch never leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 24  # three tables of eight
ROUNDS = 12
GROUP_LOAD = 10
PIECE_END = r"\n|(?<=[.!?]) "
LOWEST = -(1 << 63)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def digests(text: Column) -> Column:
    """The distinct 64-bit digests of the text's sentences and lines."""
    return F.array_distinct(F.transform(F.split(text, PIECE_END), lambda piece: F.xxhash64(piece)))


def _cell(n: Column, x: Column, k: Column) -> Column:
    return F.struct(n.cast("int").alias("n"), x.cast("long").alias("x"), k.cast("long").alias("k"))


def _falls_in(digest: Column, cell: Column) -> Column:
    """Whether the digest belongs to the cell; three of its bits pick one in each table."""
    return digest.bitwiseAND(cell["bits"]) == cell["value"]


def _cells() -> Column:
    return F.array(*[
        F.struct(F.lit(7 << 3 * table).cast("long").alias("bits"), F.lit(slot << 3 * table).cast("long").alias("value"))
        for table in range(CELLS // 8) for slot in range(8)])


def sketch(items: Column) -> Column:
    """The cells (count, xor of digests, xor of checksums) of some digests."""
    return F.transform(_cells(), lambda cell: F.aggregate(
        F.filter(items, lambda d: _falls_in(d, cell)), _cell(F.lit(0), F.lit(0), F.lit(0)),
        lambda held, d: _cell(held["n"] + 1, held["x"].bitwiseXOR(d), held["k"].bitwiseXOR(F.xxhash64(d)))))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda p, q: _cell(p["n"] - q["n"], p["x"].bitwiseXOR(q["x"]), p["k"].bitwiseXOR(q["k"])))


def peel(difference: Column) -> Column:
    """How many digests a subtracted sketch holds; null if it holds too many."""

    def single(cells: Column) -> Column:
        return F.array_distinct(F.filter(cells, lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["x"]) == c["k"])))

    def take(state: Column, singles: Column) -> Column:
        rest = F.zip_with(state["cells"], _cells(), lambda c, place: F.aggregate(
            F.filter(singles, lambda s: _falls_in(s["x"], place)), c,
            lambda left, s: _cell(left["n"] - s["n"], left["x"].bitwiseXOR(s["x"]), left["k"].bitwiseXOR(s["k"]))))
        return F.struct(rest.alias("cells"), (state["found"] + F.size(singles)).alias("found"))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda state, _: _with(single(state["cells"]), lambda s: F.when(F.size(s) == 0, state).otherwise(take(state, s))),
        lambda state: F.when(~F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["x"] != 0)), state["found"]))


def _in_groups(a: Column, b: Column, groups: Column, shift: int, count: Callable[[Column, Column], Column]) -> Column:
    """The sum of ``count`` over groups of digests, dealt out by their bits."""

    def part(items: Column, g: Column) -> Column:
        return F.filter(items, lambda d: F.pmod(F.shiftright(d, shift), groups) == g)

    return F.aggregate(F.sequence(F.lit(0).cast("long"), groups - 1), F.lit(0), lambda total, g: total + _with(
        F.struct(part(a, g).alias("a"), part(b, g).alias("b")), lambda both: count(both["a"], both["b"])))


def differing(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """How many digests are in one of ``a``, ``b`` only.

    If the two ready sketches hold too much, the digests are dealt into groups
    with a sketch each, and a group that fails again into two larger halves.
    What not even those can peel, such as digests that share all their cells,
    is counted from the digests.
    """

    def peeled(x: Column, y: Column) -> Column:
        return peel(subtract(sketch(x), sketch(y)))

    def exact(x: Column, y: Column) -> Column:
        return F.size(F.array_except(x, y)) + F.size(F.array_except(y, x))

    def group(x: Column, y: Column) -> Column:
        halves = _in_groups(x, y, F.lit(2).cast("long"), 50, lambda p, q: F.coalesce(peeled(p, q), exact(p, q)))
        return F.coalesce(peeled(x, y), halves)

    def few(x: Column, y: Column) -> Column:
        return _with(F.ceil((F.size(x) + F.size(y) + 1) / F.lit(GROUP_LOAD)), lambda n: _in_groups(x, y, n, 32, group))

    # Two levels of groups: every digest is looked at once for each group of its level.
    larger = _with(F.ceil(F.sqrt((F.size(a) + F.size(b)) / F.lit(GROUP_LOAD))), lambda n: _in_groups(a, b, n, 12, few))
    return F.coalesce(peel(subtract(sketch_a, sketch_b)), larger)


def likeness(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """1 for equal sets of sentences, 0 for disjoint ones."""
    return 1 - differing(a, b, sketch_a, sketch_b) / (F.size(a) + F.size(b))


def as_text(items: Column, cells: Column) -> Column:
    """The fingerprint as text: number of digests and the cells in hex."""
    return F.concat_ws(":", F.size(items), F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c["x"]), 16, "0")), ""))


def with_next_text(documents: DataFrame) -> DataFrame:
    """``doc_id, text, items, cells`` and the same of the next document as
    ``next_*``, in descending order of doc_id; the first follows the last.

    Rows are dealt out by ranges of doc_id. The highest row of each range is
    also sent to the range above it, where it ends the order, so no task ever
    needs more than its own range.
    """
    spark = documents.sparkSession
    docs = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("place"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(
        F.percentile_approx("place", [k / ranges for k in range(1, ranges)], 100 * ranges).alias("edges"),
        F.max("place").alias("top")).first()
    top = found["top"] if found["top"] is not None else 0
    edges = sorted({e for e in found["edges"] or [] if e < top})
    bounds = F.array(*map(F.lit, edges)).cast("array<long>")
    own = F.size(F.filter(bounds, lambda e: e < F.col("place")))
    repeat = F.when(F.col("place") == top, 0).when(F.array_contains(bounds, F.col("place")), own + 1)
    dealt = docs.withColumn("to", F.explode(F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("is_end")),
        F.when(repeat.isNotNull(), F.struct(repeat.alias("range"), F.lit(True).alias("is_end")))))))
    ready = (
        dealt.select("doc_id", "text", "place", "to.range", "to.is_end").repartition("range")
        .withColumn("items", digests(F.col("text"))).withColumn("cells", sketch(F.col("items"))))
    order = Window.partitionBy("range").orderBy("is_end", F.desc("place"), F.xxhash64("text"))
    return ready.select(
        "doc_id", "text", "items", "cells", "is_end",
        *[F.lead(c).over(order).alias(f"next_{c}") for c in ("text", "items", "cells")]).where("not is_end").drop("is_end")


def fingerprint_versions(documents: DataFrame) -> DataFrame:
    """One row per document: the fingerprints of its text and of an edited
    version, and how alike they and its neighbour are.

    The edited version replaces the last third of the text by the start of
    the next document. A null text is empty. Repeated rows stay and count as
    neighbours of one another; null ids come last. Other columns are ignored.
    """
    n_chars = F.length("text")
    swapped = F.floor(n_chars / 3).cast("int")
    edited = with_next_text(documents).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n_chars - swapped), F.substring("next_text", F.lit(1), swapped)))
    edited = edited.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "items", "cells", "next_items", "next_cells", digests(F.col("edited")).alias("edited_items"))
    edited = edited.withColumn("edited_cells", sketch(F.col("edited_items")))
    names = ("items", "cells")
    own, other, after = ([F.col(p + n) for n in names] for p in ("", "edited_", "next_"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(*own).alias("fingerprint"), as_text(*other).alias("edited_fingerprint"),
        likeness(own[0], other[0], own[1], other[1]).alias("near_edited"),
        likeness(own[0], after[0], own[1], after[1]).alias("near_next"))
