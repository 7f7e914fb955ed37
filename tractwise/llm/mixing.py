"""Mix sources to target weights by systematic sampling.

Every source gets a target size by its weight, at most ``max_repeats`` times its
own size; what a capped source cannot take goes to the others by weight.  All
documents of a source have the same expected number of copies (target size over
own size), but for the few longest: one long document can be much of a small
source, so their expected copies are whole numbers that keep the size taken near
the target, and the other documents make up the rest.  Documents stand in a fixed
order within their source, expected copies are summed up along that order from
one random offset, and a document is taken once for every whole number its step
crosses.  The order goes by size, so the sizes taken come as near the target as
whole documents allow, and it depends on the rows alone, so a rerun takes the
same documents.

The running sum is split into small blocks of a source (size class and hash), so
a source that holds most rows is spread over all tasks; only one row per block
is summed across a source.  Everything is DataFrame operations.

Edge cases: a null text has size 0, null is a source of its own, equal rows are
taken independently, a source whose documents are all empty has target 0 and is
not taken, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractwise.llm.tables import saved
from tractwise.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SALTS = 64
#: Blocks of the longest documents in a source that get a whole number of copies.
LONGEST_BLOCKS = 64


def word_count(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weight(*weights: float) -> Column:
    """Weights dealt to the sources in code point order, again and again."""
    return F.element_at(F.array(*map(F.lit, weights)), ((F.col("position") - 1) % len(weights) + 1).cast("int"))


def _with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add each source's target: ``level * weight``, at most ``max_repeats`` sizes.

    The level that hands out the whole size is found by raising it until no
    further source reaches its limit, which takes a few sums over the sources.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(level)
        total, taken, open_weight = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not total or not open_weight:
            break
        raised = (total - taken) / open_weight
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def _block_rates(blocks: DataFrame, sources: DataFrame, key: str, order: tuple[str, ...], max_repeats: float) -> DataFrame:
    """Add each block's expected copies per document (``rate``) and the documents before it (``before``).

    From the longest documents down, each block takes the whole number of copies
    that brings the sum so far nearest to its share of the target; what it takes
    too much or too little is left to the next.  Blocks after the first
    ``LONGEST_BLOCKS`` share what remains evenly and are summed up as one run.
    """
    longest_first = Window.partitionBy(key).orderBy(*(F.col(c).desc() for c in order))
    earlier = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (blocks.withColumn("rank", F.row_number().over(longest_first))
              .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    even = "if(source_size > 0, target / source_size, 0D)"
    wanted = f"if(b.size > 0, round((a.open + {even} * b.size) * b.n / b.size), round({even} * b.n))"
    copies = f"double(least(floor({float(max_repeats)}D * b.n), greatest(0D, {wanted})))"
    # ``open`` is the size that the blocks so far left to the next ones.
    steps = (f"aggregate(longest, named_struct('open', 0D, 'copies', array(0D)), (a, b) -> "
             f"transform(array({copies}), c -> named_struct("
             f"'open', a.open + {even} * b.size - c * b.size / b.n, 'copies', concat(a.copies, array(c))))[0])")
    planned = (ranked.where(F.col("rank") <= LONGEST_BLOCKS).groupBy(key)
               .agg(F.sort_array(F.collect_list(F.struct("rank", "n", "size"))).alias("longest"))
               .join(sources, key)
               .withColumn("steps", F.expr(steps))
               .withColumn("left", F.expr("source_size - aggregate(longest, 0L, (a, b) -> a + b.size)"))
               .withColumn("rest", F.expr(f"least({float(max_repeats)}D, greatest(0D, {even} + if(left > 0, steps.open / left, 0D)))"))
               .select(key, "source_size", "target", "rest", "steps.copies"))
    whole = F.col("rank") <= LONGEST_BLOCKS
    return (ranked.join(planned, key)
            .withColumn("rate", F.when(whole, F.get("copies", F.col("rank")) / F.col("n")).otherwise(F.col("rest")))
            .withColumn("before", F.when(whole, 0).otherwise(F.col("before"))))


def plan_copies(docs: DataFrame, size: Column, weight: Column, source: str = "source",
                identity: tuple[str, ...] = ("doc_id",), max_repeats: float = 3.0,
                seed: int = 17, into: str = "mix") -> DataFrame:
    """Add a struct column ``into``: size, source_size, target and copies of each row.

    ``weight`` is an expression over ``source`` and ``position``, the source's
    place in code point order (null last).  ``identity`` names the columns that
    tell documents apart; they order documents of like size.
    """
    mark = f"{into}_"
    while any(name.startswith(mark) for name in docs.columns):
        mark += "_"
    key, kind, salt, row_size, order = (mark + x for x in ("key", "class", "salt", "size", "order"))
    rows = (docs
            .withColumn(row_size, size)
            .withColumn(key, F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")))
            .withColumn(kind, F.floor(F.log2(F.col(row_size) + 1.0) * 8).cast("int"))
            .withColumn(order, F.xxhash64(F.lit(seed), *identity))
            .withColumn(salt, F.pmod(F.col(order), F.lit(SALTS)).cast("int")))
    blocks = saved(rows.groupBy(key, kind, salt).agg(F.count("*").alias("n"), F.sum(row_size).alias("size")),
                   "mixing-blocks")
    sources = (blocks.groupBy(key).agg(F.sum("size").alias("source_size"))
               .withColumn("source", F.when(F.col(key) != "", F.substring(key, 2, 2**31 - 1)))
               .withColumn("position", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
               .withColumn("weight", weight.cast("double")))
    sources = _with_targets(saved(sources, "mixing-sources"), max_repeats)
    offsets = (_block_rates(blocks, sources, key, (kind, salt), max_repeats)
               .select(key, kind, salt, F.struct(
                   "before", "source_size", "target", "rate",
                   (F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 20)) / F.lit(float(1 << 20))).alias("start"),
               ).alias(mark)))
    place = F.row_number().over(Window.partitionBy(key, kind, salt).orderBy(row_size, order)) + F.col(f"{mark}.before")
    # Starts are multiples of 2**-20, so the small addend only mends sums rounded to just below a whole number.
    reached = lambda at: F.floor(F.col(f"{mark}.start") + F.col(f"{mark}.rate") * at + F.lit(1e-9))
    return (rows.join(offsets, [key, kind, salt])
            .withColumn(order, place)
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
                F.col(row_size).alias("size"), F.col(f"{mark}.source_size"), F.col(f"{mark}.target"),
                (reached(F.col(order)) - reached(F.col(order) - 1)).cast("int").alias("copies")).alias(into)))


def mix_rows(docs: DataFrame, size: Column, weight: Column, **options) -> DataFrame:
    """The mix itself: every document as often as the plan takes it, columns unchanged."""
    into = "mix"
    while into in docs.columns:
        into += "_"
    planned = plan_copies(docs, size, weight, into=into, **options)
    return (planned.where(F.col(f"{into}.copies") > 0)
            .withColumn(into, F.explode(F.sequence(F.lit(1), F.col(f"{into}.copies"))))
            .drop(into))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words each document gives to a mix with source weights 5, 2 and 1 in turn."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    planned = plan_copies(docs, F.col("size"), cycled_weight(5, 2, 1))
    return planned.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                          (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
