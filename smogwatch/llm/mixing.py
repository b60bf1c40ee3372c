"""Mix sources to target weights by systematic sampling.

Targets. Sources share ``share`` times the corpus size by weight. No source gets more
than ``max_repeats`` times its own size; what it cannot take goes to the others by weight.

Sampling. Every document of a source is expected ``target / source size`` times. Walking
the source in a fixed order, the running sum of expected copies plus one random offset
crosses whole numbers; a document is taken once for each crossing. Documents are walked by
size class, so each class, and with it the source, comes out near its share of words.

The running sum needs no global sort: documents fall into cells (source, size class, hash
slot), cells are counted, and a document's position is its cell's start plus its place in
the cell. A source that holds most of the rows is spread over all its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.frames import broadcast_if_small, checkpointed


SLOTS = 256
CLASSES_PER_OCTAVE = 8


def word_count(text: Column) -> Column:
    """Number of words: places where a word begins; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight: Column, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size`` and what ``weight`` reads).

    A source is capped when its cap per weight lies under the level that the sources after
    it, in order of cap per weight, would share; sources are few, one row each.
    """
    by_ratio = Window.partitionBy(F.lit(0)).orderBy("_ratio", "_rank")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("_weight", weight.cast("double")).withColumn(
        "_cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    level = (
        ranked.withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_left", F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
        .withColumn("_open", F.col("_ratio") > F.col("_level"))
        # Every source after the first open one shares that one's level.
        .withColumn("_shared", F.min(F.when(F.col("_open"), F.struct("_ratio", "_rank", "_level"))).over(everything))
    )
    target = F.when(F.col("_open"), F.col("_weight") * F.col("_shared._level")).otherwise(F.col("_cap"))
    return level.withColumn("target", F.least(target, F.col("_cap"))).select(*sizes.columns, "target")


def cyclic_weights(weights: tuple[float, ...]) -> Column:
    """Weights dealt to sources in order of name (by code point, NULL last), repeating."""
    return F.get(F.array(*map(F.lit, weights)), (F.col("_rank") - 1) % len(weights))


def _sampled(
    documents: DataFrame, carried: list[str], weights: tuple[float, ...], share: float, max_repeats: float, seed: int
) -> DataFrame:
    """``_doc`` (the carried columns) with the mix's decision on each row."""
    sized = documents.select(
        F.struct(*[documents[c] for c in carried]).alias("_doc"),
        F.col("doc_id").alias("_id"),
        "source",
        word_count(F.col("text")).alias("size"),
    ).withColumns(
        {
            "_class": F.floor(F.log2(F.col("size") + F.lit(1.0)) * CLASSES_PER_OCTAVE).cast("int"),
            "_slot": F.pmod(F.xxhash64("_id", "size", F.lit(seed)), F.lit(SLOTS)).cast("int"),
        }
    )
    # Written once: three sums below read it, and texts are counted only here and for the result.
    cells = checkpointed(
        sized.groupBy("source", "_class", "_slot").agg(F.count("*").alias("_n"), F.sum("size").alias("_words"))
    )
    classes = cells.groupBy("source", "_class").agg(F.sum("_n").alias("_n"), F.sum("_words").alias("_words"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = (
        classes.groupBy("source")
        .agg(F.sum("_words").alias("source_size"))
        .withColumn("_rank", F.row_number().over(by_name))
    )
    targets = source_targets(sources, cyclic_weights(weights), share, max_repeats).select(
        F.col("source").alias("_t_source"), "source_size", "target"
    )
    in_source = Window.partitionBy("source").orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    in_class = Window.partitionBy("source", "_class").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    class_starts = classes.select(
        F.col("source").alias("_c_source"),
        F.col("_class").alias("_c_class"),
        F.coalesce(F.sum("_n").over(in_source), F.lit(0)).alias("_class_start"),
    )
    starts = (
        cells.withColumn("_in_class", F.coalesce(F.sum("_n").over(in_class), F.lit(0)))
        .join(class_starts, F.col("source").eqNullSafe(F.col("_c_source")) & (F.col("_class") == F.col("_c_class")))
        .join(targets, F.col("source").eqNullSafe(F.col("_t_source")))
        .select(
            F.col("source").alias("_s_source"),
            F.col("_class").alias("_s_class"),
            F.col("_slot").alias("_s_slot"),
            (F.col("_class_start") + F.col("_in_class")).alias("_start"),
            "source_size",
            "target",
        )
    )
    in_cell = Window.partitionBy("source", "_class", "_slot").orderBy("size", "_id")
    # Cells are few and narrow. Sent to all tasks, they spare the documents a second shuffle.
    placed = sized.withColumn("_place", F.row_number().over(in_cell)).join(
        broadcast_if_small(starts),
        F.col("source").eqNullSafe(F.col("_s_source"))
        & (F.col("_class") == F.col("_s_class"))
        & (F.col("_slot") == F.col("_s_slot")),
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # A multiple of 1/1024 keeps whole rates exact, so no document passes its limit by rounding.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1024)) / F.lit(1024.0)
    position = F.col("_start") + F.col("_place")
    copies = F.floor(position * rate + offset) - F.floor((position - 1) * rate + offset)
    return placed.withColumn("copies", copies.cast("int"))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``doc_id, source, size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``copies`` and ``taken`` (words taken,
    repeats counted). NULL text has size 0; NULL is a source of its own; repeated rows
    count as documents of their own; an empty table gives an empty result. Other columns
    of ``documents`` are not read.
    """
    return _sampled(documents, ["doc_id"], weights, share, max_repeats, seed).select(
        "_doc.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mixed_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeats: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken."""
    return (
        _sampled(documents, documents.columns, weights, share, max_repeats, seed)
        .where(F.col("copies") > 0)
        .select("_doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
        .select("_doc.*")
    )
