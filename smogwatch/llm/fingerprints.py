"""Bottom-k sketches of documents: which share how much, without comparing texts.

A text's shingles are its sequences of five words (A-Z as a-z); a shorter text is one
shingle. The sketch holds the ``k`` smallest shingle hashes in ascending order. Sketches of
parts merge into the sketch of the whole, and two sketches estimate resemblance (Jaccard),
containment and the number of distinct shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.frames import let, words_of

HASHES = 2.0**64


def bottom_k(text: Column, k: int, shingle: int = 5) -> Column:
    """The sketch of a text; NULL, empty and blank texts have an empty one."""

    def sketch(hashes: Column) -> Column:
        following = lambda x, i: F.xxhash64(x, *[F.get(hashes, i + j) for j in range(1, shingle)])
        starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (shingle - 1), F.least(F.size(hashes), F.lit(1))))
        return F.slice(F.sort_array(F.array_distinct(F.transform(starts, following))), 1, k)

    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return let(F.transform(words_of(lowered), lambda w: F.xxhash64(w)), sketch)


def merged(a: Column, b: Column, k: int) -> Column:
    """The sketch of two parts together; shingles that cross the cut belong to neither part."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int) -> Column:
    """Estimated Jaccard similarity: of the union's sketch, the share that both hold.

    Two empty sketches are alike (1.0); an empty and another one are not (0.0).
    """
    union = merged(a, b, k)
    estimate = let(union, lambda u: F.size(F.array_intersect(u, F.array_intersect(a, b))) / F.size(u))
    return F.when(a == b, F.lit(1.0)).when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0)).otherwise(estimate)


def distinct_shingles(sketch: Column, k: int) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(sketch, F.lit(k)).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int) -> Column:
    """Estimated share of a's shingles that b holds too."""
    alike = resemblance(a, b, k)
    sizes = distinct_shingles(a, k) + distinct_shingles(b, k)
    shared = alike / (1 + alike) * sizes
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a, k), F.lit(1.0)))


def as_text(sketch: Column) -> Column:
    """A sketch as hexadecimal text, 16 characters for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def fingerprints(documents: DataFrame, k: int = 128) -> DataFrame:
    """``doc_id``, ``sketch``, ``fingerprint`` and ``n_shingles`` (estimated) of every document.

    NULL text counts as empty; equal texts have equal fingerprints; repeated rows get a row
    each; an empty table gives an empty result. Other columns are not read.
    """
    sketched = documents.select("doc_id", bottom_k(F.col("text"), k).alias("sketch"))
    return sketched.select(
        "doc_id", "sketch", as_text(F.col("sketch")).alias("fingerprint"), distinct_shingles(F.col("sketch"), k).alias("n_shingles")
    )


def id_buckets(documents: DataFrame, buckets: int) -> list[int]:
    """Document ids that cut the table into about ``buckets`` equal ranges, the greatest id last.

    The result is one number for each bucket, whatever the size of the table.
    """
    shares = [(i + 1) / buckets for i in range(buckets)]
    row = documents.agg(F.percentile_approx("doc_id", shares, 100 * buckets), F.max("doc_id")).first()
    return sorted({*(row[0] or []), *([row[1]] if row[1] is not None else [])})


def with_next(documents: DataFrame, buckets: int) -> DataFrame:
    """``doc_id, text, next_text, bucket``: each document with the next one's text.

    The next document is the one with the next lower id; after the lowest comes the highest.
    Ids are cut into ranges that end at ids of the table, so the one row that a range needs from
    the range below is known beforehand and is copied into it. Equal ids follow each other by
    text; rows without an id come last.
    """
    ends = id_buckets(documents, buckets)
    rows = documents.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    if not ends:
        ends = [0]
    width = max(1, int(len(ends) ** 0.5))
    parts = [ends[i : i + width] for i in range(0, len(ends), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    tops, table = longs([p[-1] for p in parts]), F.array(*map(longs, parts))
    below = lambda values: F.size(F.filter(values, lambda end: end < F.col("doc_id")))
    part = below(tops)
    # The number of ends under the id, found in two steps of about the root of their number.
    bucket = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(part * width + F.coalesce(below(F.get(table, part)), F.lit(0)))
    is_end = F.array_contains(F.coalesce(F.get(table, part), F.array().cast("array<bigint>")), F.col("doc_id"))
    last = F.lit(len(ends))
    placed = rows.withColumn("bucket", bucket).withColumn("_end", F.coalesce(is_end, F.lit(False)))
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(0).alias("copy"))
    copy = F.struct(F.pmod(F.col("bucket") + 1, last).alias("bucket"), F.lit(1).alias("copy"))
    dealt = placed.select(
        "doc_id", "text", F.explode(F.when(F.col("_end"), F.array(own, copy)).otherwise(F.array(own))).alias("_at")
    ).select("doc_id", "text", "_at.*")
    # Copies come after the range's own rows: they are the rows of the range below, or the highest.
    order = Window.partitionBy("bucket").orderBy("copy", F.col("doc_id").desc_nulls_last(), "text")
    return dealt.withColumn("next_text", F.lead("text").over(order))


def edited_fingerprints(documents: DataFrame, k: int = 128, buckets: int | None = None) -> DataFrame:
    """Fingerprints of every text and of the text with its second half replaced.

    The last half of a text (rounded down, in code points) gives way to as many leading
    characters of the next document, by descending id, or all it has. Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``: the last two
    are the resemblance to the edited text and to the next document. NULL text counts as
    empty, a single document follows itself, repeated rows get a row each, and an empty
    table gives an empty result. Texts are shuffled once.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(documents, buckets or 4 * partitions)
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.substr(F.col("text"), F.lit(1), F.length("text") - half)
    edited = F.concat(kept, F.substr(F.coalesce(F.col("next_text"), F.lit("")), F.lit(1), half))
    order = Window.partitionBy("bucket").orderBy("copy", F.col("doc_id").desc_nulls_last(), "text")
    sketched = (
        rows.withColumn("_edited", edited)
        .withColumns({"_own": bottom_k(F.col("text"), k), "_new": bottom_k(F.col("_edited"), k)})
        .withColumn("_next", F.coalesce(F.lead("_own").over(order), F.array().cast("array<bigint>")))
        .where("copy = 0")
    )
    return sketched.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("_edited"), 256).alias("edited_sha256"),
        as_text(F.col("_own")).alias("fingerprint"),
        as_text(F.col("_new")).alias("edited_fingerprint"),
        resemblance(F.col("_own"), F.col("_new"), k).alias("near_edited"),
        resemblance(F.col("_own"), F.col("_next"), k).alias("near_next"),
    )
