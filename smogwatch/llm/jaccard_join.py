"""Near-duplicate documents by the Jaccard similarity of their word shingles, exactly.

Two documents link when ``100 * shared >= 75 * all`` of their distinct five-word shingles.

1. *Classes.* Documents with equal sets form one class, known by a hash of the set.
2. *Order.* Shingles seen often while reading are counted; the number kept is bounded by the
   ratio that defines "often". In every class's order they come last, rarer ones first.
3. *Prefixes.* Documents that link share a shingle within their first ``n - need + 1``. The
   costlier those are, by their counts, the longer the prefix, and the more shared shingles
   a pair needs.
4. *Stars.* Each class is compared with one partner that it shares many prefix shingles with,
   again while that finds links. They join large groups without comparing all their pairs.
5. *Pairs.* Remaining pairs, between different groups, that share enough of their prefixes are
   compared too. Every comparison is of whole sets.

Every link between different groups is tried, so the components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogwatch.llm.components import connected_components
from smogwatch.llm.frames import broadcast_if_small, checkpointed, stored
from smogwatch.llm.textscan import mix, scan_words, shingles

PERCENT = 75
SHINGLE = 5
COUNTED = 1 << 21  # shingles that are counted together while reading: a text with copies in many tasks is noticed too
ROWS_AT_ONCE = 500  # texts, or pairs of sets, that a task works on at once
FREQUENT_SHARE = 1 << 23  # a shingle is frequent above this fraction of all: so many at most
FREQUENT_LEAST = 8
LIKELY = 20  # a star partner shares at least this fraction of a set within the prefixes
FRUITFUL = 20  # stars go on while at least this fraction of their pairs link
FEW_PAIRS = 0.5  # open pairs for each posting that are compared without further stars
SKETCH_BITS = 4096
PASSES = 2  # times that texts are read for their prefixes, each for its share of all shingles
COST_STEP = 8.0  # each factor of this in a prefix's mean count lengthens it by one


def small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``ROWS_AT_ONCE``, since each may hold a long text or set."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def needed(n: np.ndarray) -> np.ndarray:
    """Least shared shingles of a set of ``n`` with any set that it links to."""
    return (PERCENT * n + 99) // 100


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    for words in scan_words(texts):
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            yield np.unique(shingles(words.hashes[a:b], SHINGLE))


def set_key(hashes: np.ndarray) -> int:
    """A 64-bit hash of a set."""
    return int((mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))).astype(np.int64))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document (id, set size, class) and rows of repeated shingles (hash, count)."""

    def repeats(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        values, counts = values[counts > 1], counts[counts > 1]
        n = len(values)
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.array(counts.astype(np.int64)), pa.array(values.view(np.int64)), pa.array([True] * n, pa.bool_())],
            names=["doc_id", "n", "hash", "counted"],
        )

    kept, size, seen = [], 0, set()
    for batch in small(batches):
        sets = list(shingle_sets(batch.column(1)))
        keys = [set_key(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.array([False] * len(sets), pa.bool_())],
            names=["doc_id", "n", "hash", "counted"],
        )
        for key, hashes in zip(keys, sets):
            if key not in seen:
                seen.add(key)
                kept.append(hashes)
                size += len(hashes)
            if size >= COUNTED:
                yield repeats(kept)
                kept, size, seen = [], 0, set()
    if kept:
        yield repeats(kept)


def frequent_shingles(counted: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and counts of the shingles above the frequent share of ``total``.

    Counts add up to ``total`` at most, so there are at most ``FREQUENT_SHARE`` of them.
    """
    least = max(FREQUENT_LEAST, total // FREQUENT_SHARE + 1)
    rows = counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toPandas()
    hashes = rows["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], rows["n"].to_numpy(np.int64)[order]


def prefix_of(hashes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its shingles a partner must share."""
    known, counts = frequent
    n = len(hashes)
    count = np.ones(n, np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        count = np.where(known[at] == hashes, counts[at], 1)
    order = np.lexsort((hashes, count))
    least = n - int(needed(np.int64(n))) + 1
    cost = count[order[:least]].mean()
    more = min(int(np.log(cost) / np.log(COST_STEP)), n - least)
    return hashes[order[: least + more]], 1 + more


def parity(hashes: np.ndarray) -> bytes:
    """Whether each of ``SKETCH_BITS`` groups of hashes holds an odd number of the set's."""
    return np.packbits(np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def _sketches_allow(x: pa.Array, y: pa.Array, total: np.ndarray) -> np.ndarray:
    """Whether sets of ``total`` shingles together may link, by their parities.

    Each bit in which two parities differ is a shingle that only one of the sets has.
    """
    x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint64).reshape(len(v), -1) for v in (x, y))
    overlap = -(-PERCENT * total // (100 + PERCENT))
    return np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= total - 2 * overlap


def _sets_link(x: pa.Array, y: pa.Array, total: np.ndarray) -> np.ndarray:
    """Whether whole sets link."""
    linked = np.zeros(len(x), bool)
    for i, (one, other) in enumerate(zip(x, y)):
        one, other = (np.frombuffer(v.as_buffer(), "<u8") for v in (one, other))
        shared = len(np.intersect1d(one, other, assume_unique=True))
        linked[i] = 100 * shared >= PERCENT * (total[i] - shared)
    return linked


def _kept(pairs: DataFrame, sets: DataFrame, test) -> DataFrame:
    """The pairs ``a, b`` for which ``test`` holds on ``value`` of their sets (``class, n, value``)."""

    def tested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            held = test(batch.column(2), batch.column(3), batch.column(4).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(held))

    left = sets.select(F.col("class").alias("a"), F.col("value").alias("x"), F.col("n").alias("n_x"))
    right = sets.select(F.col("class").alias("b"), F.col("value").alias("y"), F.col("n").alias("n_y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", (F.col("n_x") + F.col("n_y")).alias("total"))
    return both.mapInArrow(tested, "a long, b long")


def _verified(texts: DataFrame, owners: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose whole sets link.

    Short sketches rule out most others first, so whole sets are written only for pairs that may link.
    """
    for value, test in ((parity, _sketches_allow), (lambda s: s.astype("<u8").tobytes(), _sets_link)):
        met = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
        sets = stored(_sets(texts, owners.join(met, "class").select("_id", "class"), value))
        pairs = checkpointed(_kept(pairs, sets, test))
    return pairs


def _sets(texts: DataFrame, wanted: DataFrame, value) -> DataFrame:
    """``class, n`` and ``value`` of the set of each wanted document (``_id``, ``class``)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            sets = list(shingle_sets(batch.column(1)))
            columns = [pa.array([len(s) for s in sets], pa.int64()), pa.array([value(s) for s in sets], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["class", "n", "value"])

    found = texts.join(broadcast_if_small(wanted), F.col("doc_id") == F.col("_id"))
    return found.select("class", "text").mapInArrow(read, "class long, n long, value binary")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id``: which documents are linked, directly or by others.

    ``component_id`` is the smallest ``doc_id`` that links reach, the document's own included.
    Texts without words have no shingles and link with nothing. NULL text counts as empty.
    Rows that repeat a ``doc_id`` are documents of their own with equal ids; a row without
    an id has no component of its own unless its text is elsewhere. An empty table gives an
    empty result. Other columns are not read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    read = stored(texts.mapInArrow(_read, "doc_id long, n long, hash long, counted boolean"))
    docs = read.where("not counted").select("doc_id", F.col("n").alias("n_shingles"), F.col("hash").alias("class"))
    filled = docs.where("n_shingles > 0")
    total = docs.agg(F.sum("n_shingles")).first()[0] or 0
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_shingles(read.where("counted"), total))

    def prefixes(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
        posted = set()
        for batch in small(batches):
            shared, keys, sizes, least = [], [], [], []
            for hashes in shingle_sets(batch.column(0)):
                key = set_key(hashes)
                if len(hashes) and key not in posted:  # copies post nothing
                    posted.add(key)
                    prefix, share = prefix_of(hashes, frequent.value)
                    shared.append(prefix)
                    keys.append(key)
                    sizes.append(len(hashes))
                    least.append(share)
            if shared:
                each = [len(p) for p in shared]
                columns = [np.concatenate(shared).view(np.int64), np.repeat(np.array(keys, np.int64), each)]
                columns += [np.repeat(np.array(v, np.int32), each) for v in (sizes, least)]
                columns.append(np.concatenate([np.arange(n, dtype=np.int32) for n in each]))
                now = columns[0] % PASSES == turn
                yield pa.RecordBatch.from_arrays([pa.array(c[now]) for c in columns], names=["shingle", "class", "n", "least", "place"])

    def shared_in(turn: int) -> DataFrame:
        by_shingle = Window.partitionBy("shingle")
        postings = texts.select("text").mapInArrow(lambda b: prefixes(b, turn), "shingle long, class long, n int, least int, place int")
        # Copies in other tasks go before the windows, so no shingle has more rows than classes have it.
        return stored(
            postings.repartition("shingle").distinct().withColumns({"_first": F.min("class").over(by_shingle), "_last": F.max("class").over(by_shingle)})
            .where("_first <> _last")
            .drop("_first", "_last")
        )

    # Most shingles stand in one text only and end here; in turns, they never lie on disk all at once.
    shared = reduce(DataFrame.union, map(shared_in, range(PASSES)))
    owners = filled.groupBy("class").agg(F.min("doc_id").alias("_id"))
    links, open_postings = _joined_by_stars(texts, owners, shared)
    more = _verified(texts, owners, checkpointed(_open_candidates(open_postings)))
    components = connected_components(links.union(more)).withColumnRenamed("node", "class")
    classes = owners.join(components, "class", "left").withColumn("component", F.coalesce("component", "class"))
    least = classes.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = classes.join(least, "component").select(F.col("class").alias("_class"), "component_id")
    return docs.join(named, (F.col("class") == F.col("_class")) & (F.col("n_shingles") > 0), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _open_between(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The postings of shingles that classes of different groups share, with ``group``."""
    by_shingle = Window.partitionBy("shingle")
    if groups is None:
        return shared.withColumn("group", F.col("class"))
    named = shared.drop("group").join(broadcast_if_small(groups.withColumnRenamed("node", "class")), "class", "left")
    return stored(
        named.withColumn("group", F.coalesce("component", "class"))
        .drop("component")
        .withColumns({"_first": F.min("group").over(by_shingle), "_last": F.max("group").over(by_shingle)})
        .where("_first <> _last")
        .drop("_first", "_last")
    )


def _open_candidates(postings: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of classes in different groups that share enough of their prefixes to link.

    Sets that link share at least ``overlap`` shingles, so they share ``least`` of them within the
    first ``n - overlap + least`` of each. Between sets of like size that is about half a prefix.
    """
    columns = ("class", "n", "least", "group", "place")
    x, y = (postings.select("shingle", *[F.col(c).alias(f"{c}_{s}") for c in columns]) for s in "xy")
    overlap = F.expr(f"({PERCENT} * (n_x + n_y) + {PERCENT + 99}) div {100 + PERCENT}")
    least = F.least("least_x", "least_y")
    near = (F.col("place_x") < F.col("n_x") - overlap + least) & (F.col("place_y") < F.col("n_y") - overlap + least)
    met = (x["shingle"] == y["shingle"]) & (F.col("class_x") < F.col("class_y")) & (F.col("group_x") != F.col("group_y"))
    return (
        x.join(y, met & near)
        .groupBy(F.col("class_x").alias("a"), F.col("class_y").alias("b"))
        .agg(F.count("*").alias("_shared"), F.first(least).alias("_least"))
        .where("_shared >= _least")
        .select("a", "b")
    )


def _open_pairs(postings: DataFrame) -> int:
    """How often two classes of different groups and like size meet at a shingle."""
    overlap = F.expr(f"({2 * PERCENT} * n + {PERCENT + 99}) div {100 + PERCENT}")
    each = postings.where(F.col("place") < F.col("n") - overlap + F.col("least")).groupBy("shingle", "group").agg(F.count("*").alias("n"))
    met = each.groupBy("shingle").agg(((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("n"))
    return int(met.agg(F.sum("n")).first()[0] or 0)


def _star_pairs(postings: DataFrame, turn: int) -> DataFrame:
    """For each class one partner of another group: of the shingles' leaders, the one met most often.

    A shingle's leader is first the class with the fewest rarer shingles: among edited copies of a
    text, that with the fewest edits, which most others link to. In later turns it is any other one.
    Partners met too seldom to be likely links are left to the full comparison.
    """
    rarer = F.col("place") if turn == 0 else F.lit(0)
    leader = F.struct(rarer.alias("rarer"), F.xxhash64("class", F.lit(turn)).alias("h"), "class", "group", "n")
    leaders = postings.groupBy("shingle").agg(F.min(leader).alias("l"))
    met = (
        postings.join(leaders, "shingle")
        .where(F.col("group") != F.col("l.group"))
        .where(100 * F.least("n", "l.n") >= PERCENT * F.greatest("n", "l.n"))
        .groupBy("class", "n", F.col("l.class").alias("b"))
        .agg(F.count("*").alias("_met"))
        .where(F.col("_met") * LIKELY >= F.col("n"))
    )
    return met.groupBy(F.col("class").alias("a")).agg(F.max_by("b", F.struct("_met", "b")).alias("b"))


def _joined_by_stars(texts: DataFrame, owners: DataFrame, shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links found by stars, and the postings still open between groups.

    Stars go on while they find many links and many pairs are open, so a large group whose members are
    only partly alike comes together in a few turns, each over what the one before left open.
    """
    links, postings, turn = None, _open_between(shared, None), 0
    few = FEW_PAIRS * shared.count()
    while True:
        pairs = checkpointed(_star_pairs(postings, turn))
        found = _verified(texts, owners, pairs)
        links = found if links is None else links.union(found)
        count = found.count()
        if turn == 0 or count:
            postings = _open_between(postings, connected_components(links))
        turn += 1
        if count * FRUITFUL < pairs.count() or _open_pairs(postings) <= few:
            return links, postings


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with one kept of each group: that with the smallest ``doc_id``.

    Texts without words are all kept, and so is a row without an id. Of rows equal in id and text
    one stays. Rows that share an id but differ in text go only if all of them have a smaller
    relative, so no text is lost.
    """
    known = near_duplicates(documents).where("doc_id is not null").groupBy("doc_id")
    found = checkpointed(known.agg(F.max("component_id").alias("component_id"), F.count("*").alias("rows")))
    later = found.where("component_id < doc_id").select("doc_id")
    kept = documents.join(broadcast_if_small(later), "doc_id", "left_anti").select(*documents.columns)
    if found.where("rows > 1").isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))
