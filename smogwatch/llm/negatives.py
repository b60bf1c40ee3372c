"""Mine hard negatives: rows of another label that score close to, but below, a positive.

Anchors are compared with all rows in blocks: a block of anchors goes to every task, which scores
its rows against them by matrix products. Only pairs that can be in the result leave a task. They
are shuffled by anchor and sorted by falling score within each task, so one pass over an anchor's
pairs opens a window at each positive and hands out the negatives that fall into it; no anchor's
pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.frames import stored

BLOCK_BYTES = 1 << 25  # size of the vectors of the anchors that are compared at once
SLICE_CELLS = 1 << 22  # scores that a task holds at once
EXACT = 1 << 53  # whole numbers up to here are exact as doubles
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
MINED_COLUMNS = [column.split()[0] for column in MINED.split(", ")]


@dataclass
class Vectors:
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray  # whole numbers, one row each


def whole_vectors(batch: pa.RecordBatch, scale: float) -> Vectors:
    """Rows (id, label, vector) with a label and a finite vector; components become floor(scale * x)."""
    lists = batch.column(2)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    values = np.zeros((len(lists), width))
    # Vectors shorter than others count as filled up with zeros.
    values[np.arange(width) < sizes[:, None]] = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    fit = np.isfinite(values).all(axis=1)
    for column in range(3):
        fit &= batch.column(column).is_valid().to_numpy(zero_copy_only=False)
    ids, labels = (batch.column(i).fill_null(0).to_numpy(zero_copy_only=False)[fit] for i in (0, 1))
    return Vectors(ids.astype(np.int64), labels.astype(np.int64), np.floor(values[fit] * scale))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    top = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * width
    if top < EXACT:
        return (left @ right.T).astype(np.int64)
    if top < 1 << 63:
        return left.astype(np.int64) @ right.astype(np.int64).T
    raise OverflowError("inner products beyond 64 bits: choose a smaller scale")


class Best:
    """The ``k`` highest scores of each group, ties by smaller id; equal pairs count once."""

    def __init__(self, groups: int, k: int):
        self.k, self.found = k, np.zeros((3, 0), np.int64)  # group, score, id
        self.least = np.full(groups, np.iinfo(np.int64).min)  # scores below cannot enter any more

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.found, np.stack([groups, scores, ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rows = rows[:, np.r_[True, (np.diff(rows) != 0).any(axis=0)][: rows.shape[1]]]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.found = rows[:, place < self.k]
        full = self.found[:, place[place < self.k] == self.k - 1]
        self.least[full[0]] = full[1]


def slices(vectors: Vectors, anchors: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scores (row by anchor) of a batch, a few rows at a time."""
    step = max(1, SLICE_CELLS // max(len(anchors.ids), 1))
    for at in range(0, len(vectors.ids), step):
        rows = slice(at, at + step)
        yield vectors.ids[rows], vectors.labels[rows], products(vectors.values[rows], anchors.values)


def nearest_positives(batches: Iterator[Vectors], anchors: Vectors, positives: int) -> Best:
    best = Best(len(anchors.ids), positives)
    for batch in batches:
        for ids, labels, scores in slices(batch, anchors):
            fit = (labels[:, None] == anchors.labels) & (ids[:, None] != anchors.ids) & (scores >= best.least)
            row, anchor = np.nonzero(fit)
            best.add(anchor, scores[row, anchor], ids[row])
    return best


def window(score: np.ndarray | int, low: int, high: int) -> tuple:
    """The least and greatest negative score between ``low`` and ``high`` percent of a positive's."""
    return -(-low * score // 100), high * score // 100


def windowed_negatives(
    batches: Iterator[Vectors], anchors: Vectors, found: np.ndarray, negatives: int, low: int, high: int
) -> np.ndarray:
    """Anchor, score and id of all pairs that may be among the first ``negatives`` of a positive's window.

    ``found`` holds the positives: anchor (in rising order) and score.
    """
    anchor, (least, most) = found[0], window(found[1], low, high)
    turn = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    best = Best(len(anchor), negatives)
    for batch in batches:
        for ids, labels, scores in slices(batch, anchors):
            for k in range(int(turn.max(initial=-1)) + 1):  # one positive of every anchor at a time
                group = np.flatnonzero(turn == k)
                own = scores[:, anchor[group]]
                fit = (own <= most[group]) & (own >= np.maximum(least, best.least)[group])
                row, column = np.nonzero(fit & (labels[:, None] != anchors.labels[anchor[group]]))
                best.add(group[column], own[row, column], ids[row])
    # A negative in several windows of an anchor travels once.
    return np.unique(np.stack([anchor[best.found[0]], *best.found[1:]]), axis=1)


def open_windows(rows: Iterator[tuple], negatives: int, low: int, high: int) -> Iterator[tuple]:
    """Mined rows from (anchor, score, negative, other) rows in order of anchor and falling score."""
    current, opened, last = None, [], None
    for row in rows:
        if row == last:  # another task found the same pair
            continue
        last = anchor, score, negative, other = row
        if anchor != current:
            current, opened = anchor, []
        if not negative:
            opened.append([other, score, *window(score, low, high), 0])
            continue
        for entry in opened:
            positive, positive_score, least, most, given = entry
            if least <= score <= most and given < negatives:
                entry[4] += 1
                yield anchor, positive, given + 1, other, positive_score, score


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives from rows of ``vec_id, label, embedding`` for the rows that ``anchors`` selects.

    An anchor's positives are the ``positives`` highest-scoring other rows of its label. Each gets
    the first ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of it.
    Components count as ``floor(scale * x)``, so scores are whole numbers; ties go to smaller ids.

    Rows with a NULL id, label, vector or component, or one that is not finite, take no part. Rows
    equal in id and score count once; of several anchors with one id, the least row counts. A
    shorter vector counts as filled up with zeros. An empty table gives an empty result; other
    columns are read by ``anchors`` alone.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"]
    rows = vectors.select(*columns)
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    chosen = vectors.where(anchors).select(*columns).where(usable).groupBy("vec_id")
    chosen = stored(chosen.agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    count, width = chosen.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = -(-count * max(width or 1, 1) * 8 // BLOCK_BYTES)
    mined = [spark.createDataFrame([], MINED)]
    for block in range(blocks):
        members = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        table = members.toArrow().combine_chunks()
        if table.num_rows:
            mined.append(_mine_block(rows, whole_vectors(table.to_batches()[0], scale), positives, negatives, low, high, scale))
    result = mined[0]
    for part in mined[1:]:
        result = result.union(part)
    return result


def _mine_block(
    rows: DataFrame, anchors: Vectors, positives: int, negatives: int, low: int, high: int, scale: float
) -> DataFrame:
    """All mined rows of one block of anchors, written to the shared folder."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(anchors)

    def over_vectors(found: Callable[[Iterator[Vectors]], np.ndarray]) -> DataFrame:
        """Pairs (place of the anchor, score, id) that ``found`` picks from each task's rows."""

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs = found(whole_vectors(batch, scale) for batch in batches)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs)), names=["anchor", "score", "other_id"])

        return rows.mapInArrow(task, "anchor long, score long, other_id long")

    near = over_vectors(lambda batches: nearest_positives(batches, shared.value, positives).found)
    order = F.struct((-F.col("score")).alias("falling"), "other_id")
    top = near.groupBy("anchor").agg(F.slice(F.sort_array(F.collect_set(order)), 1, positives).alias("top"))
    found = top.select("anchor", F.explode("top").alias("pair")).toPandas()
    pairs = np.array([(a, -p["falling"], p["other_id"]) for a, p in zip(found.anchor, found.pair)], np.int64).reshape(-1, 3)
    pairs = pairs[np.lexsort((pairs[:, 2], -pairs[:, 1], pairs[:, 0]))].T
    known = spark.sparkContext.broadcast(pairs[:2])
    far = over_vectors(lambda batches: windowed_negatives(batches, shared.value, known.value, negatives, low, high))
    near = spark.createDataFrame(pa.table(list(pairs), names=["anchor", "score", "other_id"]))
    both = near.withColumn("negative", F.lit(False)).union(far.withColumn("negative", F.lit(True)))

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value.ids
        sorted_rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        opened = open_windows(sorted_rows, negatives, low, high)
        while part := list(islice(opened, 10_000)):
            anchor, *others = map(np.array, zip(*part))
            positive, rank, negative, positive_score, negative_score = others
            columns = [ids[anchor], positive, rank.astype(np.int32), negative, positive_score, negative_score]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=MINED_COLUMNS)

    ordered = both.select("anchor", "score", "negative", "other_id").repartition("anchor")
    ordered = ordered.sortWithinPartitions("anchor", F.desc("score"), "negative", "other_id")
    result = stored(ordered.mapInArrow(mined, MINED))
    shared.destroy()
    known.destroy()
    return result
