"""Quality classifier: logistic regression over hashed word n-grams.

Features are a text's words and word pairs, hashed into ``2 ** BITS`` places, and its length
in octaves; the values of the words, and of the pairs, have the same sum in every text, so
long texts do not weigh more. Training follows the regularised leader (FTRL-Proximal) over a bounded sample
of labelled documents; a score is a sparse dot product within the task that reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.textscan import mix, scan_words

BITS = 18
LENGTHS = 32  # places kept for lengths
SCALE = 10.0  # of feature values, so that rare words learn fast enough
RATE, SMOOTH, SPARSE, SHRINK = 1.0, 1.0, 1e-4, 1e-4


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: feature places, feature values and where each text begins."""
    size = np.uint64((1 << BITS) - LENGTHS)
    for words in scan_words(texts):
        n = np.diff(words.bounds)
        h = words.hashes
        pair = mix(h[:-1] * np.uint64(3) + h[1:]) if len(h) > 1 else h[:0]
        doc = np.repeat(np.arange(len(n)), n)
        inside = doc[:-1] == doc[1:] if len(h) > 1 else np.zeros(0, dtype=bool)
        pair, pair_doc = pair[inside], doc[:-1][inside]
        octave = np.minimum(np.log2(n + 1).astype(np.int64), LENGTHS - 1)
        place = np.concatenate([(h % size).astype(np.int64), (pair % size).astype(np.int64), octave + int(size)])
        owner = np.concatenate([doc, pair_doc, np.arange(len(n))])
        value = np.concatenate([1 / np.maximum(n, 1)[doc], 1 / np.maximum(n - 1, 1)[pair_doc], np.ones(len(n))])
        order = np.argsort(owner, kind="stable")
        yield place[order], SCALE * value[order], np.searchsorted(owner[order], np.arange(len(n) + 1))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], passes: int = 6) -> np.ndarray:
    """Weights from (places, values, label) by FTRL-Proximal, ``passes`` times over all."""
    z, n, w = (np.zeros(1 << BITS) for _ in range(3))
    for _ in range(passes):
        for place, value, label in examples:
            at = z[place]
            root = np.sqrt(n[place])
            w_at = np.where(np.abs(at) <= SPARSE, 0, (np.sign(at) * SPARSE - at) / ((SMOOTH + root) / RATE + SHRINK))
            slope = (1 / (1 + np.exp(-np.clip(w_at @ value, -35, 35))) - label) * value
            grown = np.sqrt(n[place] + slope * slope)
            z[place] += slope - (grown - root) / RATE * w_at
            n[place] += slope * slope
    step = (SMOOTH + np.sqrt(n)) / RATE + SHRINK
    np.divide(np.sign(z) * SPARSE - z, step, out=w, where=np.abs(z) > SPARSE)
    return w


def merged_features(place: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    places, which = np.unique(place, return_inverse=True)
    return places, np.bincount(which, weights=value)


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> np.ndarray:
    """Train on the labelled documents, or on about ``max_rows`` of them if there are more.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). The sample is drawn by a hash of the id,
    so reruns agree; it is small enough for one task, which trains on it in hash order.
    Repeated labels of a document count once, by the lowest; NULL labels are left out. Without any
    label, all weights are zero, so every text scores a half.
    """
    spark = documents.sparkSession
    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").alias("label"))
    count = known.count()
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    sample = known.where(slot < int((1 << 30) * min(1.0, max_rows / max(count, 1))) + 1)
    chosen = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, value, bounds in features(batch.column(1)):
                for a, b in zip(bounds[:-1], bounds[1:]):
                    p, v = merged_features(place[a:b], value[a:b])
                    rows.append((p.astype("<i4").tobytes(), v.astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                names=["slot", "label", "places", "vals"],
            )

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(p, "<i4"), np.frombuffer(v, "<f4").astype(float), label)
            for batch in batches
            for label, p, v in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))
        ]
        yield pa.RecordBatch.from_arrays([pa.array([train(examples).astype("<f4").tobytes()], pa.binary())], names=["w"])

    rows = chosen.select(slot.alias("slot"), "text", F.col("label").cast("long")).mapInArrow(
        featured, "slot long, label long, places binary, vals binary"
    )
    model = rows.repartition(1).sortWithinPartitions("slot", "places").mapInArrow(trained, "w binary").first()
    return np.frombuffer(model.w, "<f4") if model else train([]).astype("<f4")


def score(documents: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: label 1 likelier) and ``predicted`` of every document.

    Reads nothing but the text; NULL counts as empty and gets the score of an empty text. Repeated
    rows get a row each; an empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float64))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.zeros(0)]
            for place, value, bounds in features(batch.column(1)):
                sums.append(np.add.reduceat(shared.value[place] * value, bounds[:-1]))
            result = 1 / (1 + np.exp(-np.clip(np.concatenate(sums), -35, 35)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(result)], names=["doc_id", "score"])

    scores = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
