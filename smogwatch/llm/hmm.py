"""Hidden Markov language model over words, trained on a whole corpus.

Every word belongs to a class: a very common word is a class of its own, others share a class
with words of like endings. A chain of latent states emits classes; a class emits its words by
their smoothed counts. So the number of parameters is fixed while the word counts grow with
the corpus, and every text, with words never seen, has a probability.

Baum-Welch: each task gathers expected transitions and emissions over its documents, Spark
adds them up, and the sums give the next model. Scores come from the scaled forward recursion
over whole texts, which is exact. All documents of a slice advance together, word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogwatch.llm.frames import checkpointed
from smogwatch.llm.textscan import Words, scan_words

STATES = 8
ENDINGS = 1024  # classes of words with like endings
COMMON = 2000  # a word with this fraction of all tokens is a class of its own: so many at most
HELD = 1 << 22  # counts above this fraction of all tokens are held by every task: so many at most
SEGMENT = 256  # words that train together; scores have no such limit
START_DOCS = 400
START_ROUNDS = 15
SLICE = 1 << 21  # bytes of text that are counted or scored at once
TRAIN_SLICE = 1 << 20  # training holds several numbers for each word and state


@dataclass
class Vocabulary:
    """Frequent words (sorted hashes), their counts and classes, and each class's total."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    totals: np.ndarray  # tokens + distinct words + 1 of each class; the last class is the end
    train_docs: int
    tokens: int
    distinct: int

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word and its count, -1 where the count is not held."""
        classes, counts = endings(words), np.full(len(words.hashes), -1)
        if len(self.words) and len(counts):
            at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
            held = self.words[at] == words.hashes
            counts[held] = self.counts[at[held]]
            classes[held] = self.classes[at[held]]
        return classes, counts


@dataclass
class Model:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state


def endings(words: Words) -> np.ndarray:
    """Class by a word's last three bytes."""
    size = words.ends - words.starts
    code = np.zeros(len(size), np.int64)
    for i in range(1, 4):
        code = code * 257 + np.where(size >= i, words.data[np.maximum(words.ends - i, 0)] + 1, 0)
    return code * 40_503 % 1_000_003 % ENDINGS


def with_ends(classes: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes with an end after each text, and the new bounds."""
    return np.insert(classes, bounds[1:], end), bounds + np.arange(len(bounds))


def forward(model: Model, classes: np.ndarray, bounds: np.ndarray, keep: bool = False):
    """Scale of each token (its probability given those before it); with ``keep`` also the state shares."""
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = bounds[:-1][order], sizes[order]
    active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
    scales = np.empty(len(classes))
    shares = np.empty((len(classes), len(model.start))) if keep else None
    now = np.broadcast_to(model.start, (len(sizes), len(model.start)))
    for t, m in enumerate(active.tolist()):
        at = starts[:m] + t
        now = (now[:m] @ model.moves if t else now[:m]) * model.emits[classes[at]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        scales[at] = scale
        if keep:
            shares[at] = now
    return (scales, shares, starts, active) if keep else scales


def expected(model: Model, classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions of texts, by the forward-backward recursion."""
    cuts = [np.arange(a, b, SEGMENT) for a, b in zip(bounds[:-1], bounds[1:])]
    bounds = np.r_[np.concatenate(cuts), bounds[-1]]
    scales, shares, starts, active = forward(model, classes, bounds, keep=True)
    after = np.ones_like(shares)
    seen = model.emits[classes] / scales[:, None]
    for t in range(len(active) - 2, -1, -1):
        at = starts[: active[t + 1]] + t
        after[at] = (seen[at + 1] * after[at + 1]) @ model.moves.T
    likely = shares * after
    inner = np.ones(len(classes), dtype=bool)
    inner[bounds[:-1]] = False
    to = np.flatnonzero(inner)
    moves = model.moves * (shares[to - 1].T @ (seen[to] * after[to]))
    emits = np.stack([np.bincount(classes, likely[:, k], len(model.emits)) for k in range(likely.shape[1])], axis=1)
    return likely[bounds[:-1]].sum(axis=0), moves, emits


def estimate(start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The model of expected counts; a little of the common distribution keeps all possible."""
    start, moves = start + 0.1, moves + 0.1
    common = (emits.sum(axis=1) + 0.01) / (emits.sum() + 0.01 * len(emits))
    emits = emits + common[:, None] * 10.0
    return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def first_model(classes: np.ndarray, bounds: np.ndarray, n_classes: int) -> Model:
    """A start for training: states that keep to themselves, from a few documents."""
    spread = np.random.default_rng(7).uniform(0.5, 1.5, (n_classes, STATES))
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
    model = Model(np.full(STATES, 1 / STATES), moves, spread / spread.sum(axis=0))
    for _ in range(START_ROUNDS if len(classes) else 0):
        model = estimate(*expected(model, classes, bounds))
    return model


def count_words(texts: DataFrame) -> DataFrame:
    """``word, ending, n`` over all texts, and one row without a word: the number of texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = 0
        for batch in batches:
            docs += batch.num_rows
            for words in scan_words(batch.column(0), SLICE):
                found, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(endings(words)[first]), pa.array(n)], names=["word", "ending", "n"]
                )
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([docs])], names=["word", "ending", "n"]
        )

    rows = texts.mapInArrow(counted, "word long, ending long, n long")
    return checkpointed(rows.groupBy("word", "ending").agg(F.sum("n").alias("n")))


def vocabulary(counts: DataFrame) -> Vocabulary:
    words = counts.where("word is not null")
    docs = (counts.where("word is null").agg(F.sum("n")).first()[0]) or 0
    by_ending = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, distinct = int(by_ending.n.sum()) + docs, int(by_ending.v.sum()) + (docs > 0)
    held = words.where(F.col("n") > tokens // HELD).toPandas()
    hashes = held["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    n, classes = held["n"].to_numpy(np.int64)[order], held["ending"].to_numpy(np.int64)[order]
    common = np.flatnonzero(n > tokens / COMMON)
    totals = np.ones(ENDINGS + len(common) + 1)
    totals[by_ending.ending.to_numpy(np.int64)] += (by_ending.n + by_ending.v).to_numpy(float)
    np.subtract.at(totals, classes[common], n[common] + 1.0)
    classes[common] = ENDINGS + np.arange(len(common))
    totals[ENDINGS:-1] += n[common] + 1.0
    totals[-1] += docs + (docs > 0)
    return Vocabulary(hashes[order], n, classes, totals, docs, tokens, distinct)


def train(texts: DataFrame, vocab: Vocabulary, rounds: int = 2) -> Model:
    """Baum-Welch over all texts (one column), ``rounds`` times.

    About ``START_DOCS`` texts give the starting values; all texts make the model.
    """
    spark = texts.sparkSession
    end, n_classes = len(vocab.totals) - 1, len(vocab.totals)
    slot = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    few = texts.where(slot <= int((1 << 30) * min(1.0, START_DOCS / max(vocab.train_docs, 1)))).distinct().toPandas()
    parts, bounds = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for words in scan_words(pa.array(sorted(few["text"].fillna("")), pa.string())):
        classes, at = with_ends(vocab.look_up(words)[0], words.bounds, end)
        bounds.append(at[1:] + sum(map(len, parts)))
        parts.append(classes)
    model = first_model(np.concatenate(parts), np.concatenate(bounds), n_classes)
    shared_vocab = spark.sparkContext.broadcast(vocab)
    for _ in range(rounds if vocab.train_docs else 0):
        shared = spark.sparkContext.broadcast(model)

        def gathered(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES * STATES + n_classes * STATES)
            for batch in batches:
                for words in scan_words(batch.column(0), TRAIN_SLICE):
                    classes, at = with_ends(shared_vocab.value.look_up(words)[0], words.bounds, end)
                    total += np.concatenate([x.ravel() for x in expected(shared.value, classes, at)])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "n"])

        sums = texts.mapInArrow(gathered, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
        total = np.zeros(STATES + STATES * STATES + n_classes * STATES)
        total[sums.place.to_numpy(np.int64)] = sums.n
        start, moves, emits = np.split(total, [STATES, STATES + STATES * STATES])
        model = estimate(start, moves.reshape(STATES, STATES), emits.reshape(n_classes, STATES))
    return model


def score_texts(documents: DataFrame, training: Column, rounds: int = 2) -> DataFrame:
    """Score every document by a model of those for which ``training`` holds.

    Returns ``doc_id, n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by word counts alone) and ``score`` (by the
    model). NULL text counts as empty: one end. Repeated rows get a row each. An empty table
    gives an empty result; without training documents all words are unknown. ``training``
    may read any column; scores read the text alone.
    """
    spark = documents.sparkSession
    learned = documents.where(training).select("text")
    counts = count_words(learned)
    vocab = vocabulary(counts)
    model = train(learned, vocab, rounds)
    shared = spark.sparkContext.broadcast((vocab, model))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, model = shared.value
        end, row = len(vocab.totals) - 1, TaskContext.get().partitionId() << 33
        totals = np.log10(vocab.totals)
        for batch in batches:
            for words in scan_words(batch.column(1), SLICE):
                classes, counts = vocab.look_up(words)
                held = counts >= 0
                doc = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                known = np.bincount(doc[held], minlength=len(words)) + (vocab.train_docs > 0)
                seen = np.bincount(doc, np.log10(np.maximum(counts, 0) + 1.0), len(words)) + np.log10(vocab.train_docs + 1.0)
                classes, at = with_ends(classes, words.bounds, end)
                steps = np.log10(forward(model, classes, at)) - totals[classes]
                rare = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(np.bincount(doc[~held], minlength=len(words)))].astype(np.int32)),
                    pa.array(words.hashes[~held].view(np.int64)),
                )
                rows = slice(words.first_row, words.first_row + len(words))
                columns = [pa.array(row + np.arange(len(words))), batch.column(0)[rows], pa.array(np.diff(at)), pa.array(known)]
                columns += [pa.array(seen), pa.array(np.add.reduceat(steps, at[:-1])), rare]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "n_tokens", "known", "seen", "steps", "rare"])
                row += len(words)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    rows = checkpointed(
        texts.mapInArrow(
            scored, "row long, doc_id long, n_tokens long, known long, seen double, steps double, rare array<long>"
        )
    )
    # Counts that tasks do not hold are joined: such words are rare, so none of them is a hot key.
    found = (
        rows.select("row", F.explode("rare").alias("word"))
        .join(counts.where("word is not null").select("word", "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_seen"))
    )
    seen = F.col("seen") + F.coalesce("more_seen", F.lit(0.0))
    per_token = float(np.log10(vocab.tokens + vocab.distinct + 1))
    return rows.drop("rare").join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocab.tokens).cast("long").alias("train_tokens"),
        (seen - F.col("n_tokens") * per_token).alias("base_score"),
        (seen + F.col("steps")).alias("score"),
    )
