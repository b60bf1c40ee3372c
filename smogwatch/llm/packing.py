"""Pack documents into training sequences of fixed length with little padding.

The documents of a partition, in their order, form one stream of token ids. Dynamic
programming chooses where to cut it: a cut costs nothing at the end of a document, a little
at the end of a sentence, more elsewhere, and every place left empty in a sequence counts as
one. The best start for each end lies in a sliding window of one sequence length, which a
monotone queue follows, so the work is linear in the number of places to cut.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_CUT = 4
FREE_CUT = 8
FREE_EVERY = 24  # without a sentence end for so many tokens, cuts elsewhere are allowed
BLOCK = 1 << 18  # tokens that are cut at a time

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
ARROW = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    + [(name, pa.int64()) for name in ("doc_tokens", "sequence_id", "offset")]
)


def cut_places(sentence_end: np.ndarray, doc_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and what a cut costs there."""
    n = len(sentence_end)
    at = np.union1d(np.flatnonzero(sentence_end) + 1, doc_ends)
    at = np.union1d(at, [0, n])
    gaps = np.diff(at)
    wide = np.flatnonzero(gaps > FREE_EVERY)
    free = [np.arange(at[i] + FREE_EVERY, at[i + 1], FREE_EVERY) for i in wide]
    free = np.concatenate(free) if free else np.zeros(0, dtype=at.dtype)
    places = np.union1d(at, free)
    cost = np.full(len(places), SENTENCE_CUT)
    cost[np.isin(places, free)] = FREE_CUT
    cost[np.isin(places, doc_ends)] = 0
    return places, cost


def best_cuts(places: list[int], cost: list[int], window: int, tail: Callable[[int], int] | None = None) -> list[int]:
    """Cuts, from the first place to the last, with least padding and cut costs in total.

    Neighbouring places are at most ``window`` apart. ``tail`` gives what the last sequence costs
    by its length, where that is not its padding.
    """
    came = [0] * len(places)
    # rank[i] = cost of the best cuts up to i, plus the position of i: comparable for any end.
    rank = [places[0]] + [0] * (len(places) - 1)
    queue = deque([0])
    for j in range(1, len(places)):
        least = places[j] - window
        while places[queue[0]] < least:
            queue.popleft()
        i = came[j] = queue[0]
        rank[j] = value = rank[i] + window + cost[j]
        while queue and rank[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    if tail:
        ends = range(bisect_left(places, places[-1] - window), len(places) - 1)
        came[-1] = min(ends, key=lambda i: rank[i] - places[i] + tail(places[-1] - places[i]))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return [places[i] for i in reversed(cuts)]


def tail_lengths(length: int, window: int) -> list[int]:
    """Lengths for the last tokens of a stream.

    Sequences whose length is a power of two need no padding; the tail is split into such
    lengths where that costs less than padding it.
    """
    powers = [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]
    return powers if FREE_CUT * (len(powers) - 1) < window - length else [length]


def tail_cost(length: int, window: int) -> int:
    """What ``tail_lengths`` pays in cuts or padding."""
    return min(FREE_CUT * (length.bit_count() - 1), window - length)


class Packer:
    """Cuts the stream of one partition block by block, in bounded memory."""

    def __init__(self, sentence_ends: np.ndarray, end_id: int, window: int, first_sequence: int):
        self.sentence_ends, self.window, self.sequence = sentence_ends, window, first_sequence
        self.end = np.array([end_id], dtype="<u4").tobytes()
        self.parts: list[bytes] = []
        self.docs: list[tuple] = []  # id, tokens of it that are already packed, all of its tokens
        self.waiting = 0

    def add(self, doc_id, ids: bytes) -> None:
        ids += self.end
        self.parts.append(ids)
        self.docs.append((doc_id, 0, len(ids) // 4))
        self.waiting += len(ids) // 4

    def cut(self, last: bool) -> pa.RecordBatch | None:
        """Pack what waits; unless it is the last, some tokens stay for the next block."""
        if not self.waiting:
            return None
        stream = np.frombuffer(b"".join(self.parts), dtype="<u4")
        doc_ends = np.cumsum([total - done for _, done, total in self.docs])
        places, cost = cut_places(self.sentence_ends[stream], doc_ends)
        tail = (lambda length: tail_cost(length, self.window)) if last else None
        cuts = best_cuts(places.tolist(), cost.tolist(), self.window, tail)
        if last:
            cuts[-1:] = (cuts[-2] + np.cumsum(tail_lengths(cuts[-1] - cuts[-2], self.window))).tolist()
        elif len(cuts) > 3:
            cuts = cuts[:-2]
        batch = self._pieces(stream, doc_ends, np.array(cuts))
        done = cuts[-1]
        self.parts = [stream[done:].tobytes()]
        first = int(np.searchsorted(doc_ends, done, side="right"))
        begins = np.r_[0, doc_ends[:-1]]
        rest = self.docs[first:]
        if rest and done > begins[first]:
            doc_id, before, total = rest[0]
            rest[0] = (doc_id, before + done - int(begins[first]), total)
        self.docs, self.waiting = rest, len(stream) - done
        return batch

    def _pieces(self, stream: np.ndarray, doc_ends: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        edges = np.union1d(cuts, doc_ends[doc_ends < cuts[-1]])
        begin, end = edges[:-1], edges[1:]
        doc = np.searchsorted(doc_ends, begin, side="right")
        sequence = np.searchsorted(cuts, begin, side="right") - 1
        before = np.array([d[1] for d in self.docs], dtype=np.int64)
        totals = np.array([d[2] for d in self.docs], dtype=np.int64)
        body = stream[: cuts[-1]].tobytes()
        columns = [
            pa.array([self.docs[i][0] for i in doc], pa.int64()),
            pa.array(begin - np.r_[0, doc_ends[:-1]][doc] + before[doc]),
            pa.array(end - begin),
            pa.array([body[4 * a : 4 * b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
            pa.array(totals[doc]),
            pa.array(self.sequence + sequence),
            pa.array(begin - cuts[sequence]),
        ]
        self.sequence += len(cuts) - 1
        return pa.RecordBatch.from_arrays(columns, schema=ARROW)


def pack_documents(documents: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Cut all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file of the ``tokenizers`` library; a
    document's ids are followed by ``end_id``. Returns one row per piece of a document:
    ``doc_id``, ``start`` (its ids before the piece), ``length``, ``ids`` (little-endian 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Each id lies in exactly one
    piece and sequences have no gaps. NULL text counts as empty (the end id alone); repeated
    rows are packed each; an empty table gives an empty result. Texts are not shuffled.
    """
    file = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from smogwatch.llm.byte_bpe import ByteBpe

        bpe = ByteBpe(file.value)
        packer = Packer(bpe.sentence_ends(), end_id, window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, bpe.ids(text.as_py() or ""))
                if packer.waiting >= BLOCK:
                    yield packer.cut(last=False)
        if (rest := packer.cut(last=True)) is not None:
            yield rest

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)
