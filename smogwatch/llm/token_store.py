"""Store token ids of documents, compressed by a grammar, and read any part of them back.

The store is a Parquet folder. Each row is a shard: consecutive documents, or a part of a very long
one, with about half a million tokens. Re-Pair compresses a shard: frequent pairs of neighbouring
symbols are replaced by new symbols, again and again. The row keeps the pairs (rules), how many ids
each new symbol stands for, and the symbols that are left. So a reader finds the symbols that hold
a given token by adding up lengths, and expands those alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogwatch.llm.frames import broadcast_if_small
from smogwatch.llm.word_bpe import WordBpe

SHARD_TOKENS = 1 << 19
LEAST_PAIRS = 8  # a rule takes the room of about as many symbols
LEAST_GAIN = 0.01  # rounds go on while they shorten a shard by this share
SHARDS = """part long, first_token long, doc_id array<long>, place array<long>, symbols_of array<int>, tokens_of array<long>,
    ids binary, rules binary, lengths binary, symbols binary"""
NAMES = ["part", "first_token", "doc_id", "place", "symbols_of", "tokens_of", "ids", "rules", "lengths", "symbols"]
PIECES = "part long, place long, doc_id long, start long, n_tokens long, ids binary"
PIECE_NAMES = ["part", "place", "doc_id", "start", "n_tokens", "ids"]
TYPES = [*[pa.int64()] * 5, pa.binary()]


@dataclass
class Grammar:
    ids: np.ndarray  # the id that each of the first symbols stands for
    rules: np.ndarray  # two symbols for each of the others
    lengths: np.ndarray  # number of ids that each rule stands for
    symbols: np.ndarray
    bounds: np.ndarray  # where each document's symbols begin, and the end


def separable(keys: np.ndarray, n_symbols: int) -> np.ndarray:
    """Those of the pairs, taken in order, that cannot overlap, sorted.

    A symbol is first or second in them, never both; a pair of equal symbols keeps its own to itself.
    """
    sides, taken = {}, []
    for key, left, right in zip(keys.tolist(), (keys // n_symbols).tolist(), (keys % n_symbols).tolist()):
        if left == right:
            fits = left not in sides
            first = second = "both"
        else:
            first, second = "first", "second"
            fits = sides.get(left, first) == first and sides.get(right, second) == second
        if fits:
            sides[left], sides[right] = first, second
            taken.append(key)
    return np.sort(np.array(taken, np.int64))


def frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Distinct values that occur ``LEAST_PAIRS`` times or more, most frequent first."""
    pairs.sort()
    often = pairs[LEAST_PAIRS - 1 :][pairs[LEAST_PAIRS - 1 :] == pairs[: 1 - LEAST_PAIRS]]
    first = np.flatnonzero(np.diff(often, prepend=-1))  # a value with many copies stands here as often, less a constant
    copies = np.diff(first, append=len(often))
    return often[first[np.argsort(-copies, kind="stable")]].astype(np.int64)


def numbered(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and each id's place among them."""
    top = int(ids.max()) + 1
    if top > 1 << 24:
        return np.unique(ids, return_inverse=True)
    seen = np.zeros(top, bool)
    seen[ids] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[ids]


def compress(ids: np.ndarray, bounds: np.ndarray) -> Grammar:
    """Re-Pair over documents whose ids lie between the bounds; no rule crosses from one to the next."""
    terminals, symbols = numbered(ids)
    symbols = symbols.astype(np.int32)
    last = np.zeros(len(symbols), bool)  # a document's last symbol
    last[bounds[1:] - 1] = True
    n_symbols, rules = len(terminals), [np.zeros((0, 2), np.int64)]
    while True:
        # Small numbers are sorted twice as fast, and sorting is most of the work.
        number = np.int32 if n_symbols * n_symbols < 1 << 31 else np.int64
        pairs = symbols[:-1] * number(n_symbols) + symbols[1:]
        taken = separable(frequent_pairs(pairs[~last[:-1]]), n_symbols)
        if not len(taken):
            break
        left, right = taken // n_symbols, taken % n_symbols
        first, second = np.zeros((2, n_symbols), bool)
        first[left] = second[right] = True
        found = np.flatnonzero(first[symbols[:-1]] & second[symbols[1:]] & ~last[:-1])
        keys, sought = taken.astype(number), pairs[found]
        rule = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
        fits = keys[rule] == sought
        found, rule = found[fits], rule[fits]
        if (left == right).any():
            # In a run such as a a a the pairs overlap: every other one counts.
            place = np.arange(len(found))
            begins = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) == 1, 0, place))
            found, rule = found[(place - begins) % 2 == 0], rule[(place - begins) % 2 == 0]
        symbols[found] = n_symbols + rule
        last[found] |= last[found + 1]
        kept = np.ones(len(symbols), bool)
        kept[found + 1] = False
        symbols, last = symbols[kept], last[kept]
        rules.append(np.stack([left, right], axis=1))
        n_symbols += len(taken)
        if len(found) < LEAST_GAIN * len(kept):
            break
    rules = np.concatenate(rules)
    lengths = [1] * len(terminals)
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    lengths = np.array(lengths[len(terminals) :], np.int64)
    return Grammar(terminals, rules, lengths, symbols, np.r_[0, np.flatnonzero(last) + 1])


class Expander:
    """Ids of symbols, as little-endian 32-bit numbers."""

    def __init__(self, ids: bytes, rules: bytes, lengths: bytes):
        known = [ids[i : i + 4] for i in range(0, len(ids), 4)]
        self.lengths = np.r_[np.ones(len(known), np.int64), np.frombuffer(lengths, "<i8")]
        for left, right in np.frombuffer(rules, "<i4").reshape(-1, 2).tolist():
            known.append(known[left] + known[right])
        self.ids = np.frombuffer(b"".join(known), "<u4")  # of all symbols, one after the other
        self.starts = np.cumsum(self.lengths) - self.lengths

    def expand(self, symbols: np.ndarray) -> bytes:
        sizes = self.lengths[symbols]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[symbols] - ends + sizes, sizes)
        return self.ids[shift + np.arange(len(shift))].tobytes()

    def part(self, symbols: np.ndarray, start: int, stop: int) -> bytes:
        """The ids from ``start`` to ``stop``, expanding only the symbols that hold them."""
        ends = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        before = int(ends[first - 1]) if first else 0
        return self.expand(symbols[first : last + 1])[(start - before) * 4 : (stop - before) * 4]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text, and ``end_id`` after each, to a new store at ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file; no special tokens are added. Documents
    lie in the order of ``doc_id`` (NULL first). NULL text counts as empty. Repeated rows are stored
    each. An empty table gives an empty store. Other columns are not read.
    """
    file = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_bytes())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part = WordBpe(file.value), TaskContext.get().partitionId()
        held, size, first, place = [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids, at = np.append(np.frombuffer(words.ids(text or ""), np.uint32), np.uint32(end_id)), 0
                while at < len(ids):
                    piece = ids[at : at + shard_tokens - size]
                    held.append((doc_id, place, piece))
                    size, at = size + len(piece), at + len(piece)
                    if size >= shard_tokens:
                        yield shard(part, first, held)
                        held, size, first = [], 0, first + size
                place += 1
        if held:
            yield shard(part, first, held)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(path)


def shard(part: int, first: int, held: list[tuple]) -> pa.RecordBatch:
    doc_ids, places, pieces = zip(*held)
    sizes = np.array(list(map(len, pieces)))
    grammar = compress(np.concatenate(pieces), np.r_[0, np.cumsum(sizes)])
    columns = [[part], [first], [doc_ids], [places], [np.diff(grammar.bounds)], [sizes]]
    columns += [[grammar.ids.astype("<u4").tobytes()], [grammar.rules.astype("<i4").tobytes()]]
    columns += [[grammar.lengths.astype("<i8").tobytes()], [grammar.symbols.astype("<i4").tobytes()]]
    types = [pa.int64(), pa.int64(), *map(pa.list_, (pa.int64(), pa.int64(), pa.int32(), pa.int64())), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=NAMES)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, part, place, start, n_tokens, ids`` of all stored documents.

    ``start`` counts the ids of all documents before, and ``ids`` are little-endian 32-bit numbers.
    ``part`` and ``place`` name a document; one that spans several shards has a row for each.
    """
    store = spark.read.schema(SHARDS).parquet(path)
    sizes = store.groupBy("part").agg(F.sum(F.aggregate("tokens_of", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n"))
    # One row for each task that wrote to the store.
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                expander, symbols = Expander(row["ids"], row["rules"], row["lengths"]), np.frombuffer(row["symbols"], "<i4")
                sizes, ids = np.array(row["tokens_of"]), expander.expand(symbols)
                ends = np.cumsum(sizes * 4).tolist()
                ids = [ids[a:b] for a, b in zip([0, *ends], ends)]
                starts = row["first_token"] + np.cumsum(sizes) - sizes
                columns = [[row["part"]] * len(ids), row["place"], row["doc_id"], starts, sizes, ids]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TYPES)], names=PIECE_NAMES)

    pieces = store.mapInArrow(documents, PIECES).join(broadcast_if_small(starts), "part")
    return pieces.select("doc_id", "part", "place", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def joined_crc32(parts: list) -> int:
    """The CRC-32 of joined byte strings from (start, number of 32-bit ids, CRC-32) of each."""
    total = 0
    for _, n, crc in sorted(parts):
        zeros = bytes(4 * n)
        total = zlib.crc32(zeros, total) ^ zlib.crc32(zeros) ^ crc
    return total


def stored_documents(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: one row per document of ``read_tokens``."""
    part = F.struct("start", "n_tokens", F.crc32("ids").alias("crc32"))
    whole = tokens.groupBy("part", "place", "doc_id").agg(
        F.min("start").alias("start"), F.sum("n_tokens").alias("n_tokens"), F.collect_list(part).alias("parts")
    )
    # Few documents span several shards, so hardly any parts go to Python.
    joined = F.udf(lambda parts: parts and joined_crc32(parts), "long")(F.when(F.size("parts") > 1, F.col("parts")))
    return whole.select("doc_id", "start", "n_tokens", F.coalesce(joined, F.col("parts")[0]["crc32"]).alias("ids_crc32"))
