"""Remove lines that repeat an earlier line of the corpus, or nearly so.

Two lines match when one word is changed, added, dropped, or moved within its half of the line:
deleting at most one word from each, both from the same half, makes them equal. Lines of
``LONG`` words or more match when one word in ``WORDS_AN_EDIT`` is changed, added or dropped. Lines
of fewer than ``LEAST_WORDS`` words match only if they are equal, and need ``LEAST_COPIED`` words, or
one less and the end of a sentence, so that single words and headings stay. Words are compared
without regard to A-Z case and white space.

Equal lines are settled first. A different short line that matches has half of its words in common
with the other, from the start or from the end; lines without such a partner are done. The rest
emit their deletion neighbourhood (the line, and the line without each of its words) as hashed
keys. Lines with an equal key are compared with the earliest of them, word by word, and go if
that one is earlier. Groups only ever pass on their earliest line, so a line that a third of the
corpus holds costs no more than others.

Two long lines that match have ``SHARED_RUN`` consecutive words in common. Of the runs of ``PART``
words in every such stretch, each line marks the one with the least hash, so both mark the same one.
A long line is first compared with the earliest line that marks each of its runs. Lines that stay are
then compared with the earlier lines that mark one of them at a like place, or more than once. As ``k`` edits spoil at most
``k`` disjoint stretches, the ``k + 1`` rarest of a line's stretches find every match.
Lengths, places and sketches of the words rule out nearly all pairs before whole lines are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.frames import checkpointed, stored, unused
from smogwatch.llm.textscan import Words, mix, powers, scan_words

LEAST_WORDS = 8
LEAST_COPIED = 4
WORDS_AN_EDIT = 20
LONG = 2 * WORDS_AN_EDIT
SHARED_RUN = 13  # of 40 words, two edits leave 38 in three runs at most; longer lines share longer ones
PART = 6
PLACE_BITS = 12
LOW_BITS = PLACE_BITS + 2  # these bits of a part tell its place in the line, if it stands for a stretch, and if it repeats
MOST_STOOD = (1 << PLACE_BITS) - 1  # a part that repeats has the number of its stretches for a place, up to this
LOW = np.uint64((1 << LOW_BITS) - 1)
SKETCH = ("s0", "s1", "s2", "s3")  # 256 bits: whether an odd number of the line's words fall on each
BROADCAST_LINES = 1_000_000  # lists of lines are broadcast up to this many lines in total


def line_bounds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each line with enough words: its text, its number in the text, first word, end word."""
    breaks = np.flatnonzero(words.data == 10)
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    line = np.searchsorted(breaks, words.starts)
    if not len(text):
        return (np.zeros(0, np.int64),) * 4
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (line[1:] != line[:-1])])
    end = np.r_[first[1:], len(text)]
    sentence = np.isin(words.data[words.ends[end - 1] - 1], np.frombuffer(b".!?", np.uint8))
    keep = end - first >= LEAST_COPIED - sentence
    first, end = first[keep], end[keep]
    before = np.searchsorted(breaks, words.text_starts[text[first]])
    return text[first], line[first] - before, first, end


class Sequences:
    """Hashes of any run of consecutive words, by running sums."""

    def __init__(self, hashes: np.ndarray):
        self.top = len(hashes)
        self.scale = powers(max(self.top, 1))
        self.sums = np.r_[np.uint64(0), np.cumsum(hashes * self.scale[: self.top], dtype=np.uint64)]
        self.unit = np.uint64(pow(int(self.scale[1]), -self.top, 1 << 64))

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[first]) * self.scale[self.top - first] * self.unit


def neighbourhood(hashes: np.ndarray) -> np.ndarray:
    """Keys of a line: of all its words, and of all but one, distinct.

    A key also tells the half that the deleted word is from; the whole line has a key for each.
    """
    n = len(hashes)
    scale = powers(n)
    left = np.r_[np.uint64(0), np.cumsum(hashes * scale[:n], dtype=np.uint64)]
    moved = np.cumsum((hashes[1:] * scale[: n - 1])[::-1], dtype=np.uint64)[::-1]
    without = left[:n] + np.r_[moved, np.uint64(0)]
    late = (np.arange(n) >= (n - 1) // 2).astype(np.uint64)
    sizes = np.r_[np.full(n, 2 * n - 2).astype(np.uint64) + late, np.uint64(2 * n), np.uint64(2 * n + 1)]
    return np.unique(mix(np.r_[without, left[n], left[n]] + sizes))


def match(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two lines are equal after deleting at most one word from each."""
    if abs(len(x) - len(y)) > 1:
        return False
    n = min(len(x), len(y))
    same = x[:n] == y[:n]
    start = n if same.all() else int(np.argmin(same))
    same = x[len(x) - n :][::-1] == y[len(y) - n :][::-1]
    end = n if same.all() else int(np.argmin(same))
    a, b = x[start : len(x) - end], y[start : len(y) - end]
    if start + end >= n or max(len(a), len(b)) <= 1:
        return True
    # A moved word: gone from one end of the part that differs, and back at the other.
    return np.array_equal(a[1:], b[:-1]) or np.array_equal(a[:-1], b[1:])


def within(x: np.ndarray, y: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words changed, added or dropped turn ``x`` into ``y``."""
    n, m = len(x), len(y)
    if abs(n - m) > most:
        return False
    (a, times_a), (b, times_b) = np.unique(x, return_counts=True), np.unique(y, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if np.minimum(times_a[i], times_b[j]).sum() < max(n, m) - most:  # too few words in common, in any order
        return False

    def run(i: int, j: int) -> int:
        """The end in ``x`` of the equal words from ``x[i]`` and ``y[j]`` on."""
        step = 16
        while i < n and j < m:
            size = min(step, n - i, m - j)
            same = x[i : i + size] == y[j : j + size]
            if not same.all():
                return i + int(np.argmin(same))
            i, j, step = i + size, j + size, step * 4
        return i

    reach = {0: run(0, 0)}  # by places that y is ahead: how far x is matched
    for _ in range(most):
        if reach.get(m - n, -1) >= n:
            return True
        further = {}
        for ahead in range(min(reach) - 1, max(reach) + 2):
            i = max(reach.get(ahead, -2) + 1, reach.get(ahead + 1, -2) + 1, reach.get(ahead - 1, -1))
            i = min(i, n, m - ahead)
            if i >= 0 and i + ahead >= 0 and abs(ahead) <= most:
                further[ahead] = run(i, i + ahead)
        reach = further
    return reach.get(m - n, -1) >= n


def over_windows(x: np.ndarray, pick: np.ufunc, size: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x, width = pick(x[:-step], x[step:]), width + step
    return x


def line_parts(runs: Sequences, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``first`` of the long lines, and their marked runs of words, a row for each different run.

    A line that says the same words over and over marks one run at hundreds of places.
    """
    n = np.where(end - first >= LONG, end - first - PART + 1, 0)
    line = np.repeat(np.arange(len(n)), n)
    if not len(line):
        return line, np.zeros(0, np.uint64)
    place = np.arange(len(line)) - (np.cumsum(n) - n)[line]
    at = place + first[line]
    value = mix(runs.of(at, at + PART))
    size = SHARED_RUN - PART + 1
    least = over_windows(value, np.minimum, size)
    least[place[size - 1 :] < size - 1] = 0  # these windows reach into the next line
    marked = over_windows(np.pad(least, size - 1), np.maximum, size) == value
    # Disjoint stretches of a line begin at multiples of their length; the first least run stands for each.
    start = np.flatnonzero((place[: len(least)] % SHARED_RUN == 0) & (least > 0))
    stands = np.zeros(len(line), bool)
    stands[start + np.argmin(value[start[:, None] + np.arange(size)], axis=1)] = True
    line, place, stands, value = line[marked], place[marked], stands[marked], mix(value[marked]) & ~LOW
    order = np.lexsort((value, line))
    line, value = line[order], value[order]
    new = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (value[1:] != value[:-1])])
    stood = np.minimum(np.add.reduceat(stands[order].astype(np.int64), new), MOST_STOOD)
    once = (place[order][new] & ((1 << PLACE_BITS) - 1)) | (stood << PLACE_BITS)
    low = np.where(np.diff(np.r_[new, len(line)]) == 1, once, stood | (1 << (PLACE_BITS + 1)))
    return line[new], value[new] | low.astype(np.uint64)


def sketches(words: Words, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A row of four 64-bit numbers for each line: the parities of its words in 256 groups."""
    n = end - first
    line = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(line)) - (np.cumsum(n) - n)[line] + first[line]
    group = (mix(words.hashes[at]) >> np.uint64(56)).astype(np.int64)
    odd = np.bincount(line * 256 + group, minlength=256 * len(n)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 4)


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per line: document, number, hash and number of its words, hashes of its halves or parts, sketch."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for words in scan_words(batch.column(1)):
            text, line, first, end = line_bounds(words)
            runs, n = Sequences(words.hashes), end - first
            key = mix(runs.of(first, end) + n.astype(np.uint64))
            owner, part = line_parts(runs, first, end)
            owners, parts = [owner], [part]
            short = np.flatnonzero((n >= LEAST_WORDS) & (n <= LONG))
            a, b = first[short], end[short]
            for half in (n[short] // 2, (n[short] - 1) // 2):  # lines that differ by a word have one length in common
                size = half.astype(np.uint64) * np.uint64(2)
                owners += [short, short]
                parts += [mix(runs.of(a, a + half) + size), mix(runs.of(b - half, b) + size + np.uint64(1))]
            owner, part = np.concatenate(owners), np.concatenate([parts[0], *[p & ~LOW for p in parts[1:]]])
            long = n >= LONG
            sketch = np.zeros((len(n), len(SKETCH)), np.int64)
            sketch[long] = sketches(words, first[long], end[long])
            order = np.lexsort((part, owner))
            owner, part = owner[order], part[order]
            new = np.r_[True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])][: len(owner)]
            places = np.searchsorted(owner[new], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[words.first_row + text]),
                    *[pa.array(x.astype(np.int32)) for x in (line, n)],
                    pa.array(key.view(np.int64)),
                    pa.ListArray.from_arrays(places, part[new].view(np.int64)),
                    *[pa.array(x, mask=~long) for x in sketch.T],
                ],
                names=["doc", "line", "size", "key", "parts", *SKETCH],
            )


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the wanted lines of each document."""
    for batch in batches:
        wanted = batch.column(2).to_pylist()
        rows = []
        for words in scan_words(batch.column(1)):
            text, line, first, end = line_bounds(words)
            place = {(t, n): (a, b) for t, n, a, b in zip(text.tolist(), line.tolist(), first.tolist(), end.tolist())}
            for t in range(len(words)):
                doc = batch.column(0)[words.first_row + t].as_py()
                for item in wanted[words.first_row + t]:
                    if at := place.get((t, item["line"])):
                        rows.append((doc, item["line"], item["key"], words.hashes[slice(*at)].astype("<u8").tobytes()))
        columns = list(zip(*rows)) or [[]] * 4
        types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["doc", "line", "key", "words"]
        )


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [neighbourhood(np.frombuffer(w.as_buffer(), "<u8")) for w in batch.column(3)]
        rows = np.repeat(np.arange(len(found)), [len(k) for k in found])
        keys = np.concatenate(found) if found else np.zeros(0, np.uint64)
        columns = [batch.column(i).take(pa.array(rows)) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(keys.view(np.int64))], names=["doc", "line", "key", "variant"])


def _matching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch.column(2), batch.column(3))
        same = [match(*(np.frombuffer(v.as_buffer(), "<u8") for v in pair)) for pair in pairs]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["doc", "line"]).filter(pa.array(same, pa.bool_()))


def _matching_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = []
        for pair in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), "<u8") for v in pair)
            same.append(within(x, y, min(len(x), len(y)) // WORDS_AN_EDIT))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["doc", "line"]).filter(pa.array(same, pa.bool_()))


def lists_by_document(lines: DataFrame, doc: str, item: Column, name: str) -> DataFrame:
    """The items of each document as one row, with a broadcast hint if there are few lines in all."""
    lists = lines.groupBy(F.col("doc").alias(doc)).agg(F.collect_list(item).alias(name))
    return F.broadcast(lists) if lines.count() <= BROADCAST_LINES else lists


def document_key() -> Column:
    """The id of a document; without one, a number above all ids that its text decides."""
    own = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), own)


def _may_match(x: dict[str, Column], y: dict[str, Column]) -> Column:
    """Whether long lines that mark the same run may match: one edit moves it by a word and changes two.

    The places tell nothing if one of the lines marks the run more than once.
    """
    most = F.least(x["edits"], y["edits"])
    moved = F.pmod(x["place"] - y["place"] + most, F.lit(1 << PLACE_BITS))
    bits = sum((F.bit_count(x[c].bitwiseXOR(y[c])) for c in SKETCH), F.lit(0))
    return (F.abs(x["size"] - y["size"]) <= most) & (x["repeats"] | y["repeats"] | (moved <= 2 * most)) & (bits <= 2 * most)


def _rarest(holders: DataFrame) -> DataFrame:
    """Of each line, the shared parts that stand for its ``edits + 1`` rarest stretches."""
    stretches = F.expr(f"size div {SHARED_RUN}")
    by_line = Window.partitionBy("key")
    rarer = by_line.orderBy("held", "part").rowsBetween(Window.unboundedPreceding, -1)
    shared = F.when(F.col("stood") < MOST_STOOD, F.col("stood")).otherwise(stretches)
    ranked = holders.where("stood > 0").withColumns(
        {"_rarer": F.coalesce(F.sum("stood").over(rarer), F.lit(0)), "_alone": stretches - F.sum(shared).over(by_line)}
    )
    return ranked.where(F.col("_alone") + F.col("_rarer") <= F.col("edits")).drop("_rarer", "_alone")


def _words_of(texts: DataFrame, firsts: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc, line, key, words`` of the first of each of the lines ``keys``."""
    wanted = checkpointed(firsts.join(keys, "key").select("first.doc", "first.line", "key"))
    return stored(
        texts.join(lists_by_document(wanted, "_doc", F.struct("line", "key"), "lines"), F.col("doc") == F.col("_doc"))
        .select("doc", "text", "lines")
        .mapInArrow(_words, "doc long, line int, key long, words binary")
        .dropDuplicates(["key"])
    )


def _compared(pairs: DataFrame, lines: DataFrame, test) -> DataFrame:
    """``doc, line`` of the lines ``key`` that match the earlier line ``other``, by ``test``."""
    left = lines.select("doc", "line", "key", F.col("words").alias("x"))
    right = lines.select(F.col("key").alias("other"), F.col("words").alias("y"))
    return pairs.join(left, "key").join(right, "other").select("doc", "line", "x", "y").mapInArrow(test, "doc long, line int")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc, line`` of every line that an earlier one matches; lines count from 0.

    Earlier is a lower ``doc_id``, then a lower line; documents without an id come last.
    """
    texts = documents.select(document_key().alias("doc"), "text")
    lines = stored(texts.mapInArrow(_lines, f"doc long, line int, size int, key long, parts array<long>, {' long, '.join(SKETCH)} long"))
    place = F.struct("doc", "line")
    firsts = stored(
        lines.groupBy("key").agg(F.min(place).alias("first"), F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("size", "parts", *SKETCH)])
    )
    copies = (
        lines.select("doc", "line", "key")
        .join(firsts.where("n > 1").select("key", "first"), "key")
        .where(place != F.col("first"))
        .select("doc", "line")
    )
    by_part = Window.partitionBy("part")
    low = F.col("part").bitwiseAND(F.lit(int(LOW))).cast("int")
    shared = stored(
        firsts.select("key", "size", F.explode("parts").alias("part"))
        .select("key", "size", F.shiftright("part", LOW_BITS).alias("part"), low.alias("low"))
        .withColumn("held", F.count("*").over(by_part))
        .where("held > 1")
    )
    place_bits = F.col("low").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    repeats = F.col("low") >= 1 << (PLACE_BITS + 1)
    marks = shared.where(F.col("size") >= LONG).select(
        "key",
        "size",
        "part",
        "held",
        place_bits.alias("place"),
        repeats.alias("repeats"),
        F.when(repeats, place_bits).otherwise(F.shiftright("low", PLACE_BITS)).alias("stood"),
        F.expr(f"int(size div {WORDS_AN_EDIT})").alias("edits"),
    )
    holders = stored(marks.join(firsts.select("key", "first", *SKETCH), "key"))
    earliest = holders.groupBy("part").agg(F.min(F.struct("first", *[c for c in holders.columns if c not in ("first", "part")])).alias("e"))

    def long_pairs(later: DataFrame, earlier: DataFrame) -> DataFrame:
        x, y = ({c: F.col(f"{side}.{c}") for c in holders.columns} for side in "xy")
        met = (x["part"] == y["part"]) & _may_match(x, y) & (y["first"] < x["first"])
        return later.alias("x").join(earlier.alias("y"), met).select(x["key"], y["key"].alias("other")).distinct()

    with_earliest = checkpointed(long_pairs(holders, earliest.select("part", "e.*")))
    short = shared.where(F.col("size") <= LONG).select("key")
    chosen = _words_of(texts, firsts, short.union(with_earliest.select("key")).union(with_earliest.select("other")).distinct())
    near_long = checkpointed(_compared(with_earliest, chosen, _matching_long).distinct())
    gone = near_long.select(F.struct("doc", "line").alias("first"))
    with_others = checkpointed(long_pairs(_rarest(holders.join(gone, "first", "left_anti")), holders).join(with_earliest, ["key", "other"], "left_anti"))
    others = _words_of(texts, firsts, with_others.select("key").union(with_others.select("other")).distinct())
    near_long = near_long.union(_compared(with_others, others, _matching_long))
    variants = chosen.where(F.length("words") <= 8 * LONG).mapInArrow(_keys, "doc long, line int, key long, variant long")
    earliest = variants.groupBy("variant").agg(
        F.min(F.struct("doc", "line", "key")).alias("e"), F.max("key").alias("b"), F.min("key").alias("a")
    )
    pairs = (
        variants.join(earliest.where("a <> b").select("variant", "e"), "variant")
        .where(F.col("key") != F.col("e.key"))
        .select("key", F.col("e.key").alias("other"))
        .distinct()
    )
    return copies.union(_compared(pairs, chosen, _matching)).union(near_long).distinct()


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with later copies of lines taken out of ``text``, and ``lines_removed``.

    NULL text stays NULL, and single words and headings stay. Rows that repeat a
    ``doc_id`` lose the same line numbers if their texts are equal; rows that share an id but
    differ in text are told apart by nothing else, so ids should be unique. An empty table gives an
    empty result. A column that is already called ``lines_removed`` is replaced.
    """
    doc, gone = unused("_doc", documents), unused("_lines", documents)
    removed = lists_by_document(checkpointed(repeated_lines(documents)), doc, F.col("line"), gone)
    columns = [c for c in documents.columns if c != "lines_removed"]
    text = columns.index("text")
    joined = documents.select(*columns).join(removed, document_key() == F.col(doc), "left")

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = batch.column(len(columns)).to_pylist()
            texts = batch.column(text).to_pylist()
            for i, lines in enumerate(gone):
                if lines and texts[i] is not None:
                    out = set(lines)
                    texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in out)
            done = [*batch.columns[: len(columns)], pa.array([len(x or []) for x in gone], pa.int32())]
            done[text] = pa.array(texts, batch.column(text).type)
            yield pa.RecordBatch.from_arrays(done, names=[*columns, "lines_removed"])

    schema = T.StructType([*[documents.schema[c] for c in columns], T.StructField("lines_removed", T.IntegerType())])
    return joined.select(*columns, gone).mapInArrow(rebuilt, schema)
