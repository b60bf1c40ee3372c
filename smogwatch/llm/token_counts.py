"""Count the tokens of whole texts, however long, with a ``sentencepiece`` model.

Long texts are encoded in overlapping chunks. Where two chunks overlap, both have a token
boundary between two characters that no piece of the vocabulary holds side by side: no merge
can ever cross it, so the tokens before it from the one chunk and after it from the other are
those of the whole text. If an overlap has no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, n_bytes long, n_tokens long"
ARROW = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_bytes", "n_tokens")])


class PieceCounter:
    def __init__(self, model: bytes, chunk: int = 16_384, overlap: int = 64):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size()))
        self.joined = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        # Offsets count only while the model leaves the characters of a text as they are.
        self.plain = self.model.normalize("ﬁ  ½").replace("▁", " ").strip() == "ﬁ  ½"

    def starts(self, text: str, at: int, to: int) -> list[int]:
        """Where the tokens of ``text[at:to]`` begin, as positions in ``text``."""
        found = self.model.encode(text[at:to], return_type="offset_mapping")
        return [at + begin for begin, _ in found["offsets"]]

    def splice(self, text: str, left: list[int], right: list[int], after: int, before: int) -> int | None:
        """The last boundary of both encodings, between the two places, that no piece can span."""
        common = sorted(set(left).intersection(right), reverse=True)
        return next((p for p in common if after < p < before and text[p - 1 : p + 1] not in self.joined), None)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk or not self.plain:
            return len(self.model.encode(text))
        total = counted_to = begin = 0
        end, overlap = self.chunk, self.overlap
        left = self.starts(text, begin, end)
        while end < len(text):
            at, right_end = max(end - overlap, counted_to), min(end + self.chunk, len(text))
            right = self.starts(text, at, right_end)
            place = self.splice(text, left, right, at, end)
            if place is not None:
                total += sum(counted_to <= p < place for p in left)
                counted_to, begin, end, left, overlap = place, at, right_end, right, self.overlap
            elif at > counted_to:
                overlap *= 2
            else:  # no place in the whole chunk: make the chunk longer
                end, left = right_end, self.starts(text, begin, right_end)
        return total + sum(p >= counted_to for p in left)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` and ``over_limit`` of every document.

    ``model`` is the path of a ``sentencepiece`` model; begin, end and added tokens do not
    count, and special strings in a text are ordinary text. NULL text counts as empty; repeated
    rows get a row each; an empty table gives an empty result. Other columns are not read.
    """
    file = documents.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(file.value)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            sizes = np.fromiter((len(text.encode()) for text in texts), np.int64, len(texts))
            tokens = np.fromiter(map(counter.count, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(tokens)], schema=ARROW)

    counted = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, SCHEMA)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
