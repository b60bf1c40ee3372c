"""The token store: exact round trips, parts of documents, and ids equal to those of ``tokenizers``."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogwatch.llm.token_store import Expander, compress, joined_crc32, read_tokens, stored_documents, write_tokens
from smogwatch.llm.word_bpe import WordBpe
from tests.llm.rows import ODD, empty, made_up, prose


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_those_of_the_library(file):
    fast, model, draw = WordBpe(open(file, "rb").read()), Tokenizer.from_file(file), random.Random(2)
    signs = [*"abZÉé'sİΣς 12½²_-.!,ß漢🙂\t\n\x01\x1c\x85\xa0́̈’|<", "<|endoftext|>", "'S", "the ", "'ll", "don't "]
    for text in ["".join(draw.choices(signs, k=draw.randrange(25))) for _ in range(5000)]:
        assert fast.ids(text).tolist() == model.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_grammar_gives_back_all_ids_and_any_part():
    draw = random.Random(3)
    for ids in ([5], [7] * 4001, [1, 2] * 900, [draw.randrange(6) for _ in range(9000)], [draw.randrange(60) ** 3 for _ in range(9000)]):
        cuts = sorted({0, len(ids), *[draw.randrange(len(ids)) for _ in range(20)]})
        grammar = compress(np.array(ids), np.array(cuts))
        expander = Expander(grammar.ids.astype("<u4").tobytes(), grammar.rules.astype("<i4").tobytes(), grammar.lengths.astype("<i8").tobytes())
        for a, b, first, end in zip(cuts, cuts[1:], grammar.bounds, grammar.bounds[1:]):
            symbols = grammar.symbols[first:end]
            assert np.frombuffer(expander.expand(symbols), "<u4").tolist() == ids[a:b]
            start = draw.randrange(b - a)
            stop = draw.randrange(start, b - a) + 1
            assert np.frombuffer(expander.part(symbols, start, stop), "<u4").tolist() == ids[a + start : a + stop]
        if len(set(ids)) < 3:
            assert len(grammar.symbols) < 200


def test_stored_documents_equal_encoded_texts(spark, file, tmp_path):
    texts = [*ODD, "x <|endoftext|> y", *[prose(i, 300, 12) for i in range(60)], prose(99, 3000)]
    model, start, expected = Tokenizer.from_file(file), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    for name, shard_tokens in (("large", 1 << 20), ("small", 700)):  # documents longer than a shard, too
        path = str(tmp_path / name)
        write_tokens(made_up(spark, texts).repartition(4), file, 2, path, shard_tokens)
        assert sorted(map(tuple, stored_documents(read_tokens(spark, path)).collect())) == expected


def test_rows_without_an_id_and_repeated_rows_are_stored_each(spark, file, tmp_path):
    docs = made_up(spark, ["one two", "three"]).withColumn("doc_id", F.when(F.col("doc_id") == 1, 1))
    write_tokens(docs.union(docs), file, 2, str(tmp_path / "store"))
    rows = sorted(map(tuple, stored_documents(read_tokens(spark, str(tmp_path / "store"))).select("start", "n_tokens", "doc_id").collect()))
    assert rows == [(0, 3, None), (3, 3, None), (6, 2, 1), (8, 2, 1)]
    write_tokens(empty(spark), file, 2, str(tmp_path / "empty"))
    assert read_tokens(spark, str(tmp_path / "empty")).count() == 0


def test_checksums_of_parts_join():
    data = bytes(range(256)) * 4
    parts = [(at, len(part) // 4, zlib.crc32(part)) for at, part in ((9, data[400:]), (0, data[:400]))]
    assert joined_crc32(parts) == zlib.crc32(data)
