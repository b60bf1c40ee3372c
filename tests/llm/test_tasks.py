"""Operators that run numpy inside tasks, against plain Python, exact round trips and held-out rows."""

import collections
import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from smogwatch.llm import classifier
from smogwatch.llm.components import connected_components
from smogwatch.llm.hmm import score_texts
from smogwatch.llm.jaccard_join import near_duplicates, without_near_duplicates
from smogwatch.llm.line_dedup import Sequences, line_parts, within, without_repeated_lines
from smogwatch.llm.packing import best_cuts, pack_documents
from smogwatch.llm.textscan import scan_words
from smogwatch.llm.token_counts import PieceCounter, count_tokens
from tests.llm.rows import ODD, empty, made_up, prose, repeated, words
from tests.llm.test_columns import shingle_set


@pytest.fixture(scope="module")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]


def test_packing_returns_every_id_once(spark, tokenizers_folder):
    from tokenizers import Tokenizer

    file = f"{tokenizers_folder}/byte_bpe_50k.json"
    texts = [*ODD, "a  b\n c", "x <|endoftext|> y", *[prose(i, 300, 12) for i in range(60)]]
    rows = sorted(pack_documents(made_up(spark, texts), file).collect(), key=lambda r: (r.doc_id, r.start))
    ids, model = collections.defaultdict(list), Tokenizer.from_file(file)
    for r in rows:
        assert len(ids[r.doc_id]) == r.start and r.length == len(r.ids) // 4
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    for i, text in enumerate(texts):
        assert ids[i] == model.encode(text or "", add_special_tokens=False).ids + [1]
    size = collections.Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == size[r.sequence_id] and r.doc_tokens == len(ids[r.doc_id])
        size[r.sequence_id] += r.length
    padding = sum(0 if n & (n - 1) == 0 else 2048 - n for n in size.values())
    assert max(size.values()) <= 2048 and padding < 0.03 * sum(size.values())
    assert pack_documents(empty(spark), file).count() == 0


def test_cuts_cost_least():
    draw = random.Random(5)
    for _ in range(50):
        places = [0, *sorted(draw.sample(range(1, 40), 12)), 40]
        cost = [0, *[draw.randrange(6) for _ in range(12)], 0]
        if max(b - a for a, b in zip(places, places[1:])) > 10:
            continue
        least = {0: 0}
        for j in range(1, len(places)):
            least[j] = min(least[i] + 10 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 10) + cost[j]
        cuts = best_cuts(places, cost, 10)
        paid = sum(10 - b + a + cost[places.index(b)] for a, b in zip(cuts, cuts[1:]))
        assert paid == least[len(places) - 1]


def test_token_counts_equal_the_library(spark, tokenizers_folder):
    import sentencepiece

    file = f"{tokenizers_folder}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    draw = random.Random(2)
    signs = "".join(draw.choice("ab é日\n½<s>") for _ in range(3000))
    texts = [*ODD, "日本語" * 400, "x" * 3000, " " * 999, signs, prose(1, 9000)]
    for r in count_tokens(made_up(spark, texts), file).collect():
        text = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert r.over_limit == (r.n_tokens > 4096)
    with open(file, "rb") as body:
        counter = PieceCounter(body.read(), chunk=90, overlap=2)
    assert [counter.count(t or "") for t in texts] == [len(model.encode(t or "")) for t in texts]
    assert count_tokens(empty(spark), file).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    draw, texts = random.Random(4), list(ODD)
    for i in range(12):
        base = prose(i, draw.randrange(8, 200)).split(" ")
        for edits in range(draw.randrange(1, 7)):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets, component = [shingle_set(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = min(component[i], component[j])
    rows = near_duplicates(made_up(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), component[i]) for i in range(len(texts))
    }


def test_one_document_of_each_group_stays(spark):
    docs = repeated(spark, [prose(1, 60), prose(1, 60), prose(2, 60), ""])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3]
    assert without_near_duplicates(empty(spark)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_lines_that_nearly_repeat_go(spark):
    line = "one two three four five six seven eight nine ten"
    changed, moved = line.replace("five", "5"), "one two three four five six seven eight ten nine"
    texts = [f"{line}\nshort line", f"first words here\n{line.upper()}\n{changed}\nshort line", moved, f"{line} 11 12", *ODD]
    docs = made_up(spark, texts)
    rows = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "first words here\nshort line", "", texts[3]]
    assert [rows[i].lines_removed for i in range(4)] == [0, 2, 1, 0]
    assert [rows[4 + i].text for i in range(len(ODD))] == ODD
    assert without_repeated_lines(docs).columns == [*docs.columns, "lines_removed"]
    assert without_repeated_lines(empty(spark)).count() == 0


def test_short_lines_go_only_as_exact_copies(spark):
    texts = ["All rights reserved.\nread more about this here\nOur News Today\nHome", "one\nall rights  reserved.\nOur News Today\nHome"]
    texts += ["two\nRead more about this here", "three\nread more about that here"]
    rows = {r.doc_id: r.text for r in without_repeated_lines(made_up(spark, texts)).collect()}
    assert rows == {0: texts[0], 1: "one\nOur News Today\nHome", 2: "two", 3: texts[3]}


def test_long_lines_may_differ_by_a_word_in_twenty(spark):
    draw, texts, gone = random.Random(3), [], []
    for i in range(12):
        base = prose(i, 45 + 20 * i).split(" ")
        most = len(base) // 20
        texts.append(" ".join(base))
        gone.append(False)
        for edits in (2, most, most + 3):
            copy = list(base)
            for n, at in enumerate(draw.sample(range(len(base)), edits)):
                copy[at] = f"edited{i}.{edits}.{n}"
            texts.append(" ".join(copy))
            gone.append(edits <= most)
    rows = without_repeated_lines(made_up(spark, texts)).collect()
    assert {r.doc_id: r.lines_removed for r in rows} == dict(enumerate(map(int, gone)))


def test_a_long_line_is_compared_with_more_than_the_earliest_holder_of_its_parts(spark):
    """Every part of the last line stands in a still earlier line that does not match it."""
    base = prose(4, 60).split(" ")
    halves = [" ".join([*base[:36], *prose(5, 24).split(" ")]), " ".join([*prose(6, 24).split(" "), *base[24:]])]
    texts = [*halves, " ".join(base), " ".join([*base[:30], "edited", *base[31:]])]
    rows = without_repeated_lines(made_up(spark, texts)).collect()
    assert {r.doc_id: r.lines_removed for r in rows} == {0: 0, 1: 0, 2: 0, 3: 1}


def test_edits_in_every_part_of_a_long_line_are_found(spark):
    texts = []
    for i in range(30):
        base = prose(100 + i, 40 + i).split(" ")
        copy = list(base)
        for n in range(1, len(base) // 20 + 1):
            copy[n * len(base) // (len(base) // 20 + 1)] = f"edited{n}"
        texts += [" ".join(base), " ".join(copy)]
    rows = without_repeated_lines(made_up(spark, texts)).collect()
    assert {r.doc_id: r.lines_removed for r in rows} == {i: i % 2 for i in range(60)}


def test_a_phrase_said_over_and_over_is_marked_once():
    scanned = next(scan_words(pa.array([" ".join(["over and"] * 300)])))
    line, parts = line_parts(Sequences(scanned.hashes), np.array([0]), np.array([600]))
    assert line.tolist() == [0] and len(parts) == 1


def test_long_lines_of_repeated_phrases_go_if_any_earlier_line_matches(spark):
    draw, texts = random.Random(12), []
    phrases = [prose(200 + i, 1 + i % 3) for i in range(6)]
    for _ in range(25):
        base = " ".join(" ".join([draw.choice(phrases)] * draw.randrange(5, 25)) for _ in range(6)).split(" ")
        texts.append(" ".join([*base, *["end"] * 41]))
        for edits in (len(base) // 20, len(base) // 20 + 3):
            copy = texts[-1].split(" ")
            for n in range(edits):
                at = draw.randrange(len(copy))
                copy[at : at + draw.randrange(2)] = [f"edited{n}"] * draw.randrange(2)
            texts.append(" ".join(copy))
    numbers = collections.defaultdict(itertools.count().__next__)
    lines = [np.array([numbers[w] for w in words(t)], np.uint64) for t in texts]
    gone = {i: int(any(within(x, y, min(len(x), len(y)) // 20) for y in lines[:i])) for i, x in enumerate(lines)}
    assert 20 < sum(gone.values()) < 60
    assert {r.doc_id: r.lines_removed for r in without_repeated_lines(made_up(spark, texts)).collect()} == gone


def test_word_edits_equal_the_usual_recurrence():
    draw = random.Random(8)
    for _ in range(400):
        x = [draw.randrange(30) for _ in range(draw.randrange(5, 40))]
        y = list(x)
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(y))
            y[at : at + draw.randrange(2)] = [draw.randrange(30)] * draw.randrange(2)
        row = list(range(len(y) + 1))
        for i, a in enumerate(x, 1):
            last, row[0] = row[0], i
            for j, b in enumerate(y, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
        for most in range(6):
            assert within(np.array(x, np.uint64), np.array(y, np.uint64), most) == (row[-1] <= most), (x, y, most)


def test_language_model_is_exact_on_counts_and_beats_them(spark):
    speech = ["uno dos tres cuatro cinco", "eins zwei drei vier"]
    draw = random.Random(9)
    texts = [" ".join(draw.choice(speech[i % 2].split()) for _ in range(60)) for i in range(120)] + ODD
    rows = score_texts(made_up(spark, texts), F.col("doc_id") % 5 != 0).collect()
    tokens = [[*words(t), "\n"] for t in texts]
    seen = collections.Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(seen.values())
    for r in rows:
        t = tokens[r.doc_id]
        base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert r.base_score == pytest.approx(base) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(t), sum(seen[w] > 0 for w in t))
    held_out = [r for r in rows if r.doc_id % 5 == 0 and r.doc_id < 120]
    assert all(r.score > r.base_score for r in held_out)
    assert score_texts(empty(spark), F.lit(True)).count() == 0


def test_classifier_separates_held_out_documents(spark):
    texts = [prose(i, 60) if i % 2 else " ".join(w + "!!" for w in prose(i, 60).split()) for i in range(200)]
    docs = made_up(spark, [*texts, *ODD])
    labels = docs.where("doc_id < 200 and doc_id % 5 <> 0").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    rows = classifier.score(docs, classifier.fit(docs, labels)).collect()
    good = [r.score for r in rows if r.doc_id < 200 and r.doc_id % 5 == 0 and r.doc_id % 2]
    bad = [r.score for r in rows if r.doc_id < 200 and r.doc_id % 5 == 0 and not r.doc_id % 2]
    assert len(rows) == len(texts) + len(ODD) and min(good) > max(bad)
    assert classifier.score(empty(spark), np.zeros(1 << classifier.BITS)).count() == 0


def test_long_lines_of_one_template_need_no_more_jobs(spark):
    """Lines that share most of their words, none within the bound of another, cost no extra rounds."""
    base = prose(5, 60).split(" ")

    def jobs(n):
        texts = [" ".join([*base[:30], *(f"own{i}.{k}" for k in range(4)), *base[34:]]) for i in range(n)]
        group = f"lines-{n}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            assert {r.lines_removed for r in without_repeated_lines(made_up(spark, texts)).collect()} == {0}
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert abs(jobs(400) - jobs(20)) <= 5
