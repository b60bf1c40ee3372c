"""Operators on built-in functions, against plain Python on small rows."""

import collections
import datetime
import hashlib
import re

import pytest

from smogwatch.llm.fingerprints import bottom_k, containment, edited_fingerprints, fingerprints, merged
from smogwatch.llm.mixing import mix_sources, mixed_documents
from smogwatch.llm.pseudonyms import pseudonymise
from smogwatch.llm.quality_rules import host_verdicts, passing_documents, quality_rules
from tests.llm.rows import ODD, empty, made_up, prose, repeated, words


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 20 + i % 37) for i in range(400)] + ODD
    rows = mix_sources(made_up(spark, texts, ("a", "a", "a", "b", None))).collect()
    assert sorted(r.size for r in rows) == sorted(len(words(t)) for t in texts)
    total = sum(r.size for r in rows)
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.taken <= 2 * r.size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    for source in target:
        assert target[source] <= 2 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) < 0.1 * target[source] + 5000
    # Weights 3, 1, 2 by name, NULL last: "b" cannot take its share, the others split the rest 3 to 2.
    level = (1.5 * total - sum(2 * size[s] for s in target if target[s] >= 2 * size[s] - 1e-6))
    open_weights = {"a": 3, "b": 1, None: 2}
    free = [s for s in target if target[s] < 2 * size[s] - 1e-6]
    for s in free:
        assert target[s] == pytest.approx(level * open_weights[s] / sum(open_weights[f] for f in free))


def test_mixed_documents_repeat_rows_as_counted(spark):
    docs = repeated(spark, [prose(i, 30) for i in range(40)])
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mix_sources(docs).collect())
    assert mix_sources(empty(spark)).count() == mixed_documents(empty(spark)).count() == 0


def measures(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(found[i : i + 3]) for i in range(len(found) - 2))
    covered = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_rule_measures_equal_plain_counts(spark):
    texts = [*ODD, prose(1, 80), "a b c x a b c a b c", "a a a a", "l 1\nl 1\n \nl 2", "# a|b *c* " * 30]
    rows = {r.doc_id: r for r in quality_rules(made_up(spark, texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.kept and r.base_failed)


def test_a_host_of_failures_takes_its_good_documents_along(spark):
    texts = [prose(i, 90) if i % 2 or i > 180 else "short" for i in range(200)]
    docs = made_up(spark, texts, ("bad", "good"))
    kept = {r.source for r in passing_documents(docs).collect()}
    assert kept == {"good"}
    assert passing_documents(repeated(spark, [prose(i, 90) for i in range(9)])).count() == 19
    assert passing_documents(empty(spark)).count() == quality_rules(empty(spark)).count() == 0


def test_small_hosts_are_shrunk_to_the_common_rate(spark):
    judged = [("big", i < 100) for i in range(1000)] + [("small", True)] + [("other", i < 120) for i in range(1000)]
    rates = {r.source: r.host_rate for r in host_verdicts(spark.createDataFrame(judged, "source string, failed boolean"), 0.5).collect()}
    assert 0.09 < rates["big"] < 0.12
    assert rates["small"] < 0.7


# Made-up personal data: the card numbers pass the checksum but belong to nobody.
PRIVATE = (
    "card 4111 1111 1111 1111 or 4111111111111111, call +1 (741) 555-3069 from 10.20.30.40 "
    'on 2024-02-29, write jo.doe@mail.example.com, token = "0123456789abcdef0123" end'
)


def luhn(number):
    digits = [int(c) for c in reversed(number)]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_pseudonyms_keep_the_format_and_link_equal_values(spark):
    plain = "number 4111111111111112 and version 1.2.3 stay, 2024-02-31 is no date"
    docs = made_up(spark, [PRIVATE, plain, f"again 4111111111111111 {'x' * 2000}", *ODD])
    rows = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    new = rows[0].text
    shape = r"card (\d{4} \d{4} \d{4} \d{4}) or (\d{16}), call \+1 \(\d{3}\) \d{3}-\d{4} from (\S+) on (\d{4}-\d\d-\d\d), write \S+@mail\.example\.com, token = \"\w{20}\" end"
    found = re.fullmatch(shape, new)
    assert found and luhn(found[2]) and found[1].replace(" ", "") == found[2]
    assert all(int(x) < 256 for x in found[3].split("."))
    for old in ("4111", "555-3069", "10.20.30.40", "2024-02-29", "jo.doe", "0123456789abcdef"):
        assert old not in new
    assert rows[0].n_pseudonyms == 7
    assert (rows[1].text, rows[1].n_pseudonyms) == (plain, 0)
    assert found[2] in rows[2].text
    assert [rows[3 + i].text for i in range(len(ODD))] == ODD
    assert pseudonymise(docs, "other").where("doc_id = 0").first().text != new
    assert pseudonymise(empty(spark), "k").count() == 0


def test_pseudonyms_are_one_to_one(spark):
    texts = [f"at 10.0.{i // 250}.{i % 250} ok" for i in range(1000)]
    assert len({r.text for r in pseudonymise(made_up(spark, texts), "k").collect()}) == 1000


# Made-up numbers and dates in the layouts of several countries; they belong to nobody.
PHONES = [
    "(741) 555-3069", "741-555-3069", "741.555.3069", "+1 741 555 3069", "+33 6 12 34 56 78", "06 12 34 56 78", "0612345678",
    "+49 30 1234567", "030 1234567", "(030) 1234567", "0171/1234567", "+44 20 7946 0958", "020 7946 0958", "+44 (0)20 7946 0958",
    "+34 612 345 678", "612 34 56 78", "0033 6 12 34 56 78",
]
DATES = ["05.03.1990", "5.3.1990", "3/5/1990", "03/25/1990", "25/03/1990", "25-03-1990", "1990/03/05", "3/5/90", "29.02.2024", "05.03.90"]


def test_phones_and_dates_keep_the_layout_they_are_written_in(spark):
    values = PHONES + DATES
    rows = pseudonymise(made_up(spark, [f"on {v} 12 people, {v}." for v in values]), "k").collect()
    new = {}
    for r in rows:
        value = values[r.doc_id]
        found = re.fullmatch(r"on (.+) 12 people, (.+)\.", r.text)
        assert found and found[1] == found[2] != value and r.n_pseudonyms == 2, (value, r.text)
        new[value] = found[1]
    for value in PHONES:
        assert re.sub(r"\d", "9", new[value]) == re.sub(r"\d", "9", value)
    digits = lambda v: re.sub(r"\D", "", new[v])
    assert digits("(741) 555-3069") == digits("741-555-3069") == digits("+1 741 555 3069")[1:]
    assert digits("+49 30 1234567")[2:] == digits("030 1234567")[1:]
    orders = {".": ["%d.%m.%Y"], "/": ["%d/%m/%Y", "%m/%d/%Y"], "-": ["%d-%m-%Y"]}
    for value in ("05.03.1990", "5.3.1990", "3/5/1990", "25-03-1990", "29.02.2024"):
        for order in orders[re.search(r"\D", value)[0]]:
            datetime.datetime.strptime(new[value], order)
    datetime.datetime.strptime(new["03/25/1990"], "%m/%d/%Y")
    datetime.datetime.strptime(new["25/03/1990"], "%d/%m/%Y")


def test_dates_are_one_to_one_in_every_order(spark):
    days = [datetime.date(1996, 1, 1) + datetime.timedelta(i) for i in range(1461)]
    for order in ("%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"):
        texts = [d.strftime(order) for d in days]
        new = [r.text for r in pseudonymise(made_up(spark, texts), "k").collect()]
        assert len(set(new)) == len(texts)
        assert all(datetime.datetime.strptime(x, order) for x in new)


def test_a_card_behind_another_number_is_found(spark):
    # Made-up orders; the card number is the usual test number.
    texts = [f"order {n} 4111 1111 1111 1111 {m}" for n, m in (("12", "end"), ("1234", "123"), ("7", "99"))]
    for r in pseudonymise(made_up(spark, texts), "k").collect():
        start, end = texts[r.doc_id].split("4111 1111 1111 1111")
        assert r.text.startswith(start) and r.text.endswith(end)
        assert "1111 1111" not in r.text and luhn(r.text[len(start) : len(r.text) - len(end)].replace(" ", ""))


def shingle_set(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_edited_fingerprints_follow_the_next_lower_id(spark):
    texts = [*ODD, *[prose(i, 300) for i in range(30)], prose(3, 300)]
    rows = {r.doc_id: r for r in edited_fingerprints(made_up(spark, texts), buckets=7).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingle_set(text), shingle_set(edited)
        assert rows[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0, abs=0.17)
    assert rows[13].fingerprint == rows[len(texts) - 1].fingerprint
    assert edited_fingerprints(empty(spark)).count() == 0
    assert edited_fingerprints(repeated(spark, texts[:12])).count() == 25


def test_sketches_merge_and_estimate_containment(spark):
    from pyspark.sql import functions as F

    whole, part = prose(1, 2000), " ".join(prose(1, 2000).split()[:1000])
    df = spark.createDataFrame([(whole, part)], "a string, b string").select(
        bottom_k(F.col("a"), 256).alias("a"), bottom_k(F.col("b"), 256).alias("b")
    )
    row = df.select(containment(F.col("b"), F.col("a"), 256), merged(F.col("a"), F.col("b"), 256) == F.col("a")).first()
    assert row[0] > 0.85 and row[1]
    estimate = fingerprints(made_up(spark, [whole]), 256).first().n_shingles
    assert abs(estimate - 1996) < 400
