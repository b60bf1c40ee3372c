"""Rows without ids, equal ids, missing labels and clashing column names."""

import numpy as np
from pyspark.sql import functions as F

from smogwatch.llm import classifier
from smogwatch.llm.jaccard_join import without_near_duplicates
from smogwatch.llm.line_dedup import without_repeated_lines
from smogwatch.llm.pseudonyms import pseudonymise
from tests.llm.rows import made_up, prose

SAME = "The harbour office opens at nine and closes again at noon on Fridays."


def clashing(df):
    return df.withColumns({name: F.lit(7) for name in ("_doc", "_lines", "_copy", "_done")})


def test_rows_without_an_id_keep_their_own_lines(spark):
    texts = [f"{SAME}\nfirst own line of words number one", f"second own line of words number two\n{SAME}"]
    docs = clashing(made_up(spark, texts).withColumn("doc_id", F.lit(None).cast("long")))
    cleaned = without_repeated_lines(docs)
    text = "\n".join(r.text for r in cleaned.collect())
    assert "first own" in text and "second own" in text and text.count(SAME) == 1
    assert cleaned.columns == [*docs.columns, "lines_removed"]


def test_equal_ids_with_different_texts_are_both_kept(spark):
    one, other, third = (prose(seed, 80) for seed in (1, 2, 3))
    docs = clashing(made_up(spark, [one, other, third, third, one]))
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") < 2, 0).otherwise(F.col("doc_id")))
    kept = without_near_duplicates(docs.union(docs))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(0, one), (0, other), (2, third)])
    assert kept.columns == docs.columns


def test_no_labels_give_every_text_the_same_score(spark):
    docs = made_up(spark, ["a b c", "d e f", None])
    weights = classifier.fit(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert not np.any(weights) and {r.score for r in classifier.score(docs, weights).collect()} == {0.5}


def test_pseudonyms_leave_other_columns_alone(spark):
    docs = clashing(made_up(spark, ["write to someone@example.org"]))
    row = pseudonymise(docs, "a key made up for the test").first()
    assert row._done == 7 and row.n_pseudonyms == 1 and "someone" not in row.text
