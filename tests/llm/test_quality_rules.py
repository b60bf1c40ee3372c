from smogwatch.llm.quality_rules import passing_documents


def test_texts_are_measured_once(spark, capsys):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [(1, "a", good), (1, "a", good), (None, None, good), (2, "a", None), (3, "b", "short"), (4, "b", "also short")]
    documents = spark.createDataFrame(texts, "doc_id long, source string, text string")
    kept = passing_documents(documents, host_limit=0.9)
    assert sorted(map(tuple, kept.collect()), key=repr) == [(1, "a", good), (1, "a", good), (None, None, good)]
    assert kept.schema == documents.schema
    kept.explain()
    assert "xxhash64" not in capsys.readouterr().out  # the measure of repeated words hashes them
