"""What the mix moves between machines; the texts are made up for the test."""

from smogwatch.llm.mixing import mixed_documents
from tests.llm.rows import made_up, prose


def test_documents_are_shuffled_once(spark, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables of unknown size
    try:
        mixed_documents(made_up(spark, [prose(i, 40) for i in range(9)])).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
