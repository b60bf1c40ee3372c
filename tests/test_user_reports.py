"""Reports supplied as SQL text: methods, targets and parameters, over a few made-up stations."""

import pytest

from smogwatch import schemas as S
from smogwatch.plans.user_reports import UserReport, run_user_reports
from smogwatch.sinks.store import TableStore


@pytest.fixture()
def gold(spark, warehouse):
    store = TableStore(spark, warehouse)
    for spec in S.BRONZE_TABLES:
        store.create_like(spec)
    rows = spark.createDataFrame([(1, "Nord"), (2, "Nord"), (3, None)], "location_id long, state string")
    wanted = [c for c in S.LOCATIONS.columns if c not in rows.columns]
    store.append(rows.selectExpr("*", *[f"null AS {c}" for c in wanted]), S.LOCATIONS)
    return store


def counts(result):
    return {r.report_name: (r.load_method, r.target, r.row_count) for r in result.collect()}


def test_methods_and_targets(gold):
    by_state = "SELECT state, count(*) AS n FROM locations GROUP BY state;"
    reports = [
        UserReport("kept", by_state, load_method="OVERWRITE", target_table_name="kept"),
        UserReport("grown", by_state, load_method="insert", target_schema="history", target_table_name="grown"),
        UserReport("one", "SELECT * FROM locations WHERE state = :state", {"state": "Nord"}),
    ]
    run_user_reports(gold, reports)
    assert counts(run_user_reports(gold, reports)) == {
        "kept": ("overwrite", "public.kept", 2),
        "grown": ("insert", "history.grown", 4),
        "one": ("query", None, 2),
    }


def test_parameters_are_values(gold):
    report = UserReport("text", "SELECT * FROM locations WHERE state = :state", {"state": "x' OR '1' = '1"})
    assert counts(run_user_reports(gold, [report]))["text"][2] == 0


def test_overwrite_by_an_empty_result_empties_the_table(gold):
    for least, rows in ((0, 3), (9, 0)):
        report = UserReport(
            "ids", "SELECT location_id FROM locations WHERE location_id > :least", {"least": least}, "overwrite", target_table_name="ids"
        )
        assert counts(run_user_reports(gold, [report]))["ids"][2] == rows


@pytest.mark.parametrize("wrong", [{"load_method": "merge"}, {"load_method": "insert"}])
def test_wrong_reports_stop_the_run_before_it_writes(gold, wrong):
    good = UserReport("good", "SELECT 1 AS one", load_method="overwrite", target_table_name="good")
    with pytest.raises(ValueError):
        run_user_reports(gold, [good, UserReport("bad", "SELECT 1 AS one", **wrong)])
    assert not gold.exists("public.good")
