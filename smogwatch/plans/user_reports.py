"""Reports that users supply as SQL text over the gold tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

from smogwatch import schemas as S
from smogwatch.plans.jobs import materialize_query
from smogwatch.sinks.store import TableStore

METHODS = ("query", "overwrite", "insert")


@dataclass(frozen=True)
class UserReport:
    """A named SQL text, its parameter values, and where its result goes.

    ``load_method`` is 'query' (count the rows, store nothing), 'overwrite' or 'insert', in any
    case. The SQL names parameters as ``:name``; they are bound as values and never read as SQL.
    """

    name: str
    sql: str
    parameters: Mapping[str, Any] = field(default_factory=dict)
    load_method: str = "query"
    target_schema: str = "public"
    target_table_name: str | None = None

    def method(self) -> str:
        chosen = self.load_method.lower()
        if chosen not in METHODS:
            raise ValueError(f"report {self.name}: unknown load method {self.load_method!r}; expected one of {METHODS}")
        if chosen != "query" and not self.target_table_name:
            raise ValueError(f"report {self.name}: {chosen} needs a target_table_name")
        return chosen


def run_user_reports(gold: TableStore, reports: Sequence[UserReport]) -> DataFrame:
    """Run each report; returns report_name, load_method, target and row_count.

    ``row_count`` is what the target holds afterwards, or what the query returns. All reports are
    checked before the first one runs. They see the gold tables as ``locations``, ``sensors`` and
    ``measurements`` in a session of their own, so views of the caller's session stay as they are.
    """
    methods = [report.method() for report in reports]
    session = gold.spark.newSession()
    session.conf.set("spark.sql.session.timeZone", gold.spark.conf.get("spark.sql.session.timeZone"))
    store = TableStore(session, gold.root)
    for table in S.BRONZE_TABLES:
        store.read(table.name).createOrReplaceTempView(table.name)
    done = []
    for report, method in zip(reports, methods):
        result = session.sql(report.sql, args=dict(report.parameters))
        if method == "query":
            done.append((report.name, method, None, result.count()))
            continue
        materialize_query(store, result, report.target_table_name, report.target_schema, method)
        target = f"{report.target_schema}.{report.target_table_name}"
        done.append((report.name, method, target, store.row_count(target)))
    return gold.spark.createDataFrame(done, "report_name string, load_method string, target string, row_count long")
