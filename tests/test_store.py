from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.operators.keys import PrimaryKeyViolation
from smogwatch.schemas import TableSpec
from smogwatch.sinks import LoadMethodError, TableStore, load_by_method

SPEC = TableSpec(
    "places",
    T.StructType(
        [T.StructField("location_id", T.LongType()), T.StructField("name", T.StringType()),
         T.StructField("city", T.StringType())]
    ),
    ("location_id",),
)


def frame(spark, rows):
    return spark.createDataFrame(rows, SPEC.schema)


def content(store, table="places"):
    return sorted(tuple(r) for r in store.read(table).collect())


def test_append_creates_then_adds_and_rejects_stored_keys(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.append(frame(spark, [(1, "a", "x"), (2, "b", "y")]), SPEC)
    store.append(frame(spark, [(3, "c", None)]), SPEC)
    assert content(store) == [(1, "a", "x"), (2, "b", "y"), (3, "c", None)]
    with pytest.raises(PrimaryKeyViolation):
        store.append(frame(spark, [(2, "again", None)]), SPEC)
    assert content(store) == [(1, "a", "x"), (2, "b", "y"), (3, "c", None)]


def test_upsert_replaces_every_non_key_column_and_is_idempotent(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.upsert(frame(spark, [(i, f"n{i}", f"c{i}") for i in range(1, 6)]), SPEC)
    batch = frame(spark, [(2, "renamed", None), (7, "new", "c7")])
    store.upsert(batch, SPEC)
    once = content(store)
    store.upsert(batch, SPEC)
    assert content(store) == once == [
        (1, "n1", "c1"), (2, "renamed", None), (3, "n3", "c3"), (4, "n4", "c4"), (5, "n5", "c5"), (7, "new", "c7")
    ]
    assert store.row_count("places") == 6


def test_rejected_batches_leave_the_table_unchanged(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.overwrite(frame(spark, [(1, "a", "x")]), SPEC)
    for bad in ([(2, "b", None), (2, "c", None)], [(None, "n", None)]):
        with pytest.raises(PrimaryKeyViolation):
            store.upsert(frame(spark, bad), SPEC)
        with pytest.raises(PrimaryKeyViolation):
            store.overwrite(frame(spark, bad), SPEC)
    assert content(store) == [(1, "a", "x")]


def test_overwrite_replaces_and_an_empty_batch_skips(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.overwrite(frame(spark, [(1, "a", "x"), (2, "b", "y")]), SPEC)
    store.overwrite(frame(spark, [(3, "c", "z")]), SPEC)
    assert content(store) == [(3, "c", "z")]
    result = store.overwrite(frame(spark, []), SPEC)
    assert result.skipped and content(store) == [(3, "c", "z")]


def test_create_like_keeps_an_existing_table(spark, warehouse):
    store = TableStore(spark, warehouse)
    spec = store.create_like(SPEC, "copy")
    assert spec.primary_key == ("location_id",) and store.read("copy").count() == 0
    store.append(frame(spark, [(1, "a", "x")]), spec, "copy")
    store.create_like(SPEC, "copy")
    assert content(store, "copy") == [(1, "a", "x")]
    assert store.read("copy").schema == SPEC.schema


def test_load_by_method(spark, warehouse):
    store = TableStore(spark, warehouse)
    load_by_method(store, frame(spark, [(1, "a", "x")]), SPEC, None)
    load_by_method(store, frame(spark, [(1, "b", "x")]), SPEC)
    assert content(store) == [(1, "b", "x")]
    with pytest.raises(LoadMethodError):
        load_by_method(store, frame(spark, [(9, "z", None)]), SPEC, "merge")
    with pytest.raises(LoadMethodError):
        load_by_method(store, frame(spark, [(9, "z", None)]), SPEC, "Upsert")
    load_by_method(store, frame(spark, [(2, "c", None)]), SPEC, "INSERT", case_insensitive=True)
    assert content(store) == [(1, "b", "x"), (2, "c", None)]


def files(store, table="places"):
    return {p for p in Path(store.path(table)).rglob("*.parquet")}


def test_an_upsert_of_one_key_writes_one_bucket(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.append(frame(spark, [(i, f"n{i}", None) for i in range(100)]), SPEC)
    before = files(store)
    store.upsert(frame(spark, [(4, "d2", "z")]), SPEC)
    assert len(before) == 8 and len(files(store) - before) == len(before - files(store)) == 1
    assert content(store) == [(i, "d2" if i == 4 else f"n{i}", "z" if i == 4 else None) for i in range(100)]


def test_a_load_shuffles_once_and_keys_are_checked_where_rows_lie(spark, warehouse):
    store = TableStore(spark, warehouse)
    spec = store._target("places", SPEC)
    rows = store._with_bucket(frame(spark, [(1, "a", "x")]), spec)
    counted = rows.withColumn("n", F.count("*").over(Window.partitionBy(*spec.primary_key)))
    counted.collect()
    assert counted._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange") == 1


def test_any_parquet_reader_sees_the_table(spark, warehouse):
    store = TableStore(spark, warehouse)
    store.overwrite(frame(spark, [(1, "a", "x"), (2, "b", None)]), SPEC)
    table = pq.read_table(store.path("places"), columns=SPEC.columns)
    assert sorted(table.to_pylist(), key=str) == [dict(zip(SPEC.columns, r)) for r in [(1, "a", "x"), (2, "b", None)]]


def test_replace_groups_can_shrink_a_group(spark, warehouse):
    store = TableStore(spark, warehouse)
    grouped = TableSpec("g", T.StructType([T.StructField("s", T.LongType()), T.StructField("day", T.StringType())]),
                        ("s", "day"))
    store.append(spark.createDataFrame([(1, "d1"), (1, "d2"), (2, "d1")], grouped.schema), grouped)
    groups = spark.createDataFrame([(1,)], "s long")
    store.replace_groups(spark.createDataFrame([(1, "d3")], grouped.schema), grouped, ["s"], groups)
    assert sorted(tuple(r) for r in store.read("g").collect()) == [(1, "d3"), (2, "d1")]
    store.replace_groups(spark.createDataFrame([], grouped.schema), grouped, ["s"], groups)
    assert sorted(tuple(r) for r in store.read("g").collect()) == [(2, "d1")]


def test_a_long_lived_reader_sees_what_others_write(spark, warehouse):
    reader = TableStore(spark, warehouse)
    TableStore(spark, warehouse).overwrite(frame(spark, [(1, "a", "x")]), SPEC)
    assert reader.spec("places").primary_key == ("location_id",) and content(reader) == [(1, "a", "x")]
    TableStore(spark, warehouse).upsert(frame(spark, [(1, "b", "y"), (2, "c", None)]), SPEC)
    assert content(reader) == [(1, "b", "y"), (2, "c", None)]
