"""A folder of keyed Parquet tables.

A table is a plain Parquet dataset, ``<root>/<schema>/<name>/key_bucket=<n>/``, that any reader of
Parquet can open. Rows go to a bucket by a hash of one key column, so a load that changes a few keys
reads and writes their buckets alone. The primary key and the number of buckets stand in the
metadata of the first column.

A batch is computed and checked (NULL and repeated keys, keys already stored) before the table is
touched. Spark moves finished buckets into place once the whole write has succeeded, so a failed or
rejected load leaves the rows as they were, and repeating a load gives the same table.

An empty batch changes nothing, whatever the method.

- append: batch keys must be new; their rows are added.
- overwrite: the table holds the batch alone.
- upsert: batch rows replace those with the same key, and others stay.

One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.operators.keys import PrimaryKeyViolation
from smogwatch.operators.sizing import small_side
from smogwatch.schemas import TableSpec
from smogwatch.session import ensure_checkpoint_dir

DEFAULT_SCHEMA = "public"
LOAD_METHODS = ("insert", "upsert", "overwrite")
BUCKET = "key_bucket"
# Buckets of a new table. A bucket should hold about a gigabyte, as each is written by one task.
BUCKETS_SETTING = "smogwatch.table.buckets"
DEFAULT_BUCKETS = 8


class LoadMethodError(ValueError):
    """An unknown load method."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    method: str
    rows_written: int
    skipped: bool = False


def align(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Columns of ``spec`` by name and in order, cast to the spec's types."""
    missing = [c for c in spec.columns if c not in df.columns]
    if missing:
        raise ValueError(f"{spec.name}: batch lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])


class TableStore:
    """Tables under one root folder, addressed as ``name`` or ``schema.name``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._specs: dict[str, TableSpec] = {}

    def path(self, table: str) -> str:
        schema, _, name = table.rpartition(".")
        return f"{self.root}/{schema or DEFAULT_SCHEMA}/{name}"

    # -- reading ----------------------------------------------------------------------
    def exists(self, table: str) -> bool:
        if table not in self._specs:
            try:
                fields = self.spark.read.parquet(self.path(table)).drop(BUCKET).schema.fields
            except AnalysisException:
                return False
            notes = fields[0].metadata
            schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
            self._specs[table] = TableSpec(
                table, schema, tuple(notes["primary_key"]), notes["bucket_by"] or None, tuple(notes["sorted_by"]), notes["buckets"]
            )
        return True

    def spec(self, table: str) -> TableSpec:
        """Columns and primary key of a stored table."""
        if not self.exists(table):
            raise LookupError(f"table {table!r} does not exist under {self.root}")
        return self._specs[table]

    def read(self, table: str) -> DataFrame:
        """The rows of a table, with its stored schema."""
        return self._bucketed(self.spec(table)).drop(BUCKET)

    def row_count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def _bucketed(self, spec: TableSpec, buckets: Sequence[int] | None = None) -> DataFrame:
        rows = self.spark.read.schema(spec.schema).parquet(self.path(spec.name))
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(list(buckets)))

    # -- writing ----------------------------------------------------------------------
    def _target(self, table: str, spec: TableSpec, keep: bool = True) -> TableSpec:
        """The stored table's layout, or that of a new one; without ``keep``, columns may change."""
        if self.exists(table):
            stored = self._specs[table]
            if keep or (stored.schema, stored.primary_key) == (spec.schema, spec.primary_key):
                return stored
        by = spec.bucket_by or (spec.primary_key[0] if spec.primary_key else None)
        buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))) if by else 1
        return replace(spec, name=table, bucket_by=by, buckets=buckets)

    def _with_bucket(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows with their bucket; each bucket is one partition, so keys are together as well."""
        if not spec.bucket_by:
            return df.withColumn(BUCKET, F.lit(0))
        # Spark deals rows to partitions by this same hash.
        bucket = F.pmod(F.hash(spec.bucket_by), F.lit(spec.buckets))
        return df.repartition(spec.buckets, spec.bucket_by).withColumn(BUCKET, bucket)

    def _stage(self, df: DataFrame, spec: TableSpec, check_keys: bool) -> tuple[DataFrame, int]:
        """The batch, computed once and checked, and its number of rows."""
        ensure_checkpoint_dir(self.spark)
        rows = self._with_bucket(align(df, spec), spec)
        bad = F.lit(False)
        if check_keys and spec.primary_key:
            # The rows of a key are in one partition already, so counting them needs no shuffle.
            copies = F.count(F.lit(1)).over(Window.partitionBy(*spec.primary_key))
            bad = (copies > 1) | reduce(or_, [F.col(k).isNull() for k in spec.primary_key])
        staged = rows.withColumn("_bad", bad).checkpoint()
        count, wrong = staged.agg(F.count(F.lit(1)), F.count_if("_bad")).first()
        if wrong:
            sample = staged.where("_bad").select(*spec.primary_key).limit(5).collect()
            raise PrimaryKeyViolation(f"{spec.name}: NULL or repeated primary key {spec.primary_key}: {list(map(tuple, sample))}")
        return staged.drop("_bad"), count

    def _labelled(self, rows: DataFrame, spec: TableSpec) -> DataFrame:
        """Rows with the table's layout in the metadata of their first column."""
        layout = {"primary_key": list(spec.primary_key), "sorted_by": list(spec.sorted_by)}
        layout |= {"bucket_by": spec.bucket_by or "", "buckets": spec.buckets}
        first = spec.columns[0]
        return rows.select(F.col(first).alias(first, metadata=layout), *[c for c in rows.columns if c != first])

    def _write(self, rows: DataFrame, spec: TableSpec, mode: str = "overwrite") -> None:
        """Put rows with their buckets into the table; ``overwrite`` replaces the buckets they have."""
        if spec.sorted_by:
            rows = rows.sortWithinPartitions(BUCKET, *spec.sorted_by)
        writer = self._labelled(rows, spec).write.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(self.path(spec.name))
        self._specs[spec.name] = spec

    def _empty(self, spec: TableSpec, buckets: Iterable[int]) -> None:
        """Leave buckets without rows. Their files keep the schema, as a table may have no rows at all."""
        nothing = self._labelled(self.spark.createDataFrame([], spec.schema), spec)
        for bucket in buckets:
            nothing.write.mode("overwrite").parquet(f"{self.path(spec.name)}/{BUCKET}={bucket}")
        self._specs[spec.name] = spec

    def _skipped(self, spec: TableSpec, method: str) -> LoadResult:
        """An empty batch changes nothing, but a first one still creates the table."""
        if not self.exists(spec.name):
            self._empty(spec, [0])
        return LoadResult(spec.name, method, 0, skipped=True)

    def create_like(self, source: TableSpec, target: str | None = None) -> TableSpec:
        """Create an empty table with the source's columns, types and key; keep an existing one."""
        name = target or source.name
        if not self.exists(name):
            self._empty(self._target(name, source), [0])
        return self.spec(name)

    def append(
        self, df: DataFrame, spec: TableSpec, table: str | None = None, check_stored: bool = True, check_keys: bool = True
    ) -> LoadResult:
        """Add rows; create the table if absent; reject keys that are NULL, repeated or stored.

        ``check_stored=False`` skips the scan for stored keys when the caller has
        already excluded them (as an anti join against the table does).
        """
        target = self._target(table or spec.name, spec)
        batch, rows = self._stage(df, target, check_keys)
        if rows == 0:
            return self._skipped(target, "insert")
        if check_stored and target.primary_key and self.exists(target.name):
            keys = [BUCKET, *target.primary_key]
            stored = self._bucketed(target, _buckets(batch)).select(*keys)
            clash = stored.join(small_side(batch.select(*keys)), keys, "left_semi").limit(5).collect()
            if clash:
                raise PrimaryKeyViolation(f"{target.name}: batch keys already stored: {[tuple(r)[1:] for r in clash]}")
        self._write(batch, target, "append")
        return LoadResult(target.name, "insert", rows)

    def overwrite(
        self, df: DataFrame, spec: TableSpec, table: str | None = None, check_keys: bool = True, empty_replaces: bool = False
    ) -> LoadResult:
        """Replace the contents.

        An empty batch skips the load and keeps the table, unless ``empty_replaces``: then it
        leaves an empty table, as a result that has become empty must.
        """
        target = self._target(table or spec.name, spec, keep=False)
        batch, rows = self._stage(df, target, check_keys)
        if rows == 0 and not empty_replaces:
            return self._skipped(target, "overwrite")
        before = _buckets(self._bucketed(self._specs[target.name])) if self.exists(target.name) else {0}
        if rows:
            self._write(batch, target)
        self._empty(target, (before if before or rows else {0}) - (_buckets(batch) if rows else set()))
        return LoadResult(target.name, "overwrite", rows)

    def upsert(self, df: DataFrame, spec: TableSpec, table: str | None = None, check_keys: bool = True) -> LoadResult:
        """Insert new keys and replace every non-key column of matching keys; delete nothing."""
        target = self._target(table or spec.name, spec)
        if not target.primary_key:
            raise ValueError(f"{target.name}: upsert needs a primary key")
        batch, rows = self._stage(df, target, check_keys)
        if rows == 0:
            return self._skipped(target, "upsert")
        if self.exists(target.name):
            self._replace(target, batch, batch.select(BUCKET, *target.primary_key))
        else:
            self._write(batch, target)
        return LoadResult(target.name, "upsert", rows)

    def replace_groups(
        self, df: DataFrame, spec: TableSpec, group: Sequence[str], groups: DataFrame, table: str | None = None
    ) -> LoadResult:
        """Make ``df`` the only rows of the given groups; other groups stay as they are.

        ``groups`` lists the group values (for example the sensors a batch touched), the column that
        buckets are made by among them. Rows of those groups that ``df`` lacks are removed.
        """
        target = self._target(table or spec.name, spec)
        batch, rows = self._stage(df, target, check_keys=True)
        if self.exists(target.name):
            chosen = self._with_bucket(groups.select(*group).distinct(), target).select(BUCKET, *group)
            self._replace(target, batch, chosen, shrinks=True)
        elif rows:
            self._write(batch, target)
        else:
            return self._skipped(target, "replace")
        return LoadResult(target.name, "replace", rows)

    def _replace(self, target: TableSpec, batch: DataFrame, old: DataFrame, shrinks: bool = False) -> None:
        """Write the batch's buckets anew: its rows, and the stored rows that ``old`` does not name."""
        touched = _buckets(old)
        kept = self._bucketed(target, touched).join(small_side(old), old.columns, "left_anti")
        left = _buckets(kept) | _buckets(batch) if shrinks else touched
        merged = batch.unionByName(kept)
        if target.bucket_by:
            merged = merged.repartition(target.buckets, target.bucket_by)
        self._write(merged, target)
        self._empty(target, touched - left)


def _buckets(rows: DataFrame) -> set[int]:
    """The buckets that have rows: at most as many as the table has."""
    return {r[0] for r in rows.select(BUCKET).distinct().collect()}


def check_method(method: str | None, case_insensitive: bool = False) -> str:
    """The load method to use: None means 'upsert'; anything unknown raises ``LoadMethodError``."""
    chosen = "upsert" if method is None else (method.lower() if case_insensitive else method)
    if chosen not in LOAD_METHODS:
        raise LoadMethodError(f"unknown load method {method!r}; expected one of {LOAD_METHODS}")
    return chosen


def load_by_method(
    store: TableStore,
    df: DataFrame,
    spec: TableSpec,
    method: str | None = "upsert",
    *,
    table: str | None = None,
    case_insensitive: bool = False,
    keys_validated: bool = False,
) -> LoadResult:
    """Load by method: 'insert' appends, 'upsert' (default) merges, 'overwrite' replaces.

    An empty batch skips the load with every method. ``keys_validated`` skips the
    batch's own key check when its rows come from a stored table with the same key;
    an insert still checks for keys already stored.
    """
    chosen = check_method(method, case_insensitive)
    load = {"insert": store.append, "upsert": store.upsert, "overwrite": store.overwrite}[chosen]
    return load(df, spec, table, check_keys=not keys_validated)
