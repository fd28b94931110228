"""Reading and writing typed shop tables.

Tables live as Parquet under a folder, one ``<name>.parquet`` per table.  A read
applies the declared schema and refuses a file whose columns or types differ
from it, rather than silently casting or filling missing columns with NULL.
A table is written beside its target and moved there once complete, so a failed
job leaves no partial table; existence of targets is checked before anything
is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from ..specs import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """A stored file does not have the declared columns and types."""


class TargetExists(FileExistsError):
    """A write in 'error' mode found its target already present."""


WRITE_MODES = ("error", "errorifexists", "ignore", "overwrite", "append")


def table_path(tables_dir: str | Mapping[str, str], name: str) -> str:
    """Where a table lies: in a folder, or at the path that a mapping of table names gives for it.

    Every job that takes ``tables_dir`` takes such a mapping too, so it can read tables from several folders.
    """
    if isinstance(tables_dir, Mapping):
        return tables_dir[name]
    spec = SPECS.get(name)
    file_name = spec.file_name if spec is not None else name
    return f"{tables_dir.rstrip('/')}/{file_name}.parquet"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    a job never falls back to a machine-local temporary folder.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder below the shared work folder for one job run."""
    return f"{shared_work_dir(spark)}/{job}-{uuid.uuid4().hex}"


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on executors that held
    parts of it, and all see the same rows in the same partitions' numbering.
    """
    path = fresh_output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns in declared order; types must already match."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    bad = [f"{f.name}: expected {f.dataType.simpleString()}, got "
           f"{actual[f.name].simpleString() if f.name in actual else 'missing'}"
           for f in spec.schema.fields if actual.get(f.name) != f.dataType]
    if bad:
        raise SchemaMismatch(f"{spec.name}: " + "; ".join(bad))
    return df.select(*spec.columns)


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Every row and column of a stored table, under its declared schema.

    The file's own schema (from the Parquet footers) must name exactly the
    declared columns with the declared types; anything else fails the read.
    The checked read is the one returned, so the files are listed once.
    """
    stored = spark.read.parquet(path)
    actual = {f.name: f.dataType for f in stored.schema.fields}
    declared = {f.name: f.dataType for f in spec.schema.fields}
    if actual != declared:
        extra = sorted(set(actual) - set(declared))
        diffs = [f"{n}: expected {t.simpleString()}, got "
                 f"{actual[n].simpleString() if n in actual else 'missing'}"
                 for n, t in declared.items() if actual.get(n) != t]
        raise SchemaMismatch(f"{spec.name} at {path}: " + "; ".join(diffs + [f"unexpected {e}" for e in extra]))
    return stored.select(*spec.columns)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), SPECS[name])


def _rename(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def write_table(df: DataFrame, path: str, spec: TableSpec, mode: str = "error") -> str | None:
    """Store a typed table.

    ``error`` fails if the target exists, ``ignore`` leaves an existing target
    untouched, ``overwrite`` replaces it and ``append`` adds files to it.

    Except for ``append``, the table is written beside the target and moved there once it is complete.
    An overwritten table is moved aside first, and back if the new one cannot take its place.  So the
    target always holds the whole old or the whole new table.  The old one is not deleted: its new
    path is returned, for the caller to restore or remove.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    out = conform(df, spec)
    spark = df.sparkSession
    if mode == "append":
        out.write.mode("append").parquet(path)
        return None
    target, fs = _fs_path(spark, path)
    if fs.exists(target) and mode != "overwrite":
        if mode == "ignore":
            return None
        raise TargetExists(path)
    run = uuid.uuid4().hex
    made, aside = (_fs_path(spark, f"{path.rstrip('/')}.{kind}-{run}")[0] for kind in ("new", "old"))
    try:
        out.write.parquet(made.toString())
        if not fs.exists(target):
            _rename(fs, made, target)
            return None
        _rename(fs, target, aside)
        try:
            _rename(fs, made, target)
        except BaseException:
            _rename(fs, aside, target)
            raise
        return aside.toString()
    except BaseException:
        fs.delete(made, True)
        raise


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to write several tables to, which appears at ``path`` once all of them are complete.

    ``path`` must not exist yet.  After a failure nothing is left.
    """
    target, fs = _fs_path(spark, path)
    if fs.exists(target):
        raise TargetExists(path)
    made, _ = _fs_path(spark, f"{path.rstrip('/')}.new-{uuid.uuid4().hex}")
    try:
        yield made.toString()
        _rename(fs, made, target)
    except BaseException:
        fs.delete(made, True)
        raise


@contextmanager
def passing_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for tables that only later steps of the same job read; it is removed at the end."""
    made = fresh_output_dir(spark, job)
    try:
        yield made
    finally:
        path, fs = _fs_path(spark, made)
        fs.delete(path, True)


def reduce_copies(df: DataFrame, key: str | None = None) -> DataFrame:
    """Keep one row of each group of exact copies.

    When the table promises that rows equal in ``key`` are exact copies, the
    shuffle is on that key alone; otherwise on the whole row.  Copies are few, so
    rows are shuffled as they are: looking for copies in every file before would
    sort as many rows at once as a file part holds.
    """
    return df.repartition(key).dropDuplicates([key]) if key else df.dropDuplicates()


class WithoutCopies(str):
    """The path of an order or payment table that holds one row per key, so that a read need not look for copies."""


def read_orders(spark: SparkSession, tables_dir: str, where: Column | None = None) -> DataFrame:
    """Orders reduced to one row per order_id (re-delivered rows are exact copies).

    A row filter given as ``where`` is applied before the reduction: copies
    are exact, so filtering first keeps the same orders, and the filter reaches
    the Parquet scan instead of waiting behind a shuffle of every order.
    """
    orders = read_named(spark, tables_dir, "orders")
    orders = orders if where is None else orders.filter(where)
    return orders if isinstance(table_path(tables_dir, "orders"), WithoutCopies) else reduce_copies(orders, "order_id")


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments reduced to one row per payment_id (re-delivered rows are exact copies)."""
    payments = read_named(spark, tables_dir, "payments")
    return payments if isinstance(table_path(tables_dir, "payments"), WithoutCopies) else reduce_copies(payments, "payment_id")


def read_db(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five stored tables, orders and payments without re-delivered copies."""
    return {
        "app_users": read_named(spark, tables_dir, "app_users"),
        "customers": read_named(spark, tables_dir, "customers"),
        "products": read_named(spark, tables_dir, "products"),
        "orders": read_orders(spark, tables_dir),
        "payments": read_payments(spark, tables_dir),
    }


def load_tables(spark: SparkSession, source_dir: str, target_dir: str,
                names: tuple[str, ...], overwrite: bool = False) -> DataFrame:
    """Read raw table files under their schemas, drop exact copies, store them typed.

    All targets are checked before anything is written, so an existing target
    fails the job without a partial load.  Returns one row per table with the
    rows read and the distinct rows written.
    """
    targets = {n: table_path(target_dir, n) for n in names}
    if not overwrite:
        present = [p for p in targets.values() if path_exists(spark, p)]
        if present:
            raise TargetExists(", ".join(present))
    raw = {n: read_named(spark, source_dir, n) for n in names}
    report = []
    for n in names:
        write_table(reduce_copies(raw[n]), targets[n], SPECS[n], "overwrite" if overwrite else "error")
        written = spark.read.parquet(targets[n])
        report.append((n, raw[n].count(), written.count()))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")
