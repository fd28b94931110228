"""Constraint checks as data-quality jobs.

Parquet does not enforce keys, NOT NULL or CHECK clauses, so each rule the
shop database enforces on write becomes a job listing its violations as
``table_name, row_key, rule`` rows (``row_key`` is the primary key as text).
Row-local rules read each table once: every rule of a row becomes an array
element and the broken ones are exploded, rather than one scan per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import fits_length, is_uuid
from ..specs import SPECS, TableSpec

VIOLATION_COLUMNS = ["table_name", "row_key", "rule"]
VIOLATION_SCHEMA = "table_name string, row_key string, rule string"


def _row_rules(df: DataFrame, spec: TableSpec, rules: list[tuple[str, Column]]) -> DataFrame:
    """Violations of row-local rules; ``broken`` is true when the rule fails."""
    if not rules:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    flagged = F.array(*[F.when(broken, F.lit(name)) for name, broken in rules])
    return (df.select(F.col(spec.key).cast("string").alias("row_key"),
                      F.explode(flagged).alias("rule"))
            .filter(F.col("rule").isNotNull())
            .select(F.lit(spec.name).alias("table_name"), "row_key", "rule")
            .distinct())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Missing required values, primary keys included; '' is not NULL."""
    return _row_rules(df, spec, [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required])


def check_ranges(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values below their minimum; NULL passes."""
    return _row_rules(df, spec, [(f"range:{c}", F.col(c) < F.lit(m)) for c, m in spec.min_values.items()])


def check_enums(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Values outside their allowed set, compared exactly; NULL passes."""
    return _row_rules(df, spec, [(f"enum:{c}", ~F.col(c).isin(*vals)) for c, vals in spec.enums.items()])


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Over-long text (trailing spaces ignored) and malformed UUIDs; NULL passes."""
    rules = [(f"type:{c}", ~fits_length(c, n)) for c, n in spec.max_lengths.items()]
    rules += [(f"type:{c}", ~is_uuid(c)) for c in spec.uuid_columns]
    return _row_rules(df, spec, rules)


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose value in a unique column occurs in more than one stored row.

    Exact comparison; NULLs never clash.  Values are counted with a map-side
    combined aggregation, so a value repeated in a huge number of rows costs a
    single counter per task rather than a hot partition.
    """
    frames = []
    for c in spec.unique:
        repeated = (df.filter(F.col(c).isNotNull()).groupBy(c).count()
                    .filter(F.col("count") > 1).select(c))
        frames.append(df.join(repeated, c, "left_semi")
                      .select(F.lit(spec.name).alias("table_name"),
                              F.col(spec.key).cast("string").alias("row_key"),
                              F.lit(f"unique:{c}").alias("rule")))
    if not frames:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    return union_all(frames).distinct()


def check_foreign_keys(db: dict[str, DataFrame], specs: list[TableSpec] | None = None) -> DataFrame:
    """Non-NULL references without a parent row (an anti join per reference)."""
    specs = specs or [SPECS[n] for n in ("app_users", "customers", "products", "orders", "payments")]
    frames = []
    for spec in specs:
        child = db[spec.name]
        for fk in spec.foreign_keys:
            parents = db[fk.parent].select(F.col(fk.parent_column).alias(fk.column))
            frames.append(child.filter(F.col(fk.column).isNotNull())
                          .join(parents, fk.column, "left_anti")
                          .select(F.lit(spec.name).alias("table_name"),
                                  F.col(spec.key).cast("string").alias("row_key"),
                                  F.lit(f"foreign_key:{fk.column}").alias("rule")))
    return union_all(frames).distinct()


def row_rules(spec: TableSpec) -> list[tuple[str, Column]]:
    """Every rule that a row can break on its own: required values, ranges, enumerations and types."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.required]
    rules += [(f"range:{c}", F.col(c) < F.lit(m)) for c, m in spec.min_values.items()]
    rules += [(f"enum:{c}", ~F.col(c).isin(*vals)) for c, vals in spec.enums.items()]
    rules += [(f"type:{c}", ~fits_length(c, n)) for c, n in spec.max_lengths.items()]
    rules += [(f"type:{c}", ~is_uuid(c)) for c in spec.uuid_columns]
    return rules


def row_local_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Required values, ranges, enumerations and types of one table in one scan."""
    return _row_rules(df, spec, row_rules(spec))


def integrity_audit(db: dict[str, DataFrame], specs: list[TableSpec] | None = None) -> DataFrame:
    """Every violation of every declared rule across the stored tables."""
    specs = specs or [SPECS[n] for n in ("app_users", "customers", "products", "orders", "payments")]
    frames = [row_local_violations(db[s.name], s) for s in specs]
    frames += [check_unique(db[s.name], s) for s in specs]
    frames.append(check_foreign_keys(db, specs))
    return union_all(frames).distinct()
