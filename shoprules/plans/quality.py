"""Named data-quality jobs: each declared rule of the stored tables, and all of them.

Checks read the tables as stored, re-delivered copies included, and list one
``table_name, row_key, rule`` row per broken rule (identical rows once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators import constraints as C
from ..sources.tables import fresh_output_dir, read_named, write_table
from ..specs import SPECS, STORED_TABLES, TableSpec
from .params import sql_literal

VIOLATIONS = TableSpec(
    name="violations", file_name="violations", key="row_key",
    schema=T.StructType([T.StructField(c, T.StringType(), True) for c in C.VIOLATION_COLUMNS]))


def stored_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {s.name: read_named(spark, tables_dir, s.name) for s in STORED_TABLES}


def _per_table(spark, tables_dir, check) -> DataFrame:
    db = stored_tables(spark, tables_dir)
    return C.union_all([check(db[s.name], s) for s in STORED_TABLES])


def not_null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a required value, primary keys included."""
    return _per_table(spark, tables_dir, C.check_not_null)


def unique_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows sharing a value of a primary or unique key (exact copies included)."""
    return _per_table(spark, tables_dir, C.check_unique)


def range_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative prices or stock and order quantities below one."""
    return _per_table(spark, tables_dir, C.check_ranges)


def enum_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roles and order statuses outside their allowed values."""
    return _per_table(spark, tables_dir, C.check_enums)


def type_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text too long for its column and malformed account ids."""
    return _per_table(spark, tables_dir, C.check_types)


def foreign_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    return C.check_foreign_keys(stored_tables(spark, tables_dir))


def integrity_audit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every violation of every declared rule, stored as a violations table."""
    out_dir = out_dir or fresh_output_dir(spark, "integrity_audit")
    path = f"{out_dir}/violations.parquet"
    write_table(C.integrity_audit(stored_tables(spark, tables_dir)), path, VIOLATIONS, "error")
    return spark.read.schema(VIOLATIONS.schema).parquet(path)


# --- Reference SQL, generated from the same specs --------------------------------

def _raw(spec: TableSpec) -> str:
    return spec.file_name


def _rule_sql(spec: TableSpec, rule: str, broken: str) -> str:
    return (f"SELECT '{spec.name}' AS table_name, CAST({spec.key} AS VARCHAR) AS row_key, "
            f"'{rule}' AS rule FROM {_raw(spec)} WHERE {broken}")


def _union(parts: list[str]) -> str:
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) v"


def _not_null_parts() -> list[str]:
    return [_rule_sql(s, f"not_null:{c}", f"{c} IS NULL") for s in STORED_TABLES for c in s.required]


def _range_parts() -> list[str]:
    return [_rule_sql(s, f"range:{c}", f"{c} < {m}") for s in STORED_TABLES for c, m in s.min_values.items()]


def _enum_parts() -> list[str]:
    return [_rule_sql(s, f"enum:{c}", f"{c} NOT IN ({', '.join(sql_literal(v) for v in vals)})")
            for s in STORED_TABLES for c, vals in s.enums.items()]


def _type_parts() -> list[str]:
    parts = [_rule_sql(s, f"type:{c}", f"length(rtrim({c}, ' ')) > {n}")
             for s in STORED_TABLES for c, n in s.max_lengths.items()]
    parts += [_rule_sql(s, f"type:{c}",
                        f"NOT (length({c}) = 36 AND regexp_full_match({c}, "
                        f"'[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}'))")
              for s in STORED_TABLES for c in s.uuid_columns]
    return parts


def row_rule_parts() -> list[str]:
    """One query per rule that a row can break on its own."""
    return _not_null_parts() + _range_parts() + _enum_parts() + _type_parts()


def _unique_parts() -> list[str]:
    return [_rule_sql(s, f"unique:{c}",
                      f"{c} IN (SELECT {c} FROM {_raw(s)} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
            for s in STORED_TABLES for c in s.unique]


def _fk_parts() -> list[str]:
    return [_rule_sql(s, f"foreign_key:{fk.column}",
                      f"{fk.column} IS NOT NULL AND {fk.column} NOT IN "
                      f"(SELECT {fk.parent_column} FROM {SPECS[fk.parent].file_name} "
                      f"WHERE {fk.parent_column} IS NOT NULL)")
            for s in STORED_TABLES for fk in s.foreign_keys]


CHECK_NOT_NULL_SQL = _union(_not_null_parts())
CHECK_UNIQUE_SQL = _union(_unique_parts())
CHECK_RANGES_SQL = _union(_range_parts())
CHECK_ENUMS_SQL = _union(_enum_parts())
CHECK_TYPES_SQL = _union(_type_parts())
CHECK_FOREIGN_KEYS_SQL = _union(_fk_parts())
INTEGRITY_AUDIT_SQL = _union(row_rule_parts() + _unique_parts() + _fk_parts())
