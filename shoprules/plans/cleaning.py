"""Jobs that make stored shop tables fit for stricter rules.

One merges products that share a name.  The other loads raw extracts into tables
without any violation and sets refused rows aside.  Both write new tables and
leave their input as it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.constraints import row_rules
from ..sources.tables import (fresh_output_dir, new_folder, read_db, read_named, read_orders, stored_once, table_path,
                              write_table)
from ..specs import SPECS, STATUSES, STORED_TABLES
from .quality import row_rule_parts


def merge_products(products: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge products of equal name into the one with the smallest id.

    Returns the remaining products, the orders, which now name them, and the removed
    products as ``product_id, merged_into``.  The kept product gets the group's
    stock; untracked (NULL) stock adds nothing, and stays NULL if no stock is tracked.
    """
    groups = (products.filter(F.col("product_name").isNotNull()).groupBy("product_name")
              .agg(F.min("product_id").alias("merged_into"), F.sum("stock_quantity").alias("_stock"),
                   F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n"))
    members = stored_once(products.join(groups, "product_name").select("product_id", "merged_into", "_stock"), "product-groups")
    removed = members.filter("product_id <> merged_into").select("product_id", "merged_into")
    kept = members.filter("product_id = merged_into").select("product_id", F.lit(True).alias("_merged"), "_stock")
    stock = F.when(F.col("_merged"), F.col("_stock").cast("int")).otherwise(F.col("stock_quantity"))
    left = (products.join(removed, "product_id", "left_anti").join(kept, "product_id", "left")
            .withColumn("stock_quantity", stock).select(*products.columns))
    moved = (orders.join(removed, "product_id", "left")
             .withColumn("product_id", F.coalesce("merged_into", "product_id")).select(*orders.columns))
    return left, moved, removed


def merge_duplicate_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Removed products, the product each was merged into, and how many orders moved.

    Reruns of a seed script insert the same products again.  The merged products
    and orders are written to ``out_dir``, after which names can be declared unique.
    """
    out_dir = out_dir or fresh_output_dir(spark, "merged_products")
    orders = read_orders(spark, tables_dir)
    products, moved, removed = merge_products(read_named(spark, tables_dir, "products"), orders)
    with new_folder(spark, out_dir) as folder:
        write_table(products, table_path(folder, "products"), SPECS["products"])
        write_table(moved, table_path(folder, "orders"), SPECS["orders"])
    counts = orders.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return removed.join(counts, "product_id", "left").select(
        "product_id", "merged_into", F.coalesce("_n", F.lit(0)).cast("long").alias("moved_orders"))


MERGE_DUPLICATE_PRODUCTS_SQL = """
WITH k AS (SELECT product_name, min(product_id) AS kept FROM products GROUP BY 1)
SELECT p.product_id, k.kept AS merged_into,
       (SELECT count(DISTINCT order_id) FROM store_orders o WHERE o.product_id = p.product_id) AS moved_orders
FROM products p JOIN k ON k.product_name = p.product_name WHERE p.product_id <> k.kept
"""

#: Columns besides the primary key in which no two loaded rows may be equal.
DISTINCT_COLUMNS = {"app_users": "email", "customers": "email", "products": "product_name"}


def judge_rows(db: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table with a ``reason`` for rows to refuse: 'invalid', 'parent', 'duplicate' or NULL.

    Parents are judged before their children: a row is refused with the row it refers to.
    """
    judged: dict[str, DataFrame] = {}
    for spec in STORED_TABLES:
        invalid = reduce(lambda a, b: a | b, [F.coalesce(broken, F.lit(False)) for _, broken in row_rules(spec)])
        rows, orphan = db[spec.name], F.lit(False)
        for i, fk in enumerate(spec.foreign_keys):
            parents = judged[fk.parent].filter("reason IS NULL").select(
                F.col(fk.parent_column).alias(fk.column), F.lit(True).alias(f"_parent{i}"))
            rows = rows.join(parents, fk.column, "left")
            orphan = orphan | (F.col(fk.column).isNotNull() & F.col(f"_parent{i}").isNull())
        reason = F.when(invalid, "invalid").when(orphan, "parent")
        rows = stored_once(rows.select(*spec.columns, reason.alias("reason")), f"judged-{spec.name}")
        if spec.name in DISTINCT_COLUMNS:
            column = DISTINCT_COLUMNS[spec.name]
            first = rows.filter("reason IS NULL").groupBy(column).agg(F.min(spec.key).alias("_first"))
            late = F.when(F.col("reason").isNull() & (F.col(spec.key) != F.col("_first")), "duplicate")
            rows = stored_once(rows.join(first, column, "left").select(
                *spec.columns, F.coalesce("reason", late).alias("reason")), f"judged-{spec.name}")
        judged[spec.name] = rows
    return judged


def load_valid_shop(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw extracts into tables without violations; return the refused rows with their reason.

    ``out_dir`` must not exist yet.  It receives the five tables and, below ``refused``,
    the refused rows whole; it appears only when all of them are written.
    """
    judged = judge_rows(read_db(spark, tables_dir))
    with new_folder(spark, out_dir or fresh_output_dir(spark, "valid_shop")) as folder:
        for spec in STORED_TABLES:
            write_table(judged[spec.name].filter("reason IS NULL"), table_path(folder, spec.name), spec)
            judged[spec.name].filter("reason IS NOT NULL").write.parquet(table_path(f"{folder}/refused", spec.name))
    return reduce(lambda a, b: a.unionByName(b), [
        judged[s.name].filter("reason IS NOT NULL").select(
            F.lit(s.name).alias("table_name"), F.col(s.key).cast("string").alias("row_key"), "reason")
        for s in STORED_TABLES])


def _judged_sql() -> str:
    """One chain of table expressions: per table its judged rows, then those that load."""
    steps = [f"bad AS ({' UNION '.join(row_rule_parts())})"]
    for s in STORED_TABLES:
        orphan = " OR ".join(f"({fk.column} IS NOT NULL AND {fk.column} NOT IN (SELECT {fk.parent_column} FROM ok_{fk.parent}))"
                             for fk in s.foreign_keys) or "false"
        steps.append(f"j_{s.name} AS (SELECT *, CASE WHEN CAST({s.key} AS VARCHAR) IN (SELECT row_key FROM bad "
                     f"WHERE table_name = '{s.name}') THEN 'invalid' WHEN {orphan} THEN 'parent' END AS first_reason "
                     f"FROM (SELECT DISTINCT * FROM {s.file_name}))")
        column = DISTINCT_COLUMNS.get(s.name, s.key)
        steps.append(f"r_{s.name} AS (SELECT *, CASE WHEN first_reason IS NOT NULL THEN first_reason WHEN row_number() OVER "
                     f"(PARTITION BY {column}, first_reason IS NULL ORDER BY {s.key}) > 1 THEN 'duplicate' END AS reason "
                     f"FROM j_{s.name})")
        steps.append(f"ok_{s.name} AS (SELECT * FROM r_{s.name} WHERE reason IS NULL)")
    refused = " UNION ALL ".join(f"SELECT '{s.name}' AS table_name, CAST({s.key} AS VARCHAR) AS row_key, reason "
                                 f"FROM r_{s.name} WHERE reason IS NOT NULL" for s in STORED_TABLES)
    return f"WITH {', '.join(steps)} {refused}"


LOAD_VALID_SHOP_SQL = _judged_sql()


#: Columns whose texts are grouped by spelling; each takes the most frequent one.
SPELLED_COLUMNS = {"products": "category", "customers": "city", "payments": "payment_method"}


def usual_spellings(df: DataFrame, column: str) -> DataFrame:
    """``old_value, new_value`` for each text of a column that another spelling of it outnumbers.

    Texts are alike if they differ only by case and surrounding spaces.  The smallest of equally frequent ones wins.
    """
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("old_value")).agg(F.count(F.lit(1)).alias("_n"))
    alike = counted.withColumn("_alike", F.lower(F.trim("old_value")))
    usual = alike.groupBy("_alike").agg(F.min(F.struct(-F.col("_n"), F.col("old_value").alias("new_value"))).alias("_usual"))
    return alike.join(usual, "_alike").select("old_value", "_usual.new_value").filter("old_value <> new_value")


def repair_shop_values(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend statuses, categories, cities and payment methods that differ from a proper value by case or padding.

    Writes the four tables with the mended values and returns each changed value.  On its own result the job
    changes nothing.
    """
    out_dir = out_dir or fresh_output_dir(spark, "repaired_values")
    db = read_db(spark, tables_dir)
    status = F.lower(F.trim("status"))
    spellings = {"orders": ("status", db["orders"].select(F.col("status").alias("old_value"), status.alias("new_value"))
                            .filter(F.col("new_value").isin(*STATUSES) & (F.col("old_value") != F.col("new_value"))).distinct())}
    spellings |= {t: (c, usual_spellings(db[t], c)) for t, c in SPELLED_COLUMNS.items()}
    changes = []
    with new_folder(spark, out_dir) as folder:
        for table, (column, changed) in spellings.items():
            changed = stored_once(changed, "spellings")
            rows = db[table].join(changed, F.col(column) == F.col("old_value"), "left")
            write_table(rows.withColumn(column, F.coalesce("new_value", column)), table_path(folder, table), SPECS[table])
            changes.append(rows.filter("new_value IS NOT NULL").select(
                F.lit(table).alias("table_name"), F.col(SPECS[table].key).cast("string").alias("row_key"),
                F.lit(column).alias("column_name"), "old_value", "new_value"))
    return reduce(lambda a, b: a.unionByName(b), changes)


def _usual_spelling_sql(table: str, source: str, key: str, column: str) -> str:
    return f"""
SELECT '{table}', CAST(t.{key} AS VARCHAR), '{column}', t.{column}, u.best
FROM {source} t JOIN (
  SELECT alike, first(v ORDER BY n DESC, v) AS best
  FROM (SELECT {column} AS v, lower(trim({column}, ' ')) AS alike, count(*) AS n FROM {source} s GROUP BY 1, 2)
  GROUP BY alike) u ON u.alike = lower(trim(t.{column}, ' '))
WHERE t.{column} <> u.best"""


REPAIR_SHOP_VALUES_SQL = """
SELECT 'orders' AS table_name, CAST(order_id AS VARCHAR) AS row_key, 'status' AS column_name, status AS old_value,
       lower(trim(status, ' ')) AS new_value
FROM (SELECT DISTINCT * FROM store_orders)
WHERE lower(trim(status, ' ')) IN ('pending', 'paid', 'shipped', 'cancelled', 'completed')
  AND status <> lower(trim(status, ' '))
""" + "".join("UNION ALL" + _usual_spelling_sql(*parts) + "\n" for parts in (
    ("products", "products", "product_id", "category"), ("customers", "customers", "customer_id", "city"),
    ("payments", "(SELECT DISTINCT * FROM payments)", "payment_id", "payment_method")))
