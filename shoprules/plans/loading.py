"""Named jobs that prepare and load incoming batches: defaults, keys, conflicts, ingest.

Arrival order is the ascending id of the incoming row (``request_id`` or
``signup_id``).  Keys are drawn in that order, and a row that clashes on a
unique key with an existing or earlier accepted row is skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import derived_uuid, fits_length
from ..operators.changes import (BatchRejected, Change, accept_without_conflicts, apply_defaults, assign_serial,
                                 first_in_batch, insert, without_existing)
from ..operators.constraints import row_rules
from ..operators.identity import link_new_customers
from ..sources.tables import fresh_output_dir, new_folder, read_named, stored_once, table_path, write_table
from ..specs import APP_USERS, CUSTOMERS, ORDERS, PRODUCTS, ROLES
from .params import AS_OF, AS_OF_SQL, UUID_SALT, largest, sql_literal

# ---------------------------------------------------------------------------
# Defaults and keys
# ---------------------------------------------------------------------------


def order_request_defaults(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Order requests with the omitted order columns filled by their defaults."""
    rows = read_named(spark, tables_dir, "order_requests").select(
        "request_id", "customer_id", "product_id", "user_id", "quantity")
    return apply_defaults(rows, ORDERS, as_of).select(
        "request_id", "customer_id", "product_id", "user_id", "quantity", "status", "order_date")


APPLY_DEFAULTS_SQL = f"""
SELECT request_id, customer_id, product_id, user_id, quantity, 'pending' AS status, {AS_OF_SQL} AS order_date
FROM order_requests
"""


def order_request_keys(spark: SparkSession, tables_dir: str, after: int | None = None) -> DataFrame:
    """Order ids for incoming requests in arrival order, after the last id issued."""
    if after is None:
        after = largest(read_named(spark, tables_dir, "orders"), "order_id")
    requests = read_named(spark, tables_dir, "order_requests").select("request_id")
    return assign_serial(requests, "order_id", after, "request_id").select("request_id", "order_id")


ASSIGN_SERIAL_KEYS_SQL = """
SELECT request_id, (SELECT max(order_id) FROM store_orders) + row_number() OVER (ORDER BY request_id) AS order_id
FROM order_requests
"""


def _uuid_sql(salt: str, key: str) -> str:
    h = f"sha256(concat_ws(chr(1), {sql_literal(salt)}, CAST({key} AS VARCHAR)))"
    return (f"concat_ws('-', substring({h}, 1, 8), substring({h}, 9, 4), '4' || substring({h}, 14, 3), "
            f"substring('89ab', 1 + ((instr('0123456789abcdef', substring({h}, 17, 1)) - 1) % 4), 1) "
            f"|| substring({h}, 18, 3), substring({h}, 21, 12))")


def new_account_ids(signups: DataFrame, users: DataFrame, salt: str = UUID_SALT) -> DataFrame:
    """Signups with ``id`` kept when supplied, else a derived UUID.

    Derived ids are checked against every account id and every other id of
    the batch; on a clash (astronomically unlikely) the salt changes and the
    ids are derived again, so the result is always distinct.
    """
    attempt = 0
    while True:
        s = salt if attempt == 0 else f"{salt}/{attempt}"
        out = signups.withColumn("__generated", F.col("id").isNull()).withColumn(
            "id", F.coalesce(F.col("id"), derived_uuid(s, "signup_id")))
        generated = out.filter("__generated").select("id", "signup_id")
        others = (out.select("id", "signup_id")
                  .unionByName(users.select("id", F.lit(None).cast("long").alias("signup_id"))))
        clash = (generated.alias("g").join(others.alias("o"), "id")
                 .filter(~F.col("g.signup_id").eqNullSafe(F.col("o.signup_id"))).limit(1).collect())
        if not clash:
            return out.drop("__generated")
        attempt += 1


def signup_account_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming accounts with supplied ids kept and a new UUID for each missing one."""
    signups = read_named(spark, tables_dir, "user_signups")
    return new_account_ids(signups, read_named(spark, tables_dir, "app_users")).select("signup_id", "id")


ASSIGN_UUID_KEYS_SQL = f"""
SELECT signup_id, coalesce(id, {_uuid_sql(UUID_SALT, 'signup_id')}) AS id FROM user_signups
"""


# ---------------------------------------------------------------------------
# Conflict skipping
# ---------------------------------------------------------------------------


def customer_signup_keys(signups: DataFrame, after: int) -> DataFrame:
    """Signups with a customer_id: supplied, or the next serial for each missing one."""
    return assign_serial(signups, "customer_id", after, "signup_id", only_missing=True)


def skip_conflicting_customers(spark: SparkSession, tables_dir: str, after: int | None = None) -> DataFrame:
    """Which incoming customers are inserted when rows clashing on any unique key are skipped."""
    customers = read_named(spark, tables_dir, "customers")
    if after is None:
        after = largest(customers, "customer_id")
    batch = customer_signup_keys(read_named(spark, tables_dir, "customer_signups"), after)
    accepted = accept_without_conflicts(customers, batch, ["customer_id", "email"], "signup_id")
    return (batch.join(accepted.withColumn("inserted", F.lit(True)), "signup_id", "left")
            .select("signup_id", "customer_id", F.coalesce(F.col("inserted"), F.lit(False)).alias("inserted")))


def greedy_accept_sql(candidates: str, key_types: dict[str, str], order_col: str) -> str:
    """SQL walking candidates in order, accepting rows whose keys clash with no accepted row.

    ``candidates`` must have ``rn`` (1, 2, ...), the keys, and ``clash``
    (a clash with existing rows).  Yields ``rn, ok``.
    """
    lists = ", ".join(f"[]::{t}[] AS acc_{k}" for k, t in key_types.items())
    checks = " AND ".join(f"NOT coalesce(list_contains(w.acc_{k}, c.{k}), false)" for k in key_types)
    grow = ", ".join(f"CASE WHEN ok AND {k} IS NOT NULL THEN list_append(acc_{k}, {k}) ELSE acc_{k} END"
                     for k in key_types)
    carry = ", ".join(f"w.acc_{k}, c.{k}" for k in key_types)
    return f"""
walk AS (
  SELECT 0::BIGINT AS rn, {lists}, NULL::BOOLEAN AS ok
  UNION ALL
  SELECT rn, {grow}, ok FROM (
    SELECT c.rn, {carry}, (NOT c.clash AND {checks}) AS ok
    FROM walk w JOIN {candidates} c ON c.rn = w.rn + 1)
)"""


INSERT_SKIP_ANY_CONFLICT_SQL = """
WITH RECURSIVE s AS (
  SELECT signup_id,
         coalesce(customer_id, (SELECT max(customer_id) FROM customers)
                  + sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY signup_id)) AS customer_id,
         email
  FROM customer_signups),
cand AS (
  SELECT row_number() OVER (ORDER BY signup_id) AS rn, signup_id, customer_id, email,
         (customer_id IN (SELECT customer_id FROM customers)
          OR coalesce(email IN (SELECT email FROM customers WHERE email IS NOT NULL), false)) AS clash
  FROM s),
""" + greedy_accept_sql("cand", {"customer_id": "BIGINT", "email": "VARCHAR"}, "signup_id")[1:] + """
SELECT c.signup_id, c.customer_id, w.ok AS inserted FROM cand c JOIN walk w ON w.rn = c.rn
"""


# ---------------------------------------------------------------------------
# Ingest jobs
# ---------------------------------------------------------------------------


def ingest_accounts(spark: SparkSession, tables_dir: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Merge incoming accounts into app_users and record each signup's outcome.

    A NULL role becomes 'user'; another role outside the allowed three is
    'rejected'.  Valid rows whose id or email (as typed) clash with an
    existing or earlier inserted account are 'skipped'; the rest are
    'inserted', with a new UUID when they came without an id.  The new
    app_users table is written with the inserted rows appended.
    """
    out_dir = out_dir or fresh_output_dir(spark, "ingest_app_users")
    users = read_named(spark, tables_dir, "app_users")
    signups = (read_named(spark, tables_dir, "user_signups")
               .withColumn("role", F.coalesce(F.col("role"), F.lit(APP_USERS.defaults["role"]))))
    valid = signups.filter(F.col("role").isin(*ROLES))
    accepted = accept_without_conflicts(users, valid, ["id", "email"], "signup_id")
    judged = (signups.join(accepted.withColumn("_ok", F.lit(True)), "signup_id", "left")
              .withColumn("outcome", F.when(~F.col("role").isin(*ROLES), "rejected")
                          .when(F.col("_ok"), "inserted").otherwise("skipped")))
    inserted = new_account_ids(judged.filter(F.col("outcome") == "inserted").drop("_ok"), users)
    new_rows = inserted.select("id", "email", "role", F.lit(as_of).cast("timestamp_ntz").alias("created_at"))
    write_table(users.unionByName(new_rows), f"{out_dir}/app_users.parquet", APP_USERS, "error")
    ids = inserted.select("signup_id", F.col("id").alias("_new_id"), F.col("role").alias("_role"))
    return (judged.join(ids, "signup_id", "left")
            .select("signup_id", "outcome", F.coalesce(F.col("_new_id"), F.col("id")).alias("id"),
                    F.col("_role").alias("role")))


INGEST_APP_USERS_SQL = f"""
WITH RECURSIVE s AS (
  SELECT signup_id, id, email, coalesce(role, 'user') AS role,
         coalesce(role, 'user') IN ('admin', 'user', 'readonly') AS valid
  FROM user_signups),
cand AS (
  SELECT row_number() OVER (ORDER BY signup_id) AS rn, signup_id, id, email,
         (coalesce(id IN (SELECT id FROM app_users), false)
          OR coalesce(email IN (SELECT email FROM app_users), false)) AS clash
  FROM s WHERE valid),
""" + greedy_accept_sql("cand", {"id": "VARCHAR", "email": "VARCHAR"}, "signup_id")[1:] + f"""
SELECT s.signup_id,
       CASE WHEN NOT s.valid THEN 'rejected' WHEN w.ok THEN 'inserted' ELSE 'skipped' END AS outcome,
       CASE WHEN w.ok THEN coalesce(s.id, {_uuid_sql(UUID_SALT, 's.signup_id')}) ELSE s.id END AS id,
       CASE WHEN w.ok THEN s.role END AS role
FROM s LEFT JOIN cand c ON c.signup_id = s.signup_id LEFT JOIN walk w ON w.rn = c.rn
"""


def ingest_customer_batch(spark: SparkSession, tables_dir: str, after: int | None = None, as_of=AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Load incoming customers: serial keys, checks, email linking, conflict skipping.

    Every signup without a customer_id draws the next serial, inserted or not.
    'rejected': a required value missing, text too long, or an owner (after
    linking) that is not an account.  'skipped': customer_id or email (as
    typed) already present or taken by an earlier inserted signup.  Writes the
    customers table with the inserted rows appended.
    """
    out_dir = out_dir or fresh_output_dir(spark, "ingest_customers")
    customers = read_named(spark, tables_dir, "customers")
    users = read_named(spark, tables_dir, "app_users")
    if after is None:
        after = largest(customers, "customer_id")
    batch = link_new_customers(customer_signup_keys(read_named(spark, tables_dir, "customer_signups"), after), users)
    known_owner = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_known"))
    checked = batch.join(known_owner, "user_id", "left")
    ok = (F.col("full_name").isNotNull() & F.col("email").isNotNull()
          & F.coalesce(fits_length("full_name", 100) & fits_length("email", 100), F.lit(False))
          & F.coalesce(fits_length("phone", 20), F.lit(True)) & F.coalesce(fits_length("city", 50), F.lit(True))
          & (F.col("user_id").isNull() | F.coalesce(F.col("_known"), F.lit(False))))
    checked = checked.withColumn("_valid", ok).drop("_known")
    accepted = accept_without_conflicts(customers, checked.filter("_valid"), ["customer_id", "email"], "signup_id")
    judged = (checked.join(accepted.withColumn("_ok", F.lit(True)), "signup_id", "left")
              .withColumn("outcome", F.when(~F.col("_valid"), "rejected")
                          .when(F.col("_ok"), "inserted").otherwise("skipped")))
    new_rows = (judged.filter(F.col("outcome") == "inserted")
                .withColumn("created_at", F.lit(as_of).cast("timestamp_ntz")).select(*CUSTOMERS.columns))
    write_table(customers.unionByName(new_rows), f"{out_dir}/customers.parquet", CUSTOMERS, "error")
    return judged.select("signup_id", "outcome", "customer_id",
                         F.when(F.col("outcome") == "inserted", F.col("user_id")).alias("user_id"))


INGEST_CUSTOMERS_SQL = """
WITH RECURSIVE acct AS (
  SELECT lower(trim(email, ' ')) AS nemail, min(id) AS uid FROM app_users GROUP BY 1),
s AS (
  SELECT cs.signup_id, cs.full_name, cs.email, cs.phone, cs.city,
         coalesce(cs.customer_id, (SELECT max(customer_id) FROM customers)
                  + sum(CASE WHEN cs.customer_id IS NULL THEN 1 ELSE 0 END) OVER (ORDER BY cs.signup_id)) AS customer_id,
         coalesce(a.uid, cs.user_id) AS user_id
  FROM customer_signups cs LEFT JOIN acct a ON lower(trim(cs.email, ' ')) = a.nemail),
v AS (
  SELECT *, (full_name IS NOT NULL AND email IS NOT NULL
             AND length(rtrim(full_name, ' ')) <= 100 AND length(rtrim(email, ' ')) <= 100
             AND coalesce(length(rtrim(phone, ' ')) <= 20, true) AND coalesce(length(rtrim(city, ' ')) <= 50, true)
             AND (user_id IS NULL OR user_id IN (SELECT id FROM app_users))) AS valid
  FROM s),
cand AS (
  SELECT row_number() OVER (ORDER BY signup_id) AS rn, signup_id, customer_id, email,
         (customer_id IN (SELECT customer_id FROM customers)
          OR coalesce(email IN (SELECT email FROM customers WHERE email IS NOT NULL), false)) AS clash
  FROM v WHERE valid),
""" + greedy_accept_sql("cand", {"customer_id": "BIGINT", "email": "VARCHAR"}, "signup_id")[1:] + """
SELECT v.signup_id,
       CASE WHEN NOT v.valid THEN 'rejected' WHEN w.ok THEN 'inserted' ELSE 'skipped' END AS outcome,
       v.customer_id, CASE WHEN w.ok THEN v.user_id END AS user_id
FROM v LEFT JOIN cand c ON c.signup_id = v.signup_id LEFT JOIN walk w ON w.rn = c.rn
"""


# ---------------------------------------------------------------------------
# Inserting prepared batches (the batch comes from the caller)
# ---------------------------------------------------------------------------


def insert_products(products: DataFrame, batch: DataFrame, as_of=AS_OF, after: int | None = None) -> Change:
    """Append products that name only some columns, all or nothing.

    Keys continue after ``after`` (default the largest product_id) in the
    batch's ``arrival`` order; stock defaults to 0 and created_at to
    ``as_of``.  One bad row fails the whole batch.
    """
    if after is None:
        after = largest(products, "product_id")
    change = insert(products, batch.select("arrival", "product_name", "category", "price"), PRODUCTS,
                    as_of=as_of, order_by="arrival", after=after)
    return change


def ingest_product_batch(products: DataFrame, batch: DataFrame, out_dir: str, as_of=AS_OF,
                         after: int | None = None) -> DataFrame:
    """Load submitted products (``arrival``, name, category, price) whose names are new to the catalogue.

    Every submission draws the next key after ``after`` in ``arrival`` order, inserted or not.  Outcomes:
    'rejected' (a rule of the table is broken), 'skipped' (the name, as typed, is that of a stored product or of an
    earlier inserted one) or 'inserted'.  Names that stored products already share stay.  Writes ``products`` with the
    inserted rows, and ``product_outcomes`` with every submission and its outcome, which is also returned.
    """
    spark = products.sparkSession
    if after is None:
        after = largest(products, "product_id")
    keyed = assign_serial(batch.select("arrival", "product_name", "category", "price"), "product_id", after, "arrival")
    rows = apply_defaults(keyed, PRODUCTS, as_of)
    broken = reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for _, rule in row_rules(PRODUCTS)])
    judged = stored_once(rows.withColumn("_broken", broken), "submitted-products")
    # With a single key, the first of those that share it is accepted and blocks the others.
    new = first_in_batch(without_existing(judged.filter("NOT _broken"), products, ["product_name"]), "product_name", "arrival")
    outcome = F.when(F.col("_broken"), "rejected").when(F.col("_new"), "inserted").otherwise("skipped")
    with new_folder(spark, out_dir) as folder:
        (judged.join(new.select("product_id", F.lit(True).alias("_new")), "product_id", "left")
         .select(*PRODUCTS.columns, outcome.alias("outcome")).write.parquet(f"{folder}/product_outcomes.parquet"))
        inserted = spark.read.parquet(f"{folder}/product_outcomes.parquet").filter("outcome = 'inserted'")
        write_table(products.unionByName(inserted.drop("outcome")), table_path(folder, "products"), PRODUCTS)
    return spark.read.parquet(f"{out_dir}/product_outcomes.parquet").select("product_id", "product_name", "outcome")


def insert_accounts_skipping_ids(start: DataFrame, batch: DataFrame) -> DataFrame:
    """Accounts from ``batch`` whose id is new, in ``arrival`` order; an email clash fails.

    A batch row is dropped when its id exists in ``start`` or in an earlier
    batch row.  A kept row whose email (as typed) is already present under
    another id raises, as the unique email key would.
    """
    fresh = first_in_batch(without_existing(batch, start, ["id"]), "id", "arrival")
    kept = fresh.select(*APP_USERS.columns)
    present = start.select("id", "email").unionByName(kept.select("id", "email"))
    clash = (kept.filter(F.col("email").isNotNull()).select(F.col("id").alias("_kept_id"), "email")
             .join(present, "email").filter(F.col("id") != F.col("_kept_id")).limit(1).collect())
    if clash:
        raise BatchRejected(f"app_users email {clash[0]['email']!r} already belongs to another account")
    return kept
