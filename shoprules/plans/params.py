"""Default parameters of the named jobs, and the same defaults in SQL.

Jobs that act for an account take it as a parameter; when none is given they
pick a deterministic account from the tables, so a run is repeatable.  Each
default has its SQL form, used by the reference queries beside the jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)  # the batch's "now" for defaults
AS_OF_SQL = "TIMESTAMP '2026-01-01 00:00:00'"

UUID_SALT = "shoprules-accounts"  # salt of derived account ids


def first_account_with_role(users: DataFrame, role: str) -> str | None:
    """The smallest account id holding ``role`` (one scalar reaches the driver)."""
    row = users.filter(F.col("role") == role).agg(F.min("id").alias("id")).collect()
    return row[0]["id"] if row else None


class NotGiven:
    """Marks an account argument that was left out; ``None`` means that nobody is signed in."""


def account_or_first(users: DataFrame, user_id: str | None | type[NotGiven], role: str) -> str | None:
    """The given account, or the first one holding ``role`` when none was given."""
    return first_account_with_role(users, role) if user_id is NotGiven else user_id


def first_account_sql(role: str) -> str:
    return f"(SELECT min(id) FROM app_users WHERE role = '{role}')"


def largest(df: DataFrame, column: str) -> int:
    """The largest value of an integer key (0 for an empty table)."""
    row = df.agg(F.max(column).alias("m")).collect()
    return int(row[0]["m"] or 0)


def sql_literal(value) -> str:
    if value is None:
        return "NULL"
    return "'" + str(value).replace("'", "''") + "'"
