"""Column expressions shared by the operators.

All are built from Spark's own SQL functions, so they stay inside whole-stage
code generation and push down where Catalyst can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..specs import LARGEST_MONEY, MONEY

# Lower-case hexadecimal UUID in groups 8-4-4-4-12.
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised_email(c: str | Column) -> Column:
    """Spaces trimmed from both ends (tabs and other white space kept), lower-cased."""
    return F.lower(F.trim(col(c)))


def is_uuid(c: str | Column) -> Column:
    """True for a well-formed lower-case UUID; NULL for NULL."""
    c = col(c)
    return (F.length(c) == 36) & c.rlike(UUID_PATTERN)


def fits_length(c: str | Column, n: int) -> Column:
    """At most ``n`` characters once trailing spaces are removed; NULL for NULL."""
    return F.length(F.rtrim(col(c))) <= n


def money(amount: Column, what: str = "total_amount") -> Column:
    """An exact amount as decimal(12,2); a value beyond that type fails the job."""
    return (F.when(amount.isNull(), F.lit(None).cast(MONEY))
            .when(F.abs(amount) > F.lit(LARGEST_MONEY),
                  F.raise_error(F.concat(F.lit(f"{what} out of range for decimal(12,2): "),
                                         amount.cast("string"))).cast(MONEY))
            .otherwise(amount.cast(MONEY)))


def line_total(price: str | Column, quantity: str | Column) -> Column:
    """Price times quantity, exact, as decimal(12,2)."""
    return money(col(price) * col(quantity).cast("decimal(10,0)"))


def fits_money(amount: Column) -> Column:
    """True when an exact amount fits decimal(12,2); NULL for NULL."""
    return F.abs(amount) <= F.lit(LARGEST_MONEY)


def derived_uuid(salt: str, *parts: str | Column) -> Column:
    """A version-4-shaped UUID derived from a salt and the row's natural key.

    The same input always gives the same id, so a recomputed task (after a lost
    executor) or a re-read gives the same keys as the first run.
    """
    h = F.sha2(F.concat_ws("\u0001", F.lit(salt), *[col(p).cast("string") for p in parts]), 256)
    digit = F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4
    variant = F.element_at(F.split(F.lit("8,9,a,b"), ","), digit + 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
