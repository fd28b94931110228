"""Declared shape of the shop tables and of the incoming feeds.

Every table has a fixed, declared schema; nothing is inferred.  A ``TableSpec``
also carries the rules the shop database enforces on write: required columns,
unique columns, value ranges, allowed values, text lengths, UUID columns,
defaults for omitted columns and references to parent tables.  The constraint
checks, the insert path and the cascading deletes all read these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
LARGEST_MONEY = 9999999999.99  # the largest value a decimal(12,2) column holds

ROLES = ("admin", "user", "readonly")  # allowed values of app_users.role
STATUSES = ("pending", "paid", "shipped", "cancelled", "completed")  # allowed order statuses

# Default for an omitted column: a literal value, or one of these markers.
NOW = "now"  # the batch's as-of timestamp
SERIAL = "serial"  # next key in arrival order
NEW_UUID = "uuid"  # a fresh UUID


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    file_name: str
    schema: T.StructType
    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    min_values: dict = field(default_factory=dict)
    enums: dict = field(default_factory=dict)
    max_lengths: dict = field(default_factory=dict)
    uuid_columns: tuple[str, ...] = ()
    defaults: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def with_unique(self, *columns: str) -> "TableSpec":
        """The same spec with more unique columns, e.g. product names."""
        return TableSpec(**{**self.__dict__, "unique": self.unique + tuple(columns)})


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()

APP_USERS = TableSpec(
    name="app_users",
    file_name="app_users",
    schema=_schema(("id", S), ("email", S), ("role", S), ("created_at", TS)),
    key="id",
    required=("id", "email", "role"),
    unique=("id", "email"),
    enums={"role": ROLES},
    uuid_columns=("id",),
    defaults={"id": NEW_UUID, "role": "user", "created_at": NOW},
)

CUSTOMERS = TableSpec(
    name="customers",
    file_name="customers",
    schema=_schema(
        ("customer_id", L), ("user_id", S), ("full_name", S), ("email", S),
        ("phone", S), ("city", S), ("created_at", TS),
    ),
    key="customer_id",
    required=("customer_id", "full_name", "email"),
    unique=("customer_id", "email"),
    max_lengths={"full_name": 100, "email": 100, "phone": 20, "city": 50},
    uuid_columns=("user_id",),
    defaults={"customer_id": SERIAL, "created_at": NOW},
    foreign_keys=(ForeignKey("user_id", "app_users", "id"),),
)

PRODUCTS = TableSpec(
    name="products",
    file_name="products",
    schema=_schema(
        ("product_id", L), ("product_name", S), ("category", S), ("price", MONEY),
        ("stock_quantity", I), ("created_at", TS),
    ),
    key="product_id",
    required=("product_id", "product_name", "price"),
    unique=("product_id",),
    min_values={"price": 0, "stock_quantity": 0},
    max_lengths={"product_name": 100, "category": 50},
    defaults={"product_id": SERIAL, "stock_quantity": 0, "created_at": NOW},
)

ORDERS = TableSpec(
    name="orders",
    file_name="store_orders",
    schema=_schema(
        ("order_id", L), ("customer_id", L), ("product_id", L), ("user_id", S),
        ("quantity", I), ("total_amount", MONEY), ("order_date", TS), ("status", S),
    ),
    key="order_id",
    required=("order_id", "customer_id", "product_id", "quantity"),
    unique=("order_id",),
    min_values={"quantity": 1},
    enums={"status": STATUSES},
    uuid_columns=("user_id",),
    defaults={"order_id": SERIAL, "order_date": NOW, "status": "pending"},
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("product_id", "products", "product_id"),
        ForeignKey("user_id", "app_users", "id"),
    ),
)

PAYMENTS = TableSpec(
    name="payments",
    file_name="payments",
    schema=_schema(
        ("payment_id", L), ("order_id", L), ("payment_method", S), ("amount", MONEY),
        ("payment_date", TS),
    ),
    key="payment_id",
    required=("payment_id", "amount"),
    unique=("payment_id",),
    max_lengths={"payment_method": 50},
    defaults={"payment_id": SERIAL, "payment_date": NOW},
    foreign_keys=(ForeignKey("order_id", "orders", "order_id"),),
)

# Incoming feeds: only their shape is declared; their rows are judged by the jobs.
ORDER_REQUESTS = TableSpec(
    name="order_requests",
    file_name="order_requests",
    schema=_schema(
        ("request_id", L), ("acting_user_id", S), ("customer_id", L), ("product_id", L),
        ("user_id", S), ("quantity", I), ("total_amount", MONEY), ("submitted_at", TS),
    ),
    key="request_id",
)

ORDER_UPDATES = TableSpec(
    name="order_updates",
    file_name="order_updates",
    schema=_schema(
        ("update_id", L), ("order_id", L), ("acting_user_id", S), ("quantity", I),
        ("status", S), ("user_id", S), ("updated_at", TS),
    ),
    key="update_id",
)

CUSTOMER_SIGNUPS = TableSpec(
    name="customer_signups",
    file_name="customer_signups",
    schema=_schema(
        ("signup_id", L), ("customer_id", L), ("user_id", S), ("full_name", S),
        ("email", S), ("phone", S), ("city", S), ("submitted_at", TS),
    ),
    key="signup_id",
)

USER_SIGNUPS = TableSpec(
    name="user_signups",
    file_name="user_signups",
    schema=_schema(("signup_id", L), ("id", S), ("email", S), ("role", S), ("submitted_at", TS)),
    key="signup_id",
)

DELETE_REQUESTS = TableSpec(
    name="delete_requests",
    file_name="delete_requests",
    schema=_schema(
        ("request_id", L), ("acting_user_id", S), ("target_table", S), ("target_key", S),
        ("requested_at", TS),
    ),
    key="request_id",
)

STORED_TABLES = (APP_USERS, CUSTOMERS, PRODUCTS, ORDERS, PAYMENTS)
FEEDS = (ORDER_REQUESTS, ORDER_UPDATES, CUSTOMER_SIGNUPS, USER_SIGNUPS, DELETE_REQUESTS)
ALL_TABLES = STORED_TABLES + FEEDS
SPECS = {s.name: s for s in ALL_TABLES}

# Parent tables come before their children; deletes cascade along these edges.
PARENT_FIRST = ("app_users", "customers", "products", "orders", "payments")
