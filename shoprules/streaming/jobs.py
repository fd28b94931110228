"""Structured Streaming versions of the rules that react to arriving rows.

Each job reads a feed of Parquet files as a stream under the feed's declared
schema and keeps its progress in a checkpoint folder.  Stateless and
de-duplicating jobs append to an output table through the file sink, whose
commit log makes the output exactly-once across stops and restarts.  Jobs
that carry stock from one micro-batch to the next run each micro-batch as an
ordinary batch job through ``foreachBatch`` and keep the stock in small
tables versioned by batch id.  Reference
tables (products, accounts, orders) are static.  Run with the
``availableNow`` trigger each job processes what has arrived and stops;
``max_files_per_trigger`` bounds how much one micro-batch takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import line_total
from ..operators.identity import link_new_customers
from ..operators.lifecycle import place_orders
from ..operators.stock import ADMISSION_SCHEMA, admit_orders
from ..sources.tables import fresh_output_dir, is_file, path_exists
from ..specs import SPECS, TableSpec

PLACEMENT_SCHEMA = ("request_id long, order_id long, accepted boolean, reason string, user_id string, "
                    "total_amount decimal(12,2), stock_after int")


def feed_stream(spark: SparkSession, feed: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a folder of feed files, or over a single feed file."""
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = feed.rstrip("/")
    if is_file(spark, path):
        # A single file: the file source lists folders, so name the file as a one-file pattern.
        head, name = path.rsplit("/", 1)
        path = f"{head}/{{{name}}}"
    return reader.parquet(path)


def run_to_table(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append a stream to a Parquet table until the arrived input is done; return the table."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(output))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream.sparkSession.read.parquet(output)


def _dirs(spark: SparkSession, work: str | None, name: str) -> tuple[str, str]:
    base = work or fresh_output_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


# ---------------------------------------------------------------------------
# Stream-static joins
# ---------------------------------------------------------------------------

def priced_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Requests priced from current product prices (works on a stream or a batch)."""
    return (requests.join(products.select("product_id", "price"), "product_id", "left")
            .select("request_id", "product_id", "quantity", line_total("price", "quantity").alias("total_amount")))


def stream_price_orders(spark: SparkSession, feed: str, products: DataFrame, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Price order requests as they arrive; returns the output table."""
    output, checkpoint = _dirs(spark, work, "stream_price_orders")
    stream = feed_stream(spark, feed, SPECS["order_requests"], max_files_per_trigger)
    return run_to_table(priced_requests(stream, products), output, checkpoint)


def stream_link_customers(spark: SparkSession, feed: str, users: DataFrame, work: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Link arriving customer signups to accounts by normalised email; returns the output table."""
    output, checkpoint = _dirs(spark, work, "stream_link_customers")
    stream = feed_stream(spark, feed, SPECS["customer_signups"], max_files_per_trigger)
    return run_to_table(link_new_customers(stream, users).select("signup_id", "user_id"), output, checkpoint)


def stream_mark_paid(spark: SparkSession, feed: str, orders: DataFrame, work: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each order once, as paid, when its first payment arrives; returns the output table.

    Paid order ids are remembered in the streaming state store, so repeated
    and late payments emit nothing more, across restarts too.
    """
    output, checkpoint = _dirs(spark, work, "stream_mark_paid")
    stream = feed_stream(spark, feed, SPECS["payments"], max_files_per_trigger)
    known = orders.select("order_id", "customer_id", "product_id")
    paid = (stream.filter(F.col("order_id").isNotNull()).select("order_id")
            .join(known, "order_id").dropDuplicates(["order_id"])
            .select("order_id", "customer_id", "product_id", F.lit("paid").alias("status")))
    return run_to_table(paid, output, checkpoint)


def stream_restore_stock_on_cancel(spark: SparkSession, feed: str, orders: DataFrame, products: DataFrame,
                                   work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Return stock as cancellations arrive, once per order; returns restored quantity per product.

    The output table is a log of restorations (one row per newly cancelled
    order, remembered in the state store); the result sums it per product.
    """
    output, checkpoint = _dirs(spark, work, "stream_restore_stock_on_cancel")
    stream = feed_stream(spark, feed, SPECS["order_updates"], max_files_per_trigger)
    cancellable = (orders.filter(~F.coalesce(F.col("status") == "cancelled", F.lit(False)))
                   .join(products.select("product_id"), "product_id")
                   .select("order_id", "product_id", "quantity"))
    restorations = (stream.filter(F.col("status") == "cancelled").select("order_id")
                    .join(cancellable, "order_id").dropDuplicates(["order_id"]))
    log = run_to_table(restorations, output, checkpoint)
    return log.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("restored"))


# ---------------------------------------------------------------------------
# Stock carried across micro-batches in versioned state tables
# ---------------------------------------------------------------------------

class OutOfOrder(ValueError):
    """A batch holds requests that should have been decided before earlier batches."""


class StockBatches:
    """Base of ``foreachBatch`` handlers that carry remaining stock between batches.

    State lives in small tables versioned by batch id under the job's folder:
    the remaining stock of every product asked for so far (NULL if untracked),
    and a record of each finished batch with the number of feed rows seen and
    the highest request id.  A batch that reaches back below that id is refused
    before anything is written.  A batch reads the newest versions before its own
    id and writes its outputs and its versions with overwrite, so a batch
    replayed after a failure writes the same files again; outputs are
    exactly-once once the batch is committed.  Within a batch the work is an
    ordinary distributed job, so a hot product is split like in batch mode.
    """

    def __init__(self, spark: SparkSession, work: str, products: DataFrame):
        self.spark, self.work, self.products = spark, work, products

    def _version(self, kind: str, batch_id: int) -> str:
        return f"{self.work}/state/{kind}/batch={batch_id:012d}"

    def _last_finished(self, batch_id: int):
        """The record of the newest batch finished before this one, or None."""
        records = f"{self.work}/state/finished"
        if not path_exists(self.spark, records):
            return None
        return (self.spark.read.schema("finished long, seen long, highest long").parquet(f"{records}/*")
                .filter(F.col("finished") < batch_id).orderBy(F.desc("finished")).first())

    def carried_state(self, batch: DataFrame, batch_id: int):
        """(rows seen before, remaining stock table or None, products with current stock)."""
        spark = self.spark
        last = self._last_finished(batch_id)
        if last is None:
            return 0, None, self.products
        lowest = batch.agg(F.min("request_id")).first()[0]
        if lowest is not None and last["highest"] is not None and lowest <= last["highest"]:
            raise OutOfOrder(f"request {lowest} arrived after request {last['highest']} was decided")
        carried = spark.read.parquet(self._version("stock", last["finished"]))
        stock = (self.products.join(carried.withColumn("_seen", F.lit(True)), "product_id", "left")
                 .withColumn("stock_quantity", F.when(F.col("_seen"), F.col("remaining").cast("int"))
                             .otherwise(F.col("stock_quantity")))
                 .drop("_seen", "remaining"))
        return last["seen"], carried, stock

    def save_state(self, batch_id: int, stock: DataFrame, carried, requests: DataFrame, taken: DataFrame,
                   seen: int) -> None:
        """Write the stock left of every product asked for, less ``taken`` (product_id, _taken); then the record."""
        touched = (stock.join(requests.select("product_id").distinct(), "product_id").join(taken, "product_id", "left")
                   .select("product_id", (F.col("stock_quantity") - F.coalesce("_taken", F.lit(0))).cast("long")
                           .alias("remaining")))
        if carried is not None:
            touched = touched.unionByName(carried.join(touched.select("product_id"), "product_id", "left_anti"))
        touched.write.mode("overwrite").parquet(self._version("stock", batch_id))
        n, highest = requests.agg(F.count("*"), F.max("request_id")).first()
        if highest is None and carried is not None:
            highest = self._last_finished(batch_id)["highest"]
        self.spark.createDataFrame([(batch_id, seen + n, highest)], "finished long, seen long, highest long").coalesce(
            1).write.mode("overwrite").parquet(self._version("finished", batch_id))


class AdmissionBatches(StockBatches):
    """``foreachBatch`` handler admitting each micro-batch against the carried stock."""

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        seen, carried, stock = self.carried_state(batch, batch_id)
        requests = batch.select("request_id", "product_id", "quantity")
        out_path = f"{self.work}/output/batch={batch_id:012d}"
        admit_orders(requests, stock).write.mode("overwrite").parquet(out_path)
        decided = self.spark.read.parquet(out_path)
        taken = (decided.filter("accepted").join(requests.select("request_id", "quantity"), "request_id")
                 .groupBy("product_id").agg(F.sum("quantity").alias("_taken")))
        self.save_state(batch_id, stock, carried, requests, taken, seen)


def run_batches(stream: DataFrame, handler, base: str) -> None:
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def decisions(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Everything decided so far; empty while the feed holds no file."""
    output = f"{base}/output"
    if not path_exists(spark, output):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{output}/*")


def stream_admit_orders(spark: SparkSession, feed: str, products: DataFrame, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Accept or refuse arriving orders against stock carried across micro-batches.

    A product's stock is read when the product is first seen and then
    carried, reduced only by accepted requests; requests must arrive in
    ascending request_id.  Returns the decisions for every counted request.
    """
    base = work or fresh_output_dir(spark, "stream_admit_orders")
    stream = feed_stream(spark, feed, SPECS["order_requests"], max_files_per_trigger)
    run_batches(stream, AdmissionBatches(spark, base, products), base)
    return decisions(spark, base, ADMISSION_SCHEMA)


class PlacementBatches(StockBatches):
    """``foreachBatch`` handler running ``place_orders`` on each micro-batch.

    Order ids continue from the number of requests seen in earlier batches;
    accepted orders are appended under ``orders/`` in the job's folder.
    """

    def __init__(self, spark: SparkSession, work: str, users: DataFrame, customers: DataFrame,
                 products: DataFrame, after: int, as_of):
        super().__init__(spark, work, products)
        self.users, self.customers, self.after, self.as_of = users, customers, after, as_of

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        seen, carried, stock = self.carried_state(batch, batch_id)
        requests = batch.select(*SPECS["order_requests"].columns)
        out_path = f"{self.work}/output/batch={batch_id:012d}"
        place_orders(requests, self.users, self.customers, stock, self.after + seen).write.mode(
            "overwrite").parquet(out_path)
        placed = spark.read.parquet(out_path)
        accepted = placed.filter("accepted").join(
            requests.select("request_id", "customer_id", "product_id", "quantity"), "request_id")
        accepted.select("order_id", "customer_id", "product_id", "user_id", "quantity", "total_amount",
                        F.lit(self.as_of).cast("timestamp_ntz").alias("order_date"),
                        F.lit("pending").alias("status")).write.mode("overwrite").parquet(
            f"{self.work}/orders/batch={batch_id:012d}")
        taken = accepted.groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
        self.save_state(batch_id, stock, carried, requests, taken, seen)


def stream_place_orders(spark: SparkSession, feed: str, users: DataFrame, customers: DataFrame,
                        products: DataFrame, after: int, as_of, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Run arriving order requests through the full insert path with stock carried across batches.

    Returns one row per request as ``place_orders`` gives for the same input;
    accepted orders are appended under ``orders/`` in the job's folder.
    """
    base = work or fresh_output_dir(spark, "stream_place_orders")
    stream = feed_stream(spark, feed, SPECS["order_requests"], max_files_per_trigger)
    run_batches(stream, PlacementBatches(spark, base, users, customers, products, after, as_of), base)
    return decisions(spark, base, PLACEMENT_SCHEMA)

