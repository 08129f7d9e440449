"""Streaming jobs over landing order lines and the billing ledger.

Every sink is idempotent per micro-batch: a batch writes only partitions
named after its epoch (or replaces a whole small result), so when a batch is
replayed after a failure, its output is replaced rather than doubled. Source
progress and operator state live in the query's checkpoint folder, so a
stopped query resumes where it left off.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kpiforge.functions.calendar import CALENDAR_END, CALENDAR_START, month_start
from kpiforge.functions.money import MONEY, line_amount
from kpiforge.operators.periods import money_sum
from kpiforge.sources.schemas import EVENT_BUSINESS_COLUMNS, ORDER_BUSINESS_COLUMNS, RAW_SCHEMAS
from kpiforge.sources.tables import publish_table, read_if_exists, read_table

EPOCH = "landing_epoch"


def source_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw source: ``name.parquet``, a file or a folder of part files, and files ``name_<number>.parquet``.

    New files dropped into the folder later are picked up by the running query.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder}/{name}{{,_[0-9]*}}.parquet")


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query. Its state remembers every line, so it is kept on disk instead of the heap."""
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


# --- landing -------------------------------------------------------------------------


_CORRECTION = "is_correction"
# Months that a large batch is expected to hold; only the number of files depends on it.
MONTHS_PER_BATCH = 24


def _append_first_arrivals(table_path: str) -> Callable[[DataFrame, int], None]:
    def append(batch: DataFrame, epoch_id: int) -> None:
        # A line is new when its first and last arrival are both this batch's timestamp. A later copy
        # with an earlier landing stamp is stored as a correction.
        is_new = F.col("_first_arrival") == F.col("_last_arrival")
        changed = batch.filter(is_new | (F.col("_earliest._arrival") == F.col("_last_arrival"))).select(
            *ORDER_BUSINESS_COLUMNS, F.col("_earliest.ingested_at").alias("first_ingested_at"),
            month_start("order_date").alias("order_month"), (~is_new).cast("int").alias(_CORRECTION),
            F.lit(epoch_id).alias(EPOCH),
        )
        # Each task would write a file for every month. Gathered by month, with a busy month spread over its
        # share of the tasks, a batch writes about one file per task.
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        part = F.pmod(F.xxhash64("order_id", "product_id"), F.lit(math.ceil(tasks / MONTHS_PER_BATCH)))
        gathered = changed.repartition("order_month", part)
        _overwrite_partitions(gathered, table_path, ["order_month", _CORRECTION, EPOCH])

    return append


def land_orders(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land streamed order lines into a staged table, each distinct line once.

    A streaming aggregation keyed by the ten business columns keeps, in the
    query's state store, the earliest landing stamp of each line and the
    first and last micro-batch that touched it. Each micro-batch appends only
    the lines it saw first, and lines for which it brought an earlier stamp.
    The state lookup costs the size of the batch, never of the landed table,
    and a replayed batch rewrites only its own epoch partition.
    """
    arrived = stream.withColumn("_arrival", F.current_timestamp())
    lines = arrived.groupBy(*ORDER_BUSINESS_COLUMNS).agg(
        F.min(F.struct("ingested_at", "_arrival")).alias("_earliest"),
        F.min("_arrival").alias("_first_arrival"),
        F.max("_arrival").alias("_last_arrival"),
    )
    writer = lines.writeStream.outputMode("update").foreachBatch(_append_first_arrivals(table_path))
    return _run(writer, stream.sparkSession, checkpoint, available_now)


def landed_orders(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed staged table: ten business columns and ``first_ingested_at``."""
    stored = spark.read.parquet(table_path)
    # Corrections are few: they need a copy that lands later with an earlier stamp.
    corrections = stored.filter(F.col(_CORRECTION) == 1).groupBy(
        *[F.col(c).alias(f"_{c}") for c in ORDER_BUSINESS_COLUMNS]).agg(F.min("first_ingested_at").alias("_earlier"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ORDER_BUSINESS_COLUMNS]
    return stored.filter(F.col(_CORRECTION) == 0).join(corrections, same, "left").select(
        *ORDER_BUSINESS_COLUMNS, F.least("first_ingested_at", "_earlier").alias("first_ingested_at"))


# --- monthly revenue ---------------------------------------------------------------


def _replace_result(path: str) -> Callable[[DataFrame, int], None]:
    def replace(batch: DataFrame, epoch_id: int) -> None:
        publish_table(batch, path)

    return replace


def monthly_revenue_stream(
    stream: DataFrame, result_path: str, checkpoint: str, available_now: bool = True,
    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
) -> StreamingQuery:
    """Keep monthly revenue, cogs and units current as lines stream in.

    Copies are dropped across micro-batches by the deduplication state, and
    no line is dropped for lateness: a late line updates its own month. The
    result is small (one row per month), so each batch replaces it whole.
    """
    lines = stream.select(*ORDER_BUSINESS_COLUMNS).dropDuplicates(ORDER_BUSINESS_COLUMNS)
    lines = lines.filter(F.col("order_date").between(F.lit(start), F.lit(end))).select(
        month_start("order_date").alias("month_start"),
        line_amount("quantity", "unit_price").alias("revenue"),
        line_amount("quantity", "unit_cost").alias("cogs"),
        F.col("quantity").cast("bigint").alias("quantity"),
    )
    monthly = lines.groupBy("month_start").agg(
        money_sum("revenue").alias("revenue"), money_sum("cogs").alias("cogs"), F.sum("quantity").alias("units_sold")
    )
    writer = monthly.writeStream.outputMode("complete").foreachBatch(_replace_result(result_path))
    return _run(writer, stream.sparkSession, checkpoint, available_now)


# --- member state ------------------------------------------------------------------


def _append_changes(path: str) -> Callable[[DataFrame, int], None]:
    def append(batch: DataFrame, epoch_id: int) -> None:
        _overwrite_partitions(batch.withColumn(EPOCH, F.lit(epoch_id)), path, [EPOCH])

    return append


def member_state_stream(stream: DataFrame, changes_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain each member's subscription state from the streaming ledger.

    Replayed copies are dropped by the deduplication state. Each batch emits
    the full state of the members it touched, stored as that batch's changes;
    :func:`member_state` reads the latest change per member.
    """
    events = stream.select(*EVENT_BUSINESS_COLUMNS).dropDuplicates(EVENT_BUSINESS_COLUMNS)
    signup = F.col("event_type") == "signup"
    cancel = F.col("event_type") == "cancel"
    state = events.groupBy("customer_id").agg(
        F.count_if(signup).alias("signups"),
        F.count_if(cancel).alias("cancels"),
        F.min(F.when(signup, F.col("event_date"))).alias("first_signup_date"),
        F.max(F.when(cancel, F.col("event_date"))).alias("last_cancel_date"),
        F.sum("mrr_delta").cast(MONEY).alias("net_mrr"),
    )
    writer = state.writeStream.outputMode("update").foreachBatch(_append_changes(changes_path))
    return _run(writer, stream.sparkSession, checkpoint, available_now)


def member_state(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current state per member: its latest change; ``is_active`` when signups exceed cancels."""
    changes = spark.read.parquet(changes_path)
    latest = changes.groupBy("customer_id").agg(
        F.max_by(
            F.struct("signups", "cancels", "first_signup_date", "last_cancel_date", "net_mrr"), F.col(EPOCH)
        ).alias("s")
    )
    return latest.select(
        "customer_id",
        "s.signups",
        "s.cancels",
        "s.first_signup_date",
        "s.last_cancel_date",
        "s.net_mrr",
        (F.col("s.signups") > F.col("s.cancels")).alias("is_active"),
    )


# --- watermarked revenue -----------------------------------------------------------


def revenue_with_watermark_stream(
    stream: DataFrame, months_path: str, checkpoint: str, allowance: str = "45 days", available_now: bool = True,
    start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
) -> StreamingQuery:
    """Monthly revenue, each month emitted once, when it is closed.

    Lines carry the first day of their month as event time. A month closes when a line arrives whose month
    begins at least ``allowance`` after its own first day: with 45 days, when the second month after it
    begins, so lines have a whole month to arrive late. Later lines are dropped. Copies are dropped while
    their month is open; closed months leave the state store.
    """
    # Built from day numbers, so that months are the same in every time zone.
    first_day = F.timestamp_seconds(F.unix_date(month_start("order_date")).cast("bigint") * 86400)
    lines = (
        stream.select(*ORDER_BUSINESS_COLUMNS)
        .filter(F.col("order_date").between(F.lit(start), F.lit(end)))
        .withColumn("month", first_day)
        .withWatermark("month", allowance)
        .dropDuplicates([*ORDER_BUSINESS_COLUMNS, "month"])
    )
    monthly = lines.groupBy("month").agg(
        F.sum(line_amount("quantity", "unit_price")).cast(MONEY).alias("revenue"),
        F.sum(line_amount("quantity", "unit_cost")).cast(MONEY).alias("cogs"),
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.count(F.lit(1)).alias("lines"),
    )
    day_number = (F.unix_seconds("month") / 86400).cast("int")
    closed = monthly.select(F.date_from_unix_date(day_number).alias("month_start"), "revenue", "cogs", "units_sold", "lines")
    writer = closed.writeStream.outputMode("append").foreachBatch(_append_changes(months_path))
    return _run(writer, stream.sparkSession, checkpoint, available_now)


def finalised_monthly_revenue(spark: SparkSession, months_path: str) -> DataFrame:
    """The months closed so far: ``month_start``, ``revenue``, ``cogs``, ``units_sold``, ``lines``."""
    schema = "month_start date, revenue decimal(18,2), cogs decimal(18,2), units_sold bigint, lines bigint"
    closed = read_if_exists(spark, months_path, schema)
    if closed is None:
        return spark.createDataFrame([], schema)
    return closed.select("month_start", "revenue", "cogs", "units_sold", "lines").orderBy("month_start")


def compact_member_state(spark: SparkSession, changes_path: str, out_path: str) -> DataFrame:
    """Write the current member state as one table and return it read back.

    The change log grows by one partition per micro-batch; readers of the
    compacted table see one row per member without scanning every change.
    """
    publish_table(member_state(spark, changes_path), out_path)
    return read_table(spark, out_path)
