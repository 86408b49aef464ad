"""Structured Streaming jobs over delivered event files.

Deliveries land in a folder as Parquet files with the ``purchase_lines``
columns (``file_path``, ``line_no``, ``arrived_at``, ``line``); the file source
takes them in modification-time order, so the stream sees files in arrival
order.  Every job keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it left off without losing or recounting rows:

* running reports (top categories, top products, country totals) keep their
  counts in the state store and write the refreshed report after each batch;
  :func:`read_report` returns the latest one;
* windowed counts emit each window once, when the watermark has passed it;
* row-level outputs (enriched rows, quarantine, first deliveries) are written
  once per micro-batch (see :mod:`salesgeo.streaming.commits`), so a replayed
  batch adds nothing twice; :func:`read_batches` returns them.

Each ``start_*`` function returns the running ``StreamingQuery``; pass
``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesgeo.functions.parsing import event_time, field, parse_long, parse_price, wall_clock_hour
from salesgeo.operators import geo
from salesgeo.operators.cleaning import (
    TYPED_COLUMNS,
    computed_once,
    rejected_lines,
    short_lines,
    typed_purchases,
    valid_purchases,
    with_fields,
)
from salesgeo.operators.ranges import SizedIndex
from salesgeo.operators.ranking import top_n_per_group
from salesgeo.plans.purchase_reports import TOP_N
from salesgeo.streaming import commits
from salesgeo.sources.tables import PURCHASE_LINES_SCHEMA


#: A file source leaves out files older than this, next to the newest it has taken; backfills are often years old.
OLDEST_FILE = "36500d"


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of purchase lines from Parquet delivery files under ``landing``, however old they are when they land."""
    reader = spark.readStream.schema(PURCHASE_LINES_SCHEMA).option("maxFileAge", OLDEST_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def read_delivered_text(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of purchase lines from raw event text files landing under ``root``.

    Files are found at any folder depth.  ``file_path`` is the file's URI and
    ``arrived_at`` its modification time; ``line_no`` is NULL, since a stream
    reads each file whole but does not number its lines.
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("maxFileAge", OLDEST_FILE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.load(root).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, not in the executors' memory.

    A state store that the session names stays in use, as does the one of a stream that is resumed.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def read_report(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """The latest refreshed report written under ``path``."""
    return commits.read_latest(spark, path, columns)


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """All rows written once per batch under ``path``."""
    return commits.read_committed(spark, path, columns)


def start_top_categories(
    lines: DataFrame,
    report_path: str,
    checkpoint: str,
    n: int = TOP_N,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running category counts of valid purchases; after each batch the ``n``
    largest are written to ``report_path``."""
    counts = valid_purchases(lines).groupBy("category").agg(F.count(F.lit(1)).alias("quantity"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        commits.write_once(top_categories_of_counts(batch, n), report_path, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def top_categories_of_counts(counts: DataFrame, n: int = TOP_N) -> DataFrame:
    return counts.orderBy(F.desc("quantity"), F.asc("category")).limit(n)


def start_top_products(
    lines: DataFrame,
    report_path: str,
    checkpoint: str,
    n: int = TOP_N,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running (category, product) counts; after each batch the ``n`` most
    purchased products of every category are written to ``report_path``."""
    counts = valid_purchases(lines).groupBy("category", F.col("name").alias("product_name")).agg(
        F.count(F.lit(1)).alias("count")
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        top = top_n_per_group(batch, ["category"], [F.desc("count"), F.asc("product_name")], n)
        commits.write_once(top.select("category", "product_name", "count"), report_path, batch_id)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def start_sales_by_country(
    lines: DataFrame,
    index: DataFrame | SizedIndex,
    report_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Running spending per resolved country; the range index is joined to every
    batch as a static side.  Pass a saved index, so that batches don't build it anew."""
    resolved = geo.resolve_country(valid_purchases(lines), index, "ip", "countryName")
    totals = resolved.groupBy("countryName").agg(F.sum("price").alias("price"))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        commits.write_once(batch, report_path, batch_id)

    writer = totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(refresh)
    return _trigger(writer, available_now, interval).start()


def _valid_flag(split: DataFrame) -> Column:
    return (
        (F.col("n_fields") >= 6)
        & parse_long(field("_parts", 1)).isNotNull()
        & parse_price(field("_parts", 4)).isNotNull()
    )


def start_hourly_category_counts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "0 seconds",
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Valid purchases per category in one-hour windows of arrival time.

    All lines of a file share its arrival time and files arrive in order, so
    no lateness is needed; each window is appended to ``out_path`` once the
    watermark has passed its end.  Validity is counted after the watermark
    (not filtered before it), so every delivered line advances event time.
    """
    split = with_fields(lines)
    timed = split.select(
        _as_utc_instant(F.col("arrived_at")).alias("_t"),
        wall_clock_hour(F.col("arrived_at")).alias("window_start"),
        field("_parts", 2).alias("category"),
        _valid_flag(split).alias("_valid"),
    ).withWatermark("_t", lateness)
    counts = timed.groupBy(F.window("_t", "1 hour").alias("_w"), "window_start", "category").agg(
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("quantity")
    )
    out = counts.where(F.col("quantity") > 0).select("window_start", "category", "quantity")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def unplaced_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, arrived_at, line, reason)``: lines whose event time fits no window."""
    wall = F.col("_wall")
    reason = F.when(wall.isNull(), "no event time").when(wall > F.col("arrived_at"), "later than arrival")
    return _with_event_time(lines).withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "arrived_at", "line", "reason"
    )


def _with_event_time(lines: DataFrame) -> DataFrame:
    """Split lines with at least six fields and their event time ``_wall``, NULL where there is none."""
    return computed_once(with_fields(lines).where(F.col("n_fields") >= 6), _wall=event_time(field("_parts", 5)))


def _as_utc_instant(wall: Column) -> Column:
    """The instant at which a UTC clock shows ``wall``.

    Watermarks need instants; reading wall-clock times as UTC keeps hour
    windows on whole wall-clock hours whatever the session time zone.
    """
    return F.make_timestamp(
        F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.minute(wall), F.second(wall), F.lit("UTC")
    )


def lines_in_event_time(lines: DataFrame) -> DataFrame:
    """``(_t, window_start, category, _valid)``: lines that an event-time window can hold, valid or not."""
    placed = _with_event_time(lines).where(F.col("_wall") <= F.col("arrived_at"))
    return placed.select(
        _as_utc_instant(F.col("_wall")).alias("_t"),
        wall_clock_hour(F.col("_wall")).alias("window_start"),
        field("_parts", 2).alias("category"),
        _valid_flag(placed).alias("_valid"),
    )


def start_event_time_category_counts(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "2 days",
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Valid purchases per category in one-hour windows of event time.

    Lines whose event time is older than the watermark (the latest event time
    seen minus ``lateness``) are dropped.  Lines without a usable event time, or with
    one after their own arrival, are not counted and don't move the watermark;
    :func:`start_unplaced_lines` sets them aside.
    """
    timed = lines_in_event_time(lines).withWatermark("_t", lateness)
    counts = timed.groupBy(F.window("_t", "1 hour").alias("_w"), "window_start", "category").agg(
        F.count(F.when(F.col("_valid"), F.lit(1))).alias("quantity")
    )
    out = counts.where(F.col("quantity") > 0).select("window_start", "category", "quantity")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path).option(
        "checkpointLocation", checkpoint
    )
    return _trigger(writer, available_now, interval).start()


def start_enriched_purchases(
    lines: DataFrame,
    index: DataFrame | SizedIndex,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append typed, country-enriched rows to ``table_path`` and short lines to
    ``quarantine_path``, each micro-batch exactly once."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        enriched = geo.resolve_country(typed_purchases(batch), index, "ip", "country_name")
        commits.write_once(enriched.select(*TYPED_COLUMNS, "country_name"), table_path, batch_id)
        commits.write_once(short_lines(batch), quarantine_path, batch_id)
        batch.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _trigger(writer, available_now, interval).start()


def start_rejected_lines(
    lines: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append every line the validated reports drop, with its first failing
    reason, to ``quarantine_path`` (the file sink commits each batch once)."""
    writer = (
        rejected_lines(lines)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_unplaced_lines(
    lines: DataFrame,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append the lines that no event-time window can hold, with the reason, to
    ``quarantine_path``: together with the windowed counts, every full line has a place."""
    writer = unplaced_lines(lines).writeStream.outputMode("append").format("parquet").option("path", quarantine_path)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def start_first_deliveries(
    lines: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Pass on each non-empty line text only at its first delivery.

    The lines seen so far are an aggregation in the state store: each keeps its earliest
    copy (arrival, then file path, then line number) and the times of the first and last
    batch that held it.  Only while these are one batch is a line passed on, so later
    copies change the state but are never output, even if the clock was set back between.
    This state grows with the number of distinct lines, so it is kept on disk.
    """
    now = F.current_timestamp()  # one value for a whole micro-batch, also when it is replayed
    seen = (
        lines.where(F.col("line") != "")
        .withColumn("_now", now)
        .groupBy("line")
        .agg(F.min(F.struct("arrived_at", "file_path", "line_no")).alias("_f"), F.min("_now").alias("_since"), F.max("_now").alias("_until"))
        .where(F.col("_since") == F.col("_until"))
        .select("_f.file_path", "_f.line_no", "_f.arrived_at", "line")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        commits.write_once(batch, out_path, batch_id)

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    with _state_on_disk(lines.sparkSession):
        return _trigger(writer, available_now, interval).start()
