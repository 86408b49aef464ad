"""Buyer sessions kept up to date as purchase lines arrive.

The state store remembers a hash of every line seen, so a redelivered line is passed on once.
Each micro-batch then adds its half-hour sums to a table (see
:func:`salesgeo.plans.buyers.session_pieces`), and :func:`read_sessions` joins them.  No line
is too late: its half hour simply gets another row, which may close the gap between two sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesgeo.operators.cleaning import valid_purchases
from salesgeo.plans.buyers import session_pieces, sessions_of
from salesgeo.plans.curation import unified
from salesgeo.streaming import commits

PIECE_COLUMNS = ["ip", "hour", "late", "first", "last", "purchases", "sales", "categories"]


def start_buyer_sessions(lines: DataFrame, path: str, checkpoint: str, available_now: bool = False, interval: str = "1 minute") -> StreamingQuery:
    """Add the purchases of arriving ``lines`` to the sessions under ``path``, each distinct line once."""
    hashed = lines.where(F.col("line") != "").withColumn("_line", F.unhex(F.md5("line")))

    def add(batch: DataFrame, batch_id: int) -> None:
        commits.write_once(session_pieces(unified(valid_purchases(batch))), path, batch_id)

    writer = hashed.dropDuplicates(["_line"]).drop("_line").writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def read_sessions(spark: SparkSession, path: str) -> DataFrame | None:
    """The sessions of all purchases so far, or None before the first batch."""
    pieces = commits.read_committed(spark, path, PIECE_COLUMNS)
    return None if pieces is None else sessions_of(pieces)
