"""Incremental runs: add newly delivered files to stored country totals.

Each run takes the files that landed since the last one from a file stream, which
keeps track of them in its checkpoint, so old files are never read again.  Under
``state`` lie:

* ``progress``: the stream's own record of the files it has taken;
* ``ledger``: per batch of files, the sums that each ``file_path`` added per country;
* ``totals``: the full totals after each batch.

A batch that stopped half-way is taken again with the same files and number, and what
it had already recorded is not written twice (see :mod:`salesgeo.streaming.commits`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgeo.operators import geo
from salesgeo.operators.cleaning import valid_purchases
from salesgeo.operators.ranges import SizedIndex
from salesgeo.streaming import commits

TOTALS_SCHEMA = "countryName STRING, price DOUBLE"


def stored_totals(spark: SparkSession, state: str) -> DataFrame:
    """The country totals after the latest run (empty before any)."""
    totals = commits.read_latest(spark, f"{state}/totals", ["countryName", "price"])
    return spark.createDataFrame([], TOTALS_SCHEMA) if totals is None else totals


def update_country_totals(lines: DataFrame, index: DataFrame | SizedIndex, state: str) -> DataFrame:
    """Add the files that landed since the last run, and return the new totals.

    ``lines`` is a stream of purchase lines (:func:`salesgeo.streaming.jobs.read_deliveries`
    or ``read_delivered_text``); ``index`` is the disjoint country range index.
    """
    spark = lines.sparkSession
    ledger, totals = f"{state}/ledger", f"{state}/totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        if commits.is_committed(spark, totals, batch_id):
            return
        added = geo.country_aggregate(valid_purchases(batch), index, ["file_path"], {"price": "price"}, out="countryName")
        commits.write_once(added, ledger, batch_id)
        added = commits.read_latest(spark, ledger, ["countryName", "price"])
        merged = stored_totals(spark, state).unionByName(added).groupBy("countryName").agg(F.sum("price").alias("price"))
        commits.write_once(merged, totals, batch_id)

    run = lines.writeStream.option("checkpointLocation", f"{state}/progress").trigger(availableNow=True).foreachBatch(add).start()
    run.awaitTermination()
    return stored_totals(spark, state)
