"""Write reports to a relational database over JDBC.

Reports are appended by default, so rerunning a job adds its rows again, as
report tables that keep history expect; pass ``mode="overwrite"`` to replace.
The writer batches inserts and opens one connection per partition;
``connections`` caps that number (1 gives a single connection for small
reports).  Only the report's rows travel: nothing is collected to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Report tables and the columns each one receives.
REPORT_TABLES = {
    "top_purchased_categories": ["category", "quantity"],
    "top_products_for_categories": ["category", "product_name"],
    "top_sales_by_country": ["country", "sales"],
}


def write_report(
    report: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    connections: int | None = None,
    batch_size: int = 1000,
) -> None:
    """Write ``report`` to ``table``, keeping only the table's report columns."""
    columns = REPORT_TABLES.get(table)
    rows = report.select(*columns) if columns else report
    if connections is not None:
        rows = rows.coalesce(connections)
    writer = rows.write.mode(mode).option("batchsize", str(batch_size))
    if connections is not None:
        writer = writer.option("numPartitions", str(connections))
    writer.jdbc(url, table, properties=dict(properties or {}))


def append_top_categories(report: DataFrame, url: str, properties: dict[str, str] | None = None) -> None:
    """Append a top-categories report over a single connection."""
    write_report(report, url, "top_purchased_categories", properties, connections=1)


def append_top_products(report: DataFrame, url: str, properties: dict[str, str] | None = None, connections: int | None = None) -> None:
    """Append category and product name (not the count), one connection per partition."""
    write_report(report, url, "top_products_for_categories", properties, connections=connections)


def append_country_sales(report: DataFrame, url: str, properties: dict[str, str] | None = None) -> None:
    """Append a country sales report."""
    write_report(report, url, "top_sales_by_country", properties)


def replace_report_days(reports: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, day: str = "run_day") -> None:
    """Write the reports of some days to their tables, in place of what earlier runs wrote for these days.

    Every report has a date column ``day``.  Spark writes the rows to new staging tables, from
    many tasks; then one transaction takes the old rows of all report tables out and the new
    ones in.  A run that stops at any point therefore leaves either the old or the new
    reports, and can simply be repeated.  Missing report tables are created.
    """
    spark, properties, run = next(iter(reports.values())).sparkSession, dict(properties or {}), uuid.uuid4().hex[:12]
    staged = {table: f"{table}_{run}" for table in reports}
    days = set()
    for table, rows in reports.items():
        rows.write.option("numPartitions", "8").jdbc(url, staged[table], properties=properties)
        rows.limit(0).write.mode("append").jdbc(url, table, properties=properties)
        written = spark.read.option("pushDownPredicate", "false").jdbc(url, staged[table], properties=properties)
        days |= {r[0] for r in written.select(F.col(day)).distinct().collect()}
    _move(spark, url, properties, {table: (staged[table], rows.columns) for table, rows in reports.items()}, day, sorted(days))


def _move(spark: SparkSession, url: str, properties: dict[str, str], tables: dict[str, tuple[str, list[str]]], day: str, days: list) -> None:
    """Exchange the rows of ``days`` for the staged ones in one transaction, then drop the staging tables."""
    jvm = spark.sparkContext._jvm
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    settings = jvm.java.util.Properties()
    for name, value in properties.items():
        settings.setProperty(name, value)
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, settings)
    try:
        connection.setAutoCommit(False)
        for table, (staging, columns) in tables.items():
            old = connection.prepareStatement(f"DELETE FROM {table} WHERE {quote(day)} = ?")
            for value in days:
                old.setDate(1, jvm.java.sql.Date.valueOf(str(value)))
                old.executeUpdate()
            names = ", ".join(map(quote, columns))
            connection.createStatement().executeUpdate(f"INSERT INTO {table} ({names}) SELECT {names} FROM {staging}")
        connection.commit()
        for staging, _ in tables.values():
            connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()
