"""Parse raw purchase lines into typed rows and apply the row policies.

A purchase line is ``id;category;name;price;date;ipaddr`` with no header and no
quoting.  Three row policies feed the reports, and they deliberately differ:

* *validated*: the id and the price both convert (``purchases_valid``);
* *geo*: the price and the address key convert; the id is ignored
  (``purchases_geo_valid``);
* *unvalidated*: only enough fields to read the category (and product).

All functions take and return DataFrames; none collects data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgeo.functions.parsing import address_key, field, parse_long, parse_price, split_fields

TYPED_COLUMNS = ["file_path", "line_no", "arrived_at", "id", "category", "name", "price", "date", "ipaddr", "ip"]

# Reasons a line is set aside, in the order they are tested.
REJECT_REASONS = ["short_line", "bad_id", "bad_price", "bad_address"]


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` that later steps read many times, each computed once per row.

    They come from a one-row generator, which the optimizer does not inline into
    later filters and projections; a plain column would be computed again at every use.
    """
    return rows.select(*rows.columns, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_parts`` (the split line) and ``n_fields`` to every row.

    The split is computed once; otherwise every field access (and every validity
    test pushed down to the scan) would split the whole line again, which
    dominates the cost on long lines.
    """
    return computed_once(lines, _parts=split_fields(line_col)).withColumn("n_fields", F.size("_parts"))


def purchase_fields(lines: DataFrame) -> DataFrame:
    """Every line split into its first six positional text fields and its field count."""
    split = with_fields(lines)
    return split.select(
        "file_path",
        "line_no",
        "n_fields",
        *[field("_parts", i).alias(f"f{i}") for i in range(1, 7)],
    )


def typed_purchases(lines: DataFrame, keep_line: bool = False, on_malformed: str = "drop") -> DataFrame:
    """Lines with at least six fields, with id, price and address key typed.

    Failed conversions are NULL.  With ``keep_line`` the raw ``line`` column is
    kept after the typed columns, for reports that compare raw texts.  Lines
    with fewer than six fields are dropped, or with ``on_malformed="fail"``
    the job fails with the first such line it meets.
    """
    split = with_fields(lines)
    if on_malformed == "fail":
        message = F.concat(F.lit("malformed purchase line (fewer than six fields): "), F.col("line"))
        split = split.withColumn("n_fields", F.when(F.col("n_fields") >= 6, F.col("n_fields")).otherwise(F.raise_error(message)))
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    split = split.where(F.col("n_fields") >= 6)
    extra = ["line"] if keep_line else []
    return split.select(
        "file_path",
        "line_no",
        "arrived_at",
        parse_long(field("_parts", 1)).alias("id"),
        field("_parts", 2).alias("category"),
        field("_parts", 3).alias("name"),
        parse_price(field("_parts", 4)).alias("price"),
        field("_parts", 5).alias("date"),
        field("_parts", 6).alias("ipaddr"),
        address_key(field("_parts", 6)).alias("ip"),
        *extra,
    )


def valid_purchases(lines: DataFrame, keep_line: bool = False, on_malformed: str = "drop") -> DataFrame:
    """Typed rows whose id and price are both valid (NaN and refunds stay)."""
    typed = typed_purchases(lines, keep_line, on_malformed)
    return typed.where(F.col("id").isNotNull() & F.col("price").isNotNull())


def geo_valid_purchases(lines: DataFrame) -> DataFrame:
    """Typed rows whose price and address key are valid, whatever the id."""
    return typed_purchases(lines).where(F.col("price").isNotNull() & F.col("ip").isNotNull())


def lines_with_fields(lines: DataFrame, min_fields: int) -> DataFrame:
    """Rows with at least ``min_fields`` fields, with ``category`` and ``name``
    read from positions 2 and 3 and nothing checked (the unvalidated policy)."""
    split = with_fields(lines).where(F.col("n_fields") >= min_fields)
    return split.select(
        "file_path",
        "line_no",
        field("_parts", 2).alias("category"),
        field("_parts", 3).alias("name"),
    )


def reject_reason(lines: DataFrame) -> DataFrame:
    """Every line with ``reason``: the first failing check, NULL when it passes."""
    split = with_fields(lines)
    id_ = parse_long(field("_parts", 1))
    price = parse_price(field("_parts", 4))
    ip = address_key(field("_parts", 6))
    reason = (
        F.when(F.col("n_fields") < 6, F.lit("short_line"))
        .when(id_.isNull(), F.lit("bad_id"))
        .when(price.isNull(), F.lit("bad_price"))
        .when(ip.isNull(), F.lit("bad_address"))
    )
    return split.withColumn("reason", reason).drop("_parts")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the validated reports drop, with the first reason that applies."""
    return reject_reason(lines).where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per distinct non-empty line text: its earliest arrival, then least file path and line number."""
    earliest = F.min(F.struct("arrived_at", "file_path", "line_no")).alias("_f")
    firsts = lines.where(F.col("line") != "").groupBy("line").agg(earliest)
    return firsts.select("_f.file_path", "_f.line_no", "_f.arrived_at", "line")


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than six fields, for the ingestion quarantine."""
    split = with_fields(lines).where(F.col("n_fields") < 6)
    return split.select("file_path", "line_no", "arrived_at", "line", "n_fields", F.lit("short_line").alias("reason"))
