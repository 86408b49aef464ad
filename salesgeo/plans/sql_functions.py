"""SQL functions over address text: its numeric key and its lookup-file country code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesgeo.operators.cleaning import typed_purchases
from salesgeo.plans.country_reports import register_country_lookup
from salesgeo.plans.geography import code_index_of
from salesgeo.sources.tables import open_tables

# The rule of functions.parsing.address_key, in SQL.
ADDRESS_KEY = r"""
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING) RETURNS BIGINT
    RETURN CASE
        WHEN address = '' THEN NULL
        WHEN rtrim('.', address) = '' THEN 0
        WHEN forall(split(rtrim('.', address), '[.]'), p -> p RLIKE r'^[+-]?[0-9]+\z' AND try_cast(p AS INT) IS NOT NULL)
        THEN aggregate(
            transform(split(rtrim('.', address), '[.]'), (p, i) -> CAST(try_cast(p AS BIGINT) * pow(256D, 3 - i) AS BIGINT)),
            0L, (total, part) -> total + part)
    END
"""

ADDRESS_CODE = r"""
    CREATE OR REPLACE TEMPORARY FUNCTION {name}(address STRING) RETURNS STRING
    RETURN {lookup}({key}(regexp_replace(address, r'^[\x00-\x20]+|[\x00-\x20]+$', '')))
"""


def register_address_functions(
    spark: SparkSession, code_index: DataFrame, key_name: str = "address_key", code_name: str = "address_code"
) -> None:
    """Offer ``address_key(text)`` and ``address_code(text)`` to SQL.

    The key is that of the text as written; the code ignores characters up to U+0020
    around the address.  Both are NULL for text that is no address.
    """
    lookup = f"{code_name}_of_key"
    register_country_lookup(spark, code_index.withColumnRenamed("code", "label"), lookup, f"{code_name}_buckets")
    spark.sql(ADDRESS_KEY.format(name=key_name))
    spark.sql(ADDRESS_CODE.format(name=code_name, lookup=lookup, key=key_name))


def address_code_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct buyer address text with its key and code, by a SQL query that calls both functions."""
    t = open_tables(spark, folder)
    register_address_functions(spark, code_index_of(t))
    addresses = typed_purchases(t.purchase_lines).select("ipaddr").distinct()
    return spark.sql(
        "SELECT ipaddr AS address, address_key(ipaddr) AS ip, address_code(ipaddr) AS code FROM {addresses}", addresses=addresses
    )
