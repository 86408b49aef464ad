"""Column expressions for CIDR network text (``a.b.c.d/p``).

A block's usable hosts run from the address after the network address to the
address before the broadcast address.  Text that is not ``a.b.c.d/p`` with octets
up to 255 and a prefix of 0-32 is rejected.  Lookup files also hold larger octets;
for them the address can be read with the base-256 weighting of purchase address
keys, so that ``256.0.0.0`` is key ``2^32``.  Blocks of prefix 31 and 32 have no such
hosts; they collapse to the range ``[0, 0]``, which is how the historic subnet
calculation reported them, so lookups treat them the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesgeo.functions.parsing import col_of

# Dotted quad of 1-3 ASCII digits per octet, then a prefix length.
CIDR_TEXT = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})/([0-9]{1,3})\z"


def _group(c: Column, i: int) -> Column:
    return F.regexp_extract(c, CIDR_TEXT, i).try_cast("bigint")


def is_valid_cidr(network: str | Column, carry: bool = False) -> Column:
    """True when the text is ``a.b.c.d/p`` with ``p`` 0-32 and, unless ``carry``, octets up to 255."""
    c = col_of(network)
    valid = c.rlike(CIDR_TEXT) & (_group(c, 5) <= 32)
    if not carry:
        valid = valid & (F.greatest(*(_group(c, i) for i in range(1, 5))) <= 255)
    return F.coalesce(valid, F.lit(False))


def cidr_slot(network: str | Column) -> Column:
    """Struct ``(prefix, slot)`` of valid CIDR text: an address key lies in the network,
    first and last address included, when ``key >> (32 - prefix)`` equals ``slot``."""
    c = col_of(network)
    prefix = _group(c, 5).cast("int")
    address = _group(c, 1) * 16777216 + _group(c, 2) * 65536 + _group(c, 3) * 256 + _group(c, 4)
    return F.struct(prefix.alias("prefix"), F.call_function("shiftright", address, F.lit(32) - prefix).alias("slot"))


def cidr_host_range(network: str | Column, fail_on_invalid: bool = True, carry: bool = False) -> Column:
    """Struct ``(lo, hi)`` of the first and last host address keys of a block.

    ``N`` is the block address with its host bits cleared; ``lo = N + 1`` and
    ``hi = N + 2^(32-p) - 2``, or ``(0, 0)`` for ``/31`` and ``/32``.  Invalid
    text raises an error naming the text, unless ``fail_on_invalid`` is False,
    in which case both bounds are NULL.  ``carry`` accepts octets above 255.
    """
    c = col_of(network)
    address = (
        F.shiftleft(_group(c, 1), 24)
        + F.shiftleft(_group(c, 2), 16)
        + F.shiftleft(_group(c, 3), 8)
        + _group(c, 4)
    )
    prefix = _group(c, 5)
    size = F.pow(F.lit(2.0), F.lit(32) - prefix).cast("bigint")
    base = address - F.pmod(address, size)
    tiny = prefix >= 31
    lo = F.when(tiny, F.lit(0).cast("bigint")).otherwise(base + 1)
    hi = F.when(tiny, F.lit(0).cast("bigint")).otherwise(base + size - 2)
    valid = is_valid_cidr(c, carry)
    if fail_on_invalid:
        bad = F.raise_error(F.concat(F.lit("invalid CIDR network text: '"), F.coalesce(c, F.lit("NULL")), F.lit("'")))
        lo = F.when(valid, lo).otherwise(bad)
        hi = F.when(valid, hi).otherwise(bad)
    else:
        lo = F.when(valid, lo)
        hi = F.when(valid, hi)
    return F.struct(lo.cast("bigint").alias("lo"), hi.cast("bigint").alias("hi"))


def range_networks(lo: str | Column, hi: str | Column) -> Column:
    """Array of ``(start, prefix)``: the fewest networks that together hold exactly the addresses ``lo`` to ``hi``.

    For each network size, the range without its ends is a run of whole networks of
    double the size; a network of this size is left over at an end where the run is odd.
    """
    first, past = col_of(lo), col_of(hi) + 1

    def at_ends(k: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), k)
        start = F.call_function("shiftright", first + size - 1, k)
        stop = F.call_function("shiftright", past, k)
        left = F.when((start < stop) & (start % 2 == 1), start)
        right = F.when((start < stop) & (stop % 2 == 1), stop - 1)
        return F.transform(F.array_compact(F.array(left, right)), lambda n: F.struct((n * size).alias("start"), (32 - k).alias("prefix")))

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(32)), at_ends))


def network_text(start: str | Column, prefix: str | Column) -> Column:
    """``a.b.c.d/p`` of a network's first address key and prefix length."""
    octets = [(F.shiftright(col_of(start), bits) % 256).cast("string") for bits in (24, 16, 8, 0)]
    return F.concat(F.concat_ws(".", *octets), F.lit("/"), col_of(prefix).cast("string"))
