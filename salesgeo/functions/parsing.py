"""Column expressions that turn raw purchase-line text into typed values.

Every function here builds a Spark ``Column`` from built-in functions only, so
parsing stays inside the JVM, inside whole-stage code generation where Spark
allows it, and never round-trips rows through Python.

The conversion rules follow the event feed's historic readers:

* integers: an optional sign then ASCII digits, within the target range;
* prices: decimal or exponent numbers with an optional ``d``/``f`` suffix, or
  ``NaN``/``Infinity`` with an optional sign, after trimming spaces;
* the value ``-1`` of an id or price marks a failed conversion, so a real
  ``-1`` is treated as invalid too;
* an address key is the base-256 weighting of the dotted parts of the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits; \z (not $) so a trailing newline fails.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"

# Decimal or exponent number with an optional sign and d/f type suffix.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?\z"

# A plain dotted quad of 1-3 digit parts, the usual address form.
DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# Characters up to U+0020 (space, tab and the other control characters), the
# set a JVM String.trim() removes from both ends.
_LOW_CHARS = r"[\x00-\x20]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_low_chars(c: str | Column) -> Column:
    """Remove every character up to U+0020 from both ends of a string.

    Spark's ``trim`` removes only spaces, so tabs and other control characters
    need this regular-expression form.
    """
    return F.regexp_replace(col_of(c), rf"^{_LOW_CHARS}+|{_LOW_CHARS}+$", "")


def split_fields(line: str | Column, sep: str = ";") -> Column:
    """Split a line on ``sep`` after removing trailing separators.

    An empty line gives one empty part; parts in the middle stay, even when
    empty.  ``sep`` must be a single literal character.
    """
    esc = "\\" + sep
    return F.split(F.regexp_replace(col_of(line), esc + r"+\z", ""), esc, -1)


def field(parts: str | Column, position: int) -> Column:
    """1-based field of a split array, NULL when the line is shorter."""
    return F.get(col_of(parts), position - 1)


def parse_long(text: str | Column, sentinel_is_null: bool = True) -> Column:
    """A 64-bit integer from an optional sign and ASCII digits, else NULL.

    Leading or trailing spaces, decimals, exponents, non-ASCII digits and
    values out of range all give NULL.  ``-1`` gives NULL as well, since the
    value doubles as the failure marker of the feed's readers.
    """
    t = col_of(text)
    value = F.when(t.rlike(SIGNED_DIGITS), t.try_cast("bigint"))
    if sentinel_is_null:
        value = F.nullif(value, F.lit(-1).cast("bigint"))
    return value


def parse_price(text: str | Column) -> Column:
    """A double from price text, else NULL; ``-1`` in any spelling is NULL.

    Spaces are trimmed from both ends.  Accepted: ``12``, ``12.5``, ``.5``,
    ``12.``, ``1e3``, ``1.5d``, ``2f``, ``NaN``, ``-Infinity``.  Rejected:
    decimal commas, words, empty text and hexadecimal forms.
    """
    t = F.trim(col_of(text))
    # The common decimal form first: one pattern test, then a cast that also
    # understands the d/f suffix.  NaN and Infinity are plain text compares.
    value = (
        F.when(t.rlike(DECIMAL_NUMBER), t.try_cast("double"))
        .when(t.isin("NaN", "+NaN", "-NaN"), F.lit(float("nan")))
        .when(t.isin("Infinity", "+Infinity"), F.lit(float("inf")))
        .when(t == "-Infinity", F.lit(float("-inf")))
    )
    return F.nullif(value, F.lit(-1.0))


def address_key(text: str | Column) -> Column:
    """Numeric key of a dotted address text, NULL when a part is not an integer.

    The text is split on ``.`` with trailing empty parts dropped.  Every part
    must be an optional sign then ASCII digits within 32-bit range.  Part ``i``
    (0-based) contributes ``trunc(part * 256^(3-i))``: parts 0-3 are shifted
    left, later parts are divided and truncated toward zero, so ``10.1`` is
    ``10.1.0.0`` and ``1.2.3.256`` carries into the third octet.  Empty text is
    NULL; text of only dots is 0.
    """
    t = col_of(text)
    stripped = F.regexp_replace(t, r"\.+\z", "")
    parts = F.split(stripped, r"\.", -1)
    valid = F.forall(parts, lambda p: p.rlike(SIGNED_DIGITS) & p.try_cast("int").isNotNull())

    def weigh(p: Column, i: Column) -> Column:
        # Powers of 256 are powers of two, so the product is exact in double
        # arithmetic and the cast back to an integer truncates toward zero.
        return (p.try_cast("bigint") * F.pow(F.lit(256.0), F.lit(3) - i)).cast("bigint")

    total = F.aggregate(F.transform(parts, weigh), F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    # Plain dotted quads skip the array lambdas, which Spark evaluates outside
    # generated code; every part is a small integer, so the sum is direct.
    quad = F.split(t, r"\.", 4)
    quad_key = (
        F.get(quad, 0).cast("bigint") * 16777216
        + F.get(quad, 1).cast("bigint") * 65536
        + F.get(quad, 2).cast("bigint") * 256
        + F.get(quad, 3).cast("bigint")
    )
    return (
        F.when(t.rlike(DOTTED_QUAD), quad_key)
        .when(t.isNull() | (t == ""), F.lit(None).cast("bigint"))
        .when(stripped == "", F.lit(0).cast("bigint"))
        .when(valid, total)
    )


def event_time(date_text: Column) -> Column:
    """Event wall-clock time (TIMESTAMP_NTZ) from ``YYYY-MM-DD HH:MM:SS`` or
    ``YYYY-MM-DDTHH:MM:SSZ`` text, NULL for other spellings and for impossible dates."""
    plain = F.regexp_replace(date_text, r"^(\S{10})T(\S{8})Z\z", "$1 $2")
    return F.when(
        plain.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        plain.try_cast("timestamp_ntz"),
    )


def wall_clock_hour(wall: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its hour, with no time-zone conversion."""
    return F.make_timestamp_ntz(F.year(wall), F.month(wall), F.dayofmonth(wall), F.hour(wall), F.lit(0), F.lit(0))
