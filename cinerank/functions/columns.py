"""Column expressions used by ingest, scoring and audits.

Every helper returns a ``Column`` made of built-in functions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV dialect of the landed files: comma separator, double-quote quoting, a doubled quote inside
# quotes stands for one quote, blanks are kept, and extra fields are ignored.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

# An integer written as an optional sign and ASCII digits, nothing else (\z: no trailing newline).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number with an optional exponent; excludes NaN, Infinity and hex forms.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


# The first four CSV fields of a line, each with the comma after it. A quote that is never closed
# takes in the rest of the line.
FIRST_FIELDS_PATTERN = r'^(?:(?:"(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)(?:,|\z)){0,4}'
# The CSV parser refuses lines of more than 20,480 fields; a line this short cannot have as many.
SURELY_FEW_FIELDS = 20_000


def csv_fields(line: Column | str, names: list[str]) -> Column:
    """Split a CSV line into a struct of string fields named ``names``.

    Missing or empty fields are null; quotes are removed and doubled quotes undone. At most four
    fields can be named; a long line is cut behind them, so junk of any length parses.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    text = F.col(line) if isinstance(line, str) else line
    cut = F.when(F.length(text) > SURELY_FEW_FIELDS, F.regexp_extract(text, FIRST_FIELDS_PATTERN, 0)).otherwise(text)
    return F.from_csv(cut, schema, CSV_OPTIONS)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is an optional sign followed by ASCII digits only."""
    return F.coalesce(text.rlike(INTEGER_PATTERN), F.lit(False))


def int32_of(text: Column) -> Column:
    """The INT value of an integer text, null when not an integer or outside 32-bit range."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def int64_of(text: Column) -> Column:
    """The BIGINT value of an integer text, null when not an integer or outside 64-bit range."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def finite_double_of(text: Column) -> Column:
    """The DOUBLE value of a plain decimal text, null when unparsable, NaN or infinite."""
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False)) & finite, value)


def dot(left: Column, right: Column) -> Column:
    """Dot product of two numeric arrays as DOUBLE, summed from 0.0 (never -0.0 for no terms)."""
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def split_bucket(user_id: Column, movie_id: Column, seed: int = 0) -> Column:
    """Bucket 0..9 of a rating key: the first 8 hex digits of md5('<seed>:<user>:<movie>') mod 10.

    It depends only on the key, so the split never changes with order or partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), user_id.cast("string"), movie_id.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % 10


def rating_key(user_id: Column, movie_id: Column) -> Column:
    """Two-part text key of a rating, e.g. '12:7'; (1, 11) and (11, 1) never collide."""
    return F.concat_ws(":", user_id.cast("string"), movie_id.cast("string"))


def legacy_rating_key(user_id: Column, movie_id: Column) -> Column:
    """The old single-text key: both ids run together with no separator, so '1'+'11' == '11'+'1'."""
    return F.concat(user_id.cast("string"), movie_id.cast("string"))


def comma_piece(line: Column, index: int) -> Column:
    """The ``index``-th (0-based) piece of ``line`` split at every comma, quotes ignored.

    Null when the line has fewer pieces; an empty piece is ''.
    """
    return F.try_element_at(F.split(line, ",", -1), F.lit(index + 1))
