"""Text rendering and row fingerprints used by reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker written in place of NULL inside a fingerprinted row.
NULL_MARKER = "__NULL__"
# Separator between the rendered columns of a fingerprinted row.
FIELD_SEPARATOR = "|"
# Timestamp layout inside a fingerprinted row.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def render_text(c: Column, dtype: T.DataType) -> Column:
    """Render one value as text the same way on both sides of a comparison.

    Integers and scale-0 decimals print as plain digits, timestamps with six
    fraction digits, strings unchanged.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    if isinstance(dtype, T.DecimalType) and dtype.scale == 0:
        return c.cast(T.DecimalType(38, 0)).cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Doubles would print in scientific notation; a fixed decimal keeps both sides equal.
        return c.cast(T.DecimalType(38, 9)).cast("string")
    return c.cast("string")


def fingerprint(df: DataFrame, columns: list[str], length_prefixed: bool = False, empty_as_null: bool = False) -> Column:
    """MD5 hex of the columns rendered as text, joined by '|', NULL as '__NULL__'.

    The plain form cannot tell a value holding '|' or equal to '__NULL__' from
    the separator or a NULL. ``length_prefixed`` writes each value as
    '<characters>:<text>' (NULL as '-1:'), which is unambiguous but gives other
    hashes. ``empty_as_null`` treats '' like NULL, for stores that keep no
    empty strings.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in columns:
        text = render_text(F.col(c), types[c])
        if empty_as_null:
            text = blank_to_null(text)
        if length_prefixed:
            parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-1:")))
        else:
            parts.append(F.coalesce(text, F.lit(NULL_MARKER)))
    return F.md5(F.concat_ws(FIELD_SEPARATOR, *parts))


def blank_to_null(c: Column) -> Column:
    """'' becomes NULL; other values are unchanged."""
    return F.when(c == "", F.lit(None)).otherwise(c)


def normalized_id(c: Column) -> Column:
    """Identifier as users type it: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))
