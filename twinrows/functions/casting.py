"""Conversion of a target column to the source column's type.

Text converts only when, after removing surrounding blanks, it reads as a value
of the goal type: a number such as ``1234.50`` or ``1.5E3``, a ``YYYY-MM-DD``
date, a ``YYYY-MM-DD HH:MM:SS`` timestamp. Anything else (``N/A``,
``1,234.50``, ``05/03/1990``) becomes NULL, never an error, so a single bad cell
cannot stop a whole load. The patterns are checked with JVM-side regular
expressions before ``try_cast``, which would otherwise accept looser spellings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted spellings, anchored: a decimal number with optional exponent, an
# integer, an ISO date and an ISO date-time with optional fraction of a second.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$"

_NUMERIC = (T.DoubleType, T.FloatType, T.DecimalType)
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def convert(col: Column, source_type: T.DataType, goal_type: T.DataType) -> Column:
    """``col`` (of ``source_type``) converted to ``goal_type``; failures give NULL."""
    if source_type == goal_type:
        return col
    if isinstance(source_type, T.StringType):
        trimmed = F.trim(col)
        guard = _guard_for(goal_type)
        converted = trimmed.try_cast(goal_type)
        if guard is None:
            return converted
        return F.when(trimmed.rlike(guard), converted)
    if isinstance(goal_type, T.StringType):
        return col.cast("string")
    return col.try_cast(goal_type)


def _guard_for(goal_type: T.DataType) -> str | None:
    if isinstance(goal_type, _NUMERIC):
        return NUMBER_PATTERN
    if isinstance(goal_type, _INTEGRAL):
        return INTEGER_PATTERN
    if isinstance(goal_type, T.DateType):
        return DATE_PATTERN
    if isinstance(goal_type, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP_PATTERN
    return None


def raw_text(col: Column, dtype: T.DataType) -> Column:
    """The stored value as text, blanks kept; used to quarantine failed cells."""
    if isinstance(dtype, T.StringType):
        return col
    return col.cast("string")
