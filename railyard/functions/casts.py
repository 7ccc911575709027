"""Text-to-number and text-to-flag conversions used by ingest, loader and models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railyard.schema import NULL_TEXT

# An integer is ASCII digits with an optional sign; the ingest also allows
# surrounding white space, the loader does not.
INTEGER = r"\A[+-]?[0-9]+\z"
_SPACED_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
# The years 1 to 9999 in epoch milliseconds; Spark has no timestamps outside them.
_FIRST_MS, _LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def integer_or_null(c: Column, allow_space: bool = False) -> Column:
    """The integer written in ``c``, or NULL when ``c`` is not an integer.

    Values beyond the 64-bit range are NULL as well.
    """
    pattern = _SPACED_INTEGER if allow_space else INTEGER
    return F.when(c.rlike(pattern), F.trim(c).try_cast("long"))


def int_or_zero(c: Column) -> Column:
    """Ingest rule for optional numbers: '' or NULL is 0, otherwise an integer.

    Any other text gives NULL, which the ingest treats as a reject.
    """
    return F.when(c.isNull() | (c == F.lit("")), F.lit(0).cast("long")).otherwise(
        integer_or_null(c, allow_space=True)
    )


def strict_int(c: Column) -> Column:
    """Ingest rule for required numbers: an integer, NULL (a reject) otherwise."""
    return integer_or_null(c, allow_space=True)


def text_or_none(c: Column, null_text: str = NULL_TEXT) -> Column:
    """Ingest rule for text: the text itself, with NULL written as ``null_text``."""
    return F.coalesce(c, F.lit(null_text))


def blank_to_null(c: Column) -> Column:
    """Exact empty strings become NULL; nothing is trimmed."""
    return F.nullif(c, F.lit(""))


def parse_flag(c: Column) -> Column:
    """'true' or 'false' in any case as a boolean; anything else is NULL."""
    lowered = F.lower(c)
    return F.when(lowered == "true", F.lit(True)).when(lowered == "false", F.lit(False))


def div_truncate(c: Column, divisor: int) -> Column:
    """Integral division truncating toward zero, as SQL ``div`` does."""
    # Exact decimal division; the cast to long truncates toward zero.
    return (c.cast("decimal(20,0)") / F.lit(divisor)).cast("long")


def ms_in_range(ms: Column) -> Column:
    """``ms`` if it lies in the years 1 to 9999, else NULL."""
    ms = ms.cast("long")
    return F.when(ms.between(_FIRST_MS, _LAST_MS), ms)


def epoch_ms_to_timestamp(c: Column) -> Column:
    """Epoch milliseconds as a UTC instant in whole seconds (fraction dropped).

    0 gives 1970-01-01 00:00:00; NULL and times outside the years 1 to 9999 give NULL.
    """
    return F.timestamp_seconds(div_truncate(ms_in_range(c), 1000))
