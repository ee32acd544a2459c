"""Date and time expressions: vendor epoch dates, ISO text and run-key dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedkeeper.functions.text import blank_to_null

# The forms of date text accepted besides vendor epoch dates.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
EPOCH_MARK = "/Date("
LAST_EPOCH_MS = 9_223_372_036_854_775  # the last millisecond a timestamp can hold
EPOCH_DIGITS = r"\(([0-9]+)\)"


def epoch_date_decode(c: Column) -> Column:
    """``/Date(<ms>)/`` as a timestamp without zone; null for any other form.

    Only a parenthesis directly around digits counts, so negative epochs and
    forms with an offset (``/Date(ms+0530)/``) stay undecoded.  The value is
    added to the epoch as an interval, so the session time zone plays no part.
    Values beyond the last timestamp decode to null.
    """
    digits = F.regexp_replace(F.regexp_extract(c, EPOCH_DIGITS, 1), "^0+(?=.)", "")
    millis = F.when(F.length(digits) <= len(str(LAST_EPOCH_MS)), digits.try_cast("bigint"))
    days = F.floor(millis / F.lit(86_400_000)).cast("int")
    seconds = (millis % F.lit(86_400_000)).cast("decimal(18,0)") / F.lit(1000)
    return F.when(c.contains(EPOCH_MARK) & (millis <= LAST_EPOCH_MS),
                  F.expr("timestamp_ntz'1970-01-01 00:00:00'")
                  + F.make_dt_interval(days, F.lit(0), F.lit(0), seconds))


def iso_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd``, ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` as a timestamp."""
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("timestamp_ntz"))


def coerce_timestamp(c: Column) -> Column:
    """Epoch date if it decodes, else ISO text after blanks are nulled, else null."""
    return F.coalesce(epoch_date_decode(c), iso_timestamp(blank_to_null(c)))


def date_text(c: Column) -> Column:
    """A date as ``ddMMyyyy`` text, the vendor's request format."""
    return F.date_format(c, "ddMMyyyy")


def timestamp_literal(value) -> Column:
    """A timestamp without zone from a Python datetime, independent of the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
