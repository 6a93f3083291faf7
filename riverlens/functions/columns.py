"""Scalar column expressions: rounding, calendar parts, labels and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight measured parameters, in the catalog's selection order.
PARAMETERS = (
    "tds",
    "nitrate",
    "oxygen",
    "ph",
    "turbidity",
    "flow",
    "conductivity",
    "water_temp",
)

# Parameters that enter the water quality index (the catalog rows with a weight).
INDEX_PARAMETERS = ("tds", "nitrate", "oxygen", "ph", "turbidity")

# Days from 0001-01-01 (day 1) to 1970-01-01: the proleptic Gregorian ordinal offset.
ORDINAL_OF_EPOCH = 719163

# Two-sided 95% normal quantile used by the confidence bands and trend verdicts.
Z_975 = 1.959964


def missing_as_null(c: Column) -> Column:
    """NaN, which older loads wrote for missing values, becomes NULL."""
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, dp: int = 2) -> Column:
    """Scale, round half to even, unscale; adding 0.0 clears negative zero."""
    scale = float(10**dp)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_index(ts: Column) -> Column:
    """Months since year 0: year * 12 + month - 1, so consecutive months differ by 1."""
    return F.year(ts) * 12 + F.month(ts) - 1


def month_end_of_index(idx: Column) -> Column:
    """Last day of the month with the given month index."""
    return F.last_day(F.make_date(F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1)))


def season(ts: Column) -> Column:
    """Meteorological season of the month; NULL when the time is NULL."""
    m = F.month(ts)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isNotNull(), F.lit("Fall"))
    )


def month_name(month: Column) -> Column:
    """English month abbreviation (Jan..Dec) of a month number."""
    return F.date_format(F.make_date(F.lit(2000), month.cast("int"), F.lit(1)), "MMM")


def month_label(d: Column) -> Column:
    """'Jan 2020' style label of a date."""
    return F.date_format(d, "MMM yyyy")


def site_label(site_id: Column, site_name: Column) -> Column:
    """Site id, ' - ', site name; NULL when the name is NULL (concat keeps NULLs)."""
    return F.concat(site_id.cast("string"), F.lit(" - "), site_name)


def date_ordinal(d: Column) -> Column:
    """Day number of a date with 0001-01-01 as day 1."""
    return F.unix_date(d) + F.lit(ORDINAL_OF_EPOCH)


def parse_decimal(text: Column) -> Column:
    """The number in a trimmed cell, or NULL for tokens, text and empty cells."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), t.try_cast("double"))


def parse_sample_time(text: Column) -> Column:
    """Parse a delivered sample date in one of the four delivery formats.

    Accepted: M/D/YYYY, YYYY-MM-DD, M/D/YYYY H:MM and YYYY-MM-DD HH:MM:SS.
    Anything else, including impossible dates such as 31/02/2026, gives NULL.
    """
    t = F.trim(text)
    us = F.regexp_extract(t, r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}))?$", 0) != ""
    iso = F.regexp_extract(t, r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$", 0) != ""

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i)

    us_pat = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2}))?$"
    iso_pat = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):(\d{2}))?$"

    def num(c: Column) -> Column:
        return F.when(c == "", F.lit(0)).otherwise(c.cast("int"))

    us_ts = F.try_make_timestamp_ntz(
        num(part(us_pat, 3)), num(part(us_pat, 1)), num(part(us_pat, 2)),
        num(part(us_pat, 4)), num(part(us_pat, 5)), F.lit(0).cast("decimal(16,6)"),
    )
    iso_ts = F.try_make_timestamp_ntz(
        num(part(iso_pat, 1)), num(part(iso_pat, 2)), num(part(iso_pat, 3)),
        num(part(iso_pat, 4)), num(part(iso_pat, 5)), num(part(iso_pat, 6)).cast("decimal(16,6)"),
    )
    valid_clock = F.coalesce(num(part(us_pat, 4)), F.lit(0)) < 24
    return F.when(us & valid_clock, us_ts).when(iso, iso_ts)
