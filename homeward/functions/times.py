"""Helpers for ``timestamp_ntz`` columns. All expressions are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    day,
    extract,
    lit,
    make_dt_interval,
    make_timestamp_ntz,
    regexp_extract,
    regexp_replace,
    upper,
    when,
    year,
)

from homeward.errors import InputError
from homeward.functions.numbers import indicator
from homeward.functions.text import SPACE

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"
SATURDAY = 5
SUMMER_MONTHS = (6, 7, 8)
HOLIDAY_MONTHS = (11, 12)

# Matches years 1678 to 2261; others are treated as typos. This range also caps every daily table at 213,301 rows.
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIMESTAMP_PATTERN = rf"^{SPACE}*+({_YEAR_PATTERN}-\d\d-\d\d \d\d:\d\d:\d\d){SPACE}*+\z"

# Maps each format field to its timestamp component and the regex that matches it.
_FORMAT_FIELDS = {
    "yyyy": ("year", _YEAR_PATTERN),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "hh": ("hour", "0[1-9]|1[0-2]"),
    "h": ("hour", "0?[1-9]|1[0-2]"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
    "SSS": ("fraction", r"\d{3}"),
    "SSSSSS": ("fraction", r"\d{6}"),
    "a": ("half", "[AP]M"),
}
_FORMAT_TOKEN = re.compile(
    r"'(?P<quoted>[^']*)'|(?P<field>([A-SU-Za-z])\3*)|.", re.DOTALL
)


def parse_timestamp(
    text: Column, formats: Sequence[str] = (STANDARD_FORMAT,)
) -> Column:
    """Parse a timestamp using the first of ``formats`` that fully matches, ignoring surrounding whitespace.

    Formats support ``yyyy``, ``MM``, ``dd``, ``HH``, ``hh`` with ``a`` for AM/PM, ``mm``, ``ss`` and ``SSS``;
    ``M``, ``d``, ``H`` and ``h`` also accept a single digit. ``T``, punctuation and 'quoted' text are case-insensitive
    literals. Unmatched strings and invalid dates return null.
    """
    return coalesce(*(_parse_format(text, time_format) for time_format in formats))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``. Return null if either is null or ``end < start``."""
    return when(end >= start, extract(lit("DAY"), end - start).cast("long"))


def start_of_hour(time: Column) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert it through the session time zone."""
    return make_timestamp_ntz(
        year(time), F.month(time), day(time), F.hour(time), lit(0), lit(0)
    )


def calendar_parts(time: Column, prefix: str) -> dict[str, Column]:
    """Extract year, month, day, weekday (Monday is 0) and a weekend flag, which is false for a null timestamp."""
    weekday = F.weekday(time)
    return {
        f"{prefix}_year": year(time),
        f"{prefix}_month": F.month(time),
        f"{prefix}_day": day(time),
        f"{prefix}_dayofweek": weekday,
        f"{prefix}_is_weekend": coalesce(weekday >= SATURDAY, lit(False)),
    }


def season_flags(month: Column) -> dict[str, Column]:
    """Return 1/0 flags for summer and the holiday season. Both are 0 for a null month."""
    return {
        "is_summer": indicator(month.isin(*SUMMER_MONTHS)),
        "is_holiday_season": indicator(month.isin(*HOLIDAY_MONTHS)),
    }


def _parse_format(text: Column, time_format: str) -> Column:
    """Parse one format by reordering its fields and casting, since Spark's parser uses the session time zone."""
    if time_format == STANDARD_FORMAT:
        return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    pattern, groups = _format_pattern(time_format)
    time_parts = [
        f"${{{group}}}" if group in groups else "00"
        for group in ("hour", "minute", "second", "fraction")
    ]
    normalized = regexp_replace(
        text, pattern, "${year}-${month}-${day} " + "{}:{}:{}.{}".format(*time_parts)
    )
    timestamp = normalized.try_cast("timestamp_ntz")
    if "half" in groups:
        hour, am_pm = (
            regexp_extract(text, pattern, groups.index(group) + 1)
            for group in ("hour", "half")
        )
        timestamp += make_dt_interval(
            hours=12 * (indicator(upper(am_pm) == "PM") - indicator(hour == "12"))
        )
    return when(text.rlike(pattern), timestamp)


def _format_pattern(time_format: str) -> tuple[str, list[str]]:
    """Return a regex with one named group per format field, along with the group names in order."""
    pattern, fields = "", []
    for token in _FORMAT_TOKEN.finditer(time_format):
        if not token["field"]:
            pattern += re.escape(token["quoted"] or token[0][0])
        elif token["field"] in _FORMAT_FIELDS:
            fields.append(token["field"])
            pattern += "(?<{}>{})".format(*_FORMAT_FIELDS[token["field"]])
        else:
            raise InputError(
                f"the time format {time_format!r} has the unknown field {token['field']}"
            )
    groups = [_FORMAT_FIELDS[name][0] for name in fields]
    if len(set(groups)) < len(groups) or not {"year", "month", "day"} <= set(groups):
        raise InputError(
            f"the time format {time_format!r} needs a year, a month and a day, and no field twice"
        )
    if ("a" in fields) != ("h" in fields or "hh" in fields):
        raise InputError(
            f"the time format {time_format!r} must have both a 12-hour field and a, or neither"
        )
    return rf"(?i)^{SPACE}*+{pattern}{SPACE}*+\z", groups
