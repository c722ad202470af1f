"""Column expressions shared by the jobs. All stay JVM-side (no Python UDFs)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SNOW, UNKNOWN, NOSNOW = 1, 0, -1

# Sensing start stamp in a scene file name: underscore, 8 digits, T, 6 digits, underscore.
STAMP_PATTERN = r"_(\d{8}T\d{6})_"
STAMP_FORMAT = "yyyyMMdd'T'HHmmss"
MAX_DATE_FORMAT = "yyyyMMdd'T'HHmm"
# Completion of a short max date to the last minute it stands for.
MAX_DATE_COMPLETION = "T2359"


def flag_set(band: Column) -> Column:
    """A flag band is set when its value is greater than 1; null or NaN is not set."""
    return F.coalesce((band > F.lit(1.0)) & ~F.isnan(band), F.lit(False))


def classify_bands(
    cloud: Column,
    snow: Column,
    red: Column,
    cloud_buffer: Column,
    invalid: Column,
    nan_is_null: bool = False,
) -> Column:
    """Three-value pixel class: snow beats everything, then unknown, else no snow.

    Unknown means cloud, cloud buffer or invalid is set, or red is masked
    (null). A NaN red is a value, not a mask, unless `nan_is_null`.
    """
    red_missing = red.isNull()
    if nan_is_null:
        red_missing = red_missing | F.isnan(red)
    return (
        F.when(flag_set(snow), F.lit(SNOW))
        .when(flag_set(cloud) | flag_set(cloud_buffer) | flag_set(invalid) | red_missing, F.lit(UNKNOWN))
        .otherwise(F.lit(NOSNOW))
        .cast("tinyint")
    )


def file_stamp(path: Column) -> Column:
    """First sensing stamp in a path, without underscores; null if none."""
    s = F.regexp_extract(path, STAMP_PATTERN, 1)
    return F.when(s != F.lit(""), s)


def epoch_seconds(ts: Column) -> Column:
    """Epoch seconds (DOUBLE) of a TIMESTAMP or TIMESTAMP_NTZ read as UTC."""
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1e6)


def parse_epoch(s: Column, fmt: str) -> Column:
    """Parse `s` with `fmt` as UTC to epoch seconds; null when not a real date and time."""
    return F.unix_micros(F.try_to_timestamp(s, F.lit(fmt))) / F.lit(1e6)


def stamp_epoch(stamp: Column) -> Column:
    return parse_epoch(stamp, STAMP_FORMAT)


def scene_id_of(path: Column) -> Column:
    """File name without folder and a trailing '.nc'."""
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(name, r"\.nc$", "")


def complete_max_date_column(s: Column) -> Column:
    """Pad YYYYMMDD[T[hh[m[m]]]] to YYYYMMDDThhmm with the tail of 'T2359'.

    Lengths other than 8 to 13 raise an error.
    """
    n = F.length(s)
    completed = F.concat(s, F.substr(F.lit(MAX_DATE_COMPLETION), n - F.lit(7)))
    return F.when((n >= 8) & (n <= 13), completed).otherwise(
        F.raise_error(F.concat(F.lit("max date must have 8 to 13 characters: "), s))
    )


def max_date_epoch(completed: Column) -> Column:
    return parse_epoch(completed, MAX_DATE_FORMAT)


def complete_max_date_string(s: str) -> str:
    """Python twin of `complete_max_date_column` for a run parameter."""
    if not 8 <= len(s) <= 13:
        raise ValueError(f"max date must have 8 to 13 characters: {s!r}")
    return s + MAX_DATE_COMPLETION[len(s) - 8 :]


def max_date_to_epoch(s: str | None) -> float | None:
    """Epoch seconds of the last minute a max-date parameter stands for (None stays None)."""
    if s is None:
        return None
    completed = complete_max_date_string(s)
    try:
        t = _dt.datetime.strptime(completed, "%Y%m%dT%H%M")
    except ValueError:
        raise ValueError(f"max date is not a real date and time: {s!r}") from None
    return t.replace(tzinfo=_dt.timezone.utc).timestamp()


def round6(c: Column) -> Column:
    return F.round(c, 6)
