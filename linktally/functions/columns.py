"""Column expressions shared across jobs: story validation, UTC time, title tokenization and score bands."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    cos,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_replace,
    sin,
    split,
    timestamp_add,
    to_timestamp_ntz,
    unix_seconds,
    when,
    year,
)

# Placeholder for out-of-vocabulary words, authors and domains.
UNKNOWN = "[UNK]"

# Unicode's White_Space characters, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Inclusive upper bound of each score band. Scores above the last bound are viral.
SCORE_BANDS = {"low": 5, "medium": 15, "high": 50, "very_high": 150}

TIME_FEATURE_COUNT = 5


def is_valid_story() -> Column:
    """Match live stories with a title, a URL and a score of at least 1. Empty strings and null ``dead`` pass."""
    is_alive = isnull("dead") | ~col("dead")
    return (
        (col("type") == "story")
        & isnotnull("title")
        & isnotnull("url")
        & (col("score") >= 1)
        & is_alive
    )


def to_utc_ntz(time: Column | str) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC, so its calendar fields are independent of the session time zone."""
    return timestamp_add(
        "SECOND", unix_seconds(time), to_timestamp_ntz(lit("1970-01-01"))
    )


def time_features(time: Column | str, truncate: bool = False) -> Column:
    """Build the score model's five time features: years since 2000, then cosine and sine of the weekday and hour.

    Monday is weekday 0, and a null timestamp returns null. ``truncate`` drops the fractional parts, for models
    trained on integer inputs.
    """
    utc_time = to_utc_ntz(time)
    weekday = F.weekday(utc_time) * (2 * math.pi / 7)
    hour = F.hour(utc_time) * (2 * math.pi / 24)
    features = array(
        year(utc_time) - 2000.0, cos(weekday), sin(weekday), cos(hour), sin(hour)
    )
    if truncate:
        features = features.cast("array<int>").cast("array<double>")
    return when(isnotnull(time), features)


def tokenize_title(title: Column | str) -> Column:
    """Tokenize a title for the score model: lowercase it, keep only a-z, 0-9 and spaces, and split on spaces.

    Words separated by a hyphen or tab are merged: ``Up-to-date C++`` becomes ``uptodate`` and ``c``.
    """
    # Java matches explicitly listed characters with a bit set, several times faster than the ranges a-z and 0-9.
    normalized = regexp_replace(
        lower(title), f"[^{string.ascii_lowercase}{string.digits} ]+", ""
    )
    return array_remove(split(normalized, " "), "")


def score_category(score: Column) -> Column:
    """Map a score to its band name."""
    bands = [
        when(score <= upper_bound, name) for name, upper_bound in SCORE_BANDS.items()
    ]
    return coalesce(*bands, when(isnotnull(score), "viral"))


# DuckDB SQL equivalents of the definitions above. Braces mark template placeholders.

IS_VALID_STORY_SQL = "type = 'story' AND title IS NOT NULL AND url IS NOT NULL AND score >= 1 AND dead IS NOT TRUE"
VALID_STORIES_SQL = f"(SELECT * FROM site_items WHERE {IS_VALID_STORY_SQL})"
SCORE_MEANS_SQL = "avg(score) AS avg_score, avg(log10(score)) AS avg_log_10_score"
WHITESPACE_SQL = r"[\pZ\t-\r\x1c-\x1f\x85]"
TRIMMED_SQL = (
    f"regexp_replace({{text}}, '^{WHITESPACE_SQL}+|{WHITESPACE_SQL}+$', '', 'g')"
)
UTC_TIME_SQL = "make_timestamp(epoch_us(time))"
TIME_FEATURES_SQL = """[year({time}) - 2000,
    cos(2 * pi() * (isodow({time}) - 1) / 7), sin(2 * pi() * (isodow({time}) - 1) / 7),
    cos(2 * pi() * hour({time}) / 24), sin(2 * pi() * hour({time}) / 24)]"""
TITLE_WORDS_SQL = (
    "regexp_extract_all(regexp_replace(lower(title), '[^a-z0-9 ]', '', 'g'), '[^ ]+')"
)
SCORE_CATEGORY_SQL = """CASE WHEN score > 150 THEN 'viral' WHEN score > 50 THEN 'very_high' WHEN score > 15 THEN 'high'
    WHEN score > 5 THEN 'medium' ELSE 'low' END"""
