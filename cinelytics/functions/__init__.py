"""Column expressions shared by every report: ratings, time and text."""

from cinelytics.functions.ratings import is_valid_rating, rating_value, strip_blanks
from cinelytics.functions.text import (
    NO_GENRES,
    activity_line,
    float32_text,
    genre_contains,
    genre_names,
    has_year_suffix,
    is_blank_tag,
    normalize_tag,
    ranking_line,
    release_year,
    trend_line,
)
from cinelytics.functions.time import (
    delay_seconds,
    instant,
    local_date,
    month_of,
    report_date_text,
    utc_date,
    utc_wall_time,
    wall_time,
    year_of,
)

__all__ = [
    "NO_GENRES", "activity_line", "delay_seconds", "float32_text", "genre_contains",
    "genre_names", "has_year_suffix", "instant", "is_blank_tag", "is_valid_rating",
    "local_date", "month_of", "normalize_tag", "ranking_line", "rating_value",
    "release_year", "report_date_text", "strip_blanks", "trend_line", "utc_date",
    "utc_wall_time", "wall_time", "year_of",
]
