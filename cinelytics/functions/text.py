"""Column expressions over titles, genre lists, tags and report lines."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Genre list of a movie without any genre.
NO_GENRES = "(no genres listed)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- genres


def genre_contains(genres: Column | str, typed: str | Column) -> Column:
    """Case-insensitive literal substring test of a genre list.

    The typed text is neither trimmed nor treated as a pattern: 'fi' matches
    Sci-Fi and Film-Noir, and '%' or '_' are ordinary characters.
    """
    needle = F.lit(typed) if isinstance(typed, str) else typed
    return F.contains(F.lower(_col(genres)), F.lower(needle))


def genre_names(genres: Column | str) -> Column:
    """The distinct, non-empty names of a '|'-separated genre list, as an array.

    Names are compared exactly; '(no genres listed)' is one name.
    """
    parts = F.split(_col(genres), r"\|", -1)
    return F.array_distinct(F.filter(parts, lambda g: g != F.lit("")))


# ---------------------------------------------------------------- titles


def release_year(title: Column | str) -> Column:
    """Year of a final '(YYYY)' in a title after trailing blanks, else null."""
    y = F.regexp_extract(F.rtrim(_col(title)), r"\(([0-9]{4})\)$", 1)
    return F.when(y != "", y.cast("int"))


def has_year_suffix(title: Column | str) -> Column:
    """True if the title, trailing blanks removed, ends in ' (YYYY)'."""
    return F.rtrim(_col(title)).rlike(r" \([0-9]{4}\)$")


# ---------------------------------------------------------------- tags


def _normalize_tag_text(s: str | None) -> str | None:
    if s is None:
        return None
    t = " ".join(unicodedata.normalize("NFC", s).split()).lower()
    return t or None


def normalize_tag_series(tags: pd.Series) -> pd.Series:
    """The normalization of :func:`normalize_tag` for pandas code inside tasks; works once per distinct text."""
    codes, texts = pd.factorize(tags)
    # Nulls have code -1, the last item.
    done = np.array([*map(_normalize_tag_text, texts), None], dtype=object)
    return pd.Series(done[codes], index=tags.index, dtype=object)


@pandas_udf(T.StringType())
def normalize_tag(tags: pd.Series) -> pd.Series:
    """Unicode NFC, white space trimmed and collapsed to one blank, lower case.

    Null or empty results are null. Spark has no Unicode normalization
    function, so this one step runs as an Arrow-batched pandas UDF.
    """
    return normalize_tag_series(tags)


def is_blank_tag(tag: Column | str) -> Column:
    """True when a tag is null or holds only (Unicode) white space."""
    c = _col(tag)
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == "")


# ---------------------------------------------------------------- report text


def float32_text(x: Column | str) -> Column:
    """A double rounded to a 32-bit float and printed as its shortest decimal.

    This is how the reports print averages: 13/3 gives '4.3333335', 3.5 gives
    '3.5', 4 gives '4.0'.
    """
    return _col(x).cast("float").cast("string")


def ranking_line(title: Column | str, count: Column | str, avg: Column | str) -> Column:
    """'(title,(count,avg))' with no escaping."""
    return F.concat(
        F.lit("("), _col(title), F.lit(",("), _col(count).cast("string"),
        F.lit(","), float32_text(avg), F.lit("))"),
    )


def activity_line(date_text: Column | str, title: Column | str, value: Column | str) -> Column:
    """'(date,(title,value))'; a null value prints as 'null'."""
    return F.concat(
        F.lit("("), _col(date_text), F.lit(",("), _col(title), F.lit(","),
        F.coalesce(_col(value), F.lit("null")), F.lit("))"),
    )


def trend_line(year: Column | str, count: Column | str) -> Column:
    """'(year,count)'."""
    return F.concat(F.lit("("), _col(year).cast("string"), F.lit(","),
                    _col(count).cast("string"), F.lit(")"))
