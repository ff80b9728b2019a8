"""Column expressions over rating text.

Ratings arrive as text typed by users or senders. Every report that uses a
rating value goes through :func:`rating_value`, so the notion of a usable
rating is defined once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number without sign or exponent: digits, optionally a point and more digits.
DECIMAL_TEXT = r"^[0-9]+(\.[0-9]+)?$"

# Lowest and highest star values a rating may carry.
MIN_STARS = 0.5
MAX_STARS = 5.0

# Usable rating texts: surrounding blanks, then a decimal number without sign
# or exponent whose value is a multiple of 0.5 from 0.5 to 5.0 (leading and
# trailing zeros allowed). Group 1 is the number.
USABLE_RATING_TEXT = r"^\s*(0*[1-4](?:\.(?:0+|50*))?|0+\.50*|0*5(?:\.0+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters Java's regex class \s stands for.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def rating_value(text: Column | str) -> Column:
    """Star value of a rating text, or null if the text is not a usable rating.

    Usable means: after removing surrounding blanks, a plain decimal number
    between 0.5 and 5.0 that is a whole multiple of one half. '3.50' is 3.5;
    'NaN', '4,5', '4.O', '2.25', '0', '5.5' and null are not usable.

    One anchored regular expression both checks the text and extracts the
    number, which keeps the expression small inside generated code.
    """
    number = F.regexp_extract(_col(text), USABLE_RATING_TEXT, 1)
    return F.nullif(number, F.lit("")).try_cast("double")


def is_valid_rating(text: Column | str) -> Column:
    """True when :func:`rating_value` gives a value, false otherwise (never null)."""
    return rating_value(text).isNotNull()
