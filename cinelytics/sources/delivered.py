"""Parsers for delivered text files held as a table of lines.

The service stores every delivered file line by line in ``raw_lines``
(line_id, feed, file_name, line_no, line). The parsers below turn one feed into
a typed table and put every line that does not parse into a quarantine table
with its file, line number and the first reason it failed, so that good plus
quarantined lines account for every input line.

All parsing is column expressions (``split``, ``regexp``, ``from_csv``), so it
runs inside whole-stage code generation on the executors that scan the lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.ratings import rating_value, strip_blanks

# Header lines the senders put at the top of their files.
RATINGS_HEADER = "user,movie,rating,ts"
TAGS_HEADER = "user,movie,tag,ts"
MOVIES_HEADER_SEMICOLON = "movie;title;genres"
MOVIES_HEADER_COMMA = "movie,title,genres"
KNOWN_HEADERS = (MOVIES_HEADER_SEMICOLON, MOVIES_HEADER_COMMA, RATINGS_HEADER, TAGS_HEADER)

# Epochs at or above this are milliseconds, not seconds.
EPOCH_SECONDS_LIMIT = 10**11

_INTEGER = r"^-?[0-9]{1,18}$"

# Standard CSV: '"' quotes a field and a doubled '"' inside it is one quote.
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# A tag line whose quoted tag has blanks after its closing quote; the CSV parser drops these.
_BLANKS_AFTER_TAG = r'^[^,"]*+,[^,"]*+,"[^"]*+(?:""[^"]*+)*+"([ \t]+),[^,]*+$'
# Ends every parsed line as a field of its own; a control character that never occurs in text.
_LINE_END = "\u0002"

REJECT_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


@dataclass(frozen=True)
class ParsedFeed:
    """Good rows and quarantined lines of one feed."""

    good: DataFrame
    rejected: DataFrame


def clean_line(line: Column | str = "line") -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    no_bom = F.when(c.startswith("\ufeff"), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return F.when(no_bom.endswith("\r"),
                  F.substring(no_bom, F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def unquote_field(field: Column) -> Column:
    """Strip blanks and, if the field is wholly in double quotes, the quotes."""
    f = strip_blanks(field)
    quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    return strip_blanks(F.when(quoted, inner).otherwise(f))


def csv_fields(text: Column, count: int) -> Column:
    """The fields of a line under standard CSV quoting, or null unless there are exactly ``count``.

    The CSV parser returns null both for an empty field and for a missing one.
    A last field added to the line tells them apart: its place gives the number
    of fields, and nulls before it are empty texts.
    """
    schema = ", ".join(f"f{i} STRING" for i in range(count + 1))
    parsed = F.from_csv(F.concat(text, F.lit("," + _LINE_END)), schema, _CSV_OPTIONS)
    fields = F.array(*[F.coalesce(parsed[f"f{i}"], F.lit("")) for i in range(count)])
    return F.when(parsed[f"f{count}"] == _LINE_END, fields)


def computed_once(df: DataFrame, keep: list[str], fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` to ``df`` so that each is evaluated once per row.

    Parsed fields are read by many checks. In a plain projection the
    optimizer copies each field's expression into every check and into the
    filters it pushes down; an ``inline`` of a one-element array is a
    generator, which projections and filters are not merged through.
    """
    one = F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))
    return df.select(*keep, F.inline(one))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _split(good_and_bad: DataFrame, good_cols: list[Column]) -> ParsedFeed:
    good = good_and_bad.where(F.col("reason").isNull()).select(*good_cols)
    rejected = good_and_bad.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    return ParsedFeed(good, rejected)


def parse_rating_lines(raw_lines: DataFrame) -> ParsedFeed:
    """Rating lines: user_id, movie_id, rating, epoch_s separated by commas.

    Each field loses surrounding blanks and, if wholly enclosed in double
    quotes, the quotes. Good lines have four fields, integer ids and epochs of
    up to 18 digits, an epoch in seconds (below 10^11), a movie id and a usable
    rating.
    """
    lines = raw_lines.where(F.col("feed") == "ratings")
    keep = ["line_id", "file_name", "line_no", "line"]
    staged = computed_once(lines, keep, {"_text": clean_line("line")})
    staged = computed_once(staged, [*keep, "_text"], {"_parts": F.split("_text", ",", -1)})
    staged = computed_once(staged, [*keep, "_text"], {
        "_n": F.size("_parts"),
        **{name: unquote_field(F.get(F.col("_parts"), i))
           for i, name in enumerate(["_user", "_movie", "_rating", "_epoch"])}})
    staged = computed_once(staged, [*keep, "_text", "_n", "_user", "_movie", "_rating", "_epoch"],
                           {"_value": rating_value("_rating")})
    value = F.col("_value")
    epoch_ok = F.col("_epoch").rlike(_INTEGER)
    staged = staged.withColumn("reason", _first_reason(
        (strip_blanks("_text") == "", "blank_line"),
        (F.col("_text") == RATINGS_HEADER, "header"),
        (F.col("_n") != 4, "field_count"),
        (~F.col("_user").rlike(_INTEGER), "bad_user_id"),
        (F.col("_movie") == "", "empty_movie_id"),
        (~epoch_ok, "bad_epoch"),
        (F.col("_epoch").try_cast("bigint") >= EPOCH_SECONDS_LIMIT, "epoch_in_ms"),
        (value.isNull(), "bad_rating"),
    ))
    return _split(staged, [
        "line_id",
        F.col("_user").try_cast("bigint").alias("user_id"),
        F.col("_movie").alias("movie_id"),
        F.col("_rating").alias("rating_text"),
        value.alias("rating"),
        F.col("_epoch").try_cast("bigint").alias("epoch_s"),
    ])


def parse_tag_lines(raw_lines: DataFrame) -> ParsedFeed:
    """Tag lines: user_id, movie_id, tag, epoch_s under standard CSV quoting.

    Blanks around ids and the epoch are removed; the tag keeps its text as
    written, blanks after a closing quote included. An unquoted tag containing a comma gives five fields and is
    quarantined.
    """
    lines = raw_lines.where(F.col("feed") == "tags")
    keep = ["line_id", "file_name", "line_no", "line"]
    staged = computed_once(lines, keep, {"_text": clean_line("line")})
    staged = computed_once(staged, [*keep, "_text"], {"_p": csv_fields(F.col("_text"), 4)})
    staged = computed_once(staged, [*keep, "_text", "_p"], {
        "_user": strip_blanks(F.get("_p", 0)), "_movie": strip_blanks(F.get("_p", 1)),
        "_epoch": strip_blanks(F.get("_p", 3))})
    user = F.col("_user")
    movie = F.col("_movie")
    epoch = F.col("_epoch")
    staged = staged.withColumn("reason", _first_reason(
        (strip_blanks("_text") == "", "blank_line"),
        (F.col("_text") == TAGS_HEADER, "header"),
        (F.col("_p").isNull(), "field_count"),
        (~user.rlike(_INTEGER), "bad_user_id"),
        (movie == "", "empty_movie_id"),
        (~epoch.rlike(_INTEGER), "bad_epoch"),
        (epoch.try_cast("bigint") >= EPOCH_SECONDS_LIMIT, "epoch_in_ms"),
    ))
    return _split(staged, [
        "line_id",
        user.try_cast("bigint").alias("user_id"),
        movie.alias("movie_id"),
        F.concat(F.get("_p", 2), F.regexp_extract("_text", _BLANKS_AFTER_TAG, 1)).alias("tag"),
        epoch.try_cast("bigint").alias("epoch_s"),
    ])


def _catalog(lines: DataFrame, split_fields, fields_ok) -> ParsedFeed:
    """Shared steps of both catalogue parsers.

    ``split_fields(text)`` turns a cleaned line into its fields (a column
    whose items 0 to 2 are the three fields); ``fields_ok(fields)`` tells
    whether there were exactly three.
    """
    # Line 1 of every catalogue file is its header and is not data.
    body = lines.where(F.col("line_no") != 1)
    keep = ["line_id", "file_name", "line_no", "line"]
    staged = computed_once(body, keep, {"_text": clean_line("line")})
    staged = computed_once(staged, [*keep, "_text"], {"_f": split_fields(F.col("_text"))})
    f = F.col("_f")
    staged = computed_once(staged, [*keep, "_text"], {
        "movie_id": F.get(f, 0), "title": F.get(f, 1), "genres": F.get(f, 2), "_n_ok": fields_ok(f)})
    staged = staged.withColumn("reason", _first_reason(
        (strip_blanks("_text") == "", "blank_line"),
        (~F.col("_n_ok"), "field_count"),
        (F.col("movie_id") == "", "empty_movie_id"),
    ))
    return _split(staged, ["line_id", "movie_id", "title", "genres"])


def parse_catalog_semicolon(raw_lines: DataFrame) -> ParsedFeed:
    """The ';'-separated catalogue: no quoting, no trimming, exactly three fields.

    A title containing ';' breaks its line, which is then quarantined.
    """
    lines = raw_lines.where(F.col("feed") == "movies")
    return _catalog(lines, lambda text: F.split(text, ";", -1), lambda f: F.size(f) == 3)


def parse_catalog_csv(raw_lines: DataFrame) -> ParsedFeed:
    """The ','-separated catalogue under standard CSV quoting; blanks are kept."""
    lines = raw_lines.where(F.col("feed") == "movies_csv")
    return _catalog(lines, lambda text: csv_fields(text, 3), lambda fields: fields.isNotNull())
