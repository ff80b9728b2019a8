"""Sources: Parquet tables, delimited text files and delivered line tables."""

from cinelytics.sources.delivered import (
    ParsedFeed,
    clean_line,
    parse_catalog_csv,
    parse_catalog_semicolon,
    parse_rating_lines,
    parse_tag_lines,
)
from cinelytics.sources.tables import (
    GENRE_MENU_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    RAW_LINES_SCHEMA,
    TAGS_SCHEMA,
    TableSet,
    read_table,
)
from cinelytics.sources.text_files import (
    first_line,
    read_lines,
    read_movies_text,
    read_ratings_text,
    read_tags_text,
)

__all__ = [
    "GENRE_MENU_SCHEMA", "MOVIES_SCHEMA", "ParsedFeed", "RATINGS_SCHEMA", "RAW_LINES_SCHEMA",
    "TAGS_SCHEMA", "TableSet", "clean_line", "first_line", "parse_catalog_csv",
    "parse_catalog_semicolon", "parse_rating_lines", "parse_tag_lines", "read_lines",
    "read_movies_text", "read_ratings_text", "read_table", "read_tags_text",
]
