"""The report writer: one text line per row, in report order, into a new folder."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_report(lines: DataFrame, path: str, order: Sequence[Column | str],
                 partitions: int | None = None, line: str = "line") -> None:
    """Write ``lines[line]`` as text part files that, read in name order, follow ``order``.

    Fails without touching anything if ``path`` exists. With ``partitions`` the
    rows are range-partitioned on the order keys into at most that many files
    (fewer if there are fewer distinct keys), each sorted; otherwise Spark's
    global sort decides the number of files.
    """
    if partitions is not None:
        if partitions < 1:
            raise ValueError("partitions must be at least 1")
        arranged = lines.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    else:
        arranged = lines.orderBy(*order)
    arranged.select(line).write.mode("errorifexists").text(path)


_SAFE_NAME = re.compile(r"^[^/\\]+$")


def safe_folder_name(name: str) -> str:
    """A user-typed value used as a folder name: no path separators, no '..'."""
    if not name or not _SAFE_NAME.match(name) or ".." in name:
        raise ValueError(f"not usable as a folder name: {name!r}")
    return name
