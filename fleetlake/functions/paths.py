"""File lineage from landing paths.

Producers land files at ``[prefix/]landing/YYYY/MM/DD/<domain>/<file>``; the
date folders are the landing (run) date, not the event date, and file-name
prefixes differ between producers, so only the folders are trusted.

Only the path's last six segments matter.  They are cut off with
``substring_index`` and checked with one anchored pattern on that short tail,
which stays cheap even where the optimizer evaluates the expression more
than once (for instance in a filter pushed below a join).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole layout as one pattern, for engines that match paths with regular expressions.
LANDING_PATH_PATTERN = r"^(?:.*/)?landing/([0-9]{4})/([0-9]{2})/([0-9]{2})/([^/]+)/([^/]+)$"
# The last six segments of a landing path.
LANDING_TAIL_PATTERN = r"^landing/[0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+/[^/]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _tail(path: Column) -> Column:
    return F.substring_index(path, "/", -6)


def landing_date(path: Column | str) -> Column:
    """Date named by the YYYY/MM/DD folders; null for other paths or impossible dates."""
    tail = _tail(_col(path))
    return F.when(tail.rlike(LANDING_TAIL_PATTERN), F.try_to_date(F.substring(tail, 9, 10), "yyyy/MM/dd"))


def lineage_columns(path: Column | str = "source_file") -> dict[str, Column]:
    """``domain``, ``landing_date`` and ``file_name`` of a landing path, all null unless valid."""
    p = _col(path)
    day = landing_date(p)
    valid = day.isNotNull()
    return {
        "domain": F.when(valid, F.substring_index(F.substring_index(p, "/", -2), "/", 1)),
        "landing_date": day,
        "file_name": F.when(valid, F.substring_index(p, "/", -1)),
    }
