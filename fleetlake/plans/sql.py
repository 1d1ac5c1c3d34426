"""Reference-SQL building blocks (DuckDB dialect).

Each job module states what its job returns as plain SQL over the landed
tables, registered as views under their table names.  The tests run that SQL
in DuckDB and compare it with the Spark job.  These helpers spell out the
shared pieces - latest file versions, timestamp parsing, path lineage - once.
"""

from __future__ import annotations

from fleetlake.functions.paths import LANDING_PATH_PATTERN

ISO_SQL_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def latest(table: str) -> str:
    """Records of each path's latest version."""
    return (
        f"(SELECT * FROM {table} QUALIFY file_modified = "
        f"max(file_modified) OVER (PARTITION BY source_file))"
    )


def first(table: str) -> str:
    """Records of each path's first version."""
    return (
        f"(SELECT * FROM {table} QUALIFY file_modified = "
        f"min(file_modified) OVER (PARTITION BY source_file))"
    )


def parse_ts(col: str) -> str:
    """Timestamp text to TIMESTAMP: 1-14 digits are epoch ms, else strict ISO, else null."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,14}}') "
        f"THEN make_timestamp(CAST({col} AS BIGINT) * 1000) "
        f"WHEN regexp_full_match({col}, '{ISO_SQL_PATTERN}') "
        f"THEN try_strptime(replace({col}, 'T', ' '), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END)"
    )


def landing_date(col: str = "source_file") -> str:
    parts = [f"regexp_extract({col}, '{LANDING_PATH_PATTERN}', {i})" for i in (1, 2, 3)]
    return f"CAST(try_strptime({parts[0]} || '-' || {parts[1]} || '-' || {parts[2]}, '%Y-%m-%d') AS DATE)"


def lineage(col: str = "source_file") -> str:
    """``domain, landing_date, file_name`` select items."""
    day = landing_date(col)
    return (
        f"CASE WHEN {day} IS NOT NULL THEN regexp_extract({col}, '{LANDING_PATH_PATTERN}', 4) END AS domain, "
        f"{day} AS landing_date, "
        f"CASE WHEN {day} IS NOT NULL THEN regexp_extract({col}, '{LANDING_PATH_PATTERN}', 5) END AS file_name"
    )


def not_missing(col: str, numeric: bool) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))" if numeric else f"({col} IS NOT NULL)"


def any_present(cols: dict[str, bool]) -> str:
    """At least one column neither null nor NaN (``cols`` maps name to is-numeric)."""
    return "(" + " OR ".join(not_missing(c, n) for c, n in cols.items()) + ")"


def text(col: str, numeric: bool) -> str:
    """Shortest SQL text of a value, with Spark's spelling of NaN."""
    if numeric:
        return f"CASE WHEN isnan({col}) THEN 'NaN' ELSE CAST({col} AS VARCHAR) END"
    return f"CAST({col} AS VARCHAR)"


def fault_rule(t: str = "temperature", v: str = "vibration") -> str:
    """Threshold label; null and NaN measures trip nothing."""
    def above(c: str, x: int) -> str:
        return f"coalesce(NOT isnan({c}) AND {c} > {x}, false)"

    return (
        f"(CASE WHEN {above(t, 90)} OR {above(v, 80)} THEN 2 "
        f"WHEN {above(t, 85)} OR {above(v, 70)} THEN 1 ELSE 0 END)"
    )
