"""Shared fragments of the DuckDB reference SQL that tests compare queries with.

The reference SQL states what a query returns in plain SQL over the input
tables; it is deliberately written differently from the Spark code (for
example a plain range join where Spark bins time).
"""

# Unicode white space, for DuckDB (RE2) regular expressions.
SQL_WS = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def iso_ts(col: str) -> str:
    """SQL: an ISO date-time string as a UTC TIMESTAMP, else NULL."""
    return (
        f"(CASE WHEN regexp_matches({col}, "
        r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$') "
        f"THEN try_cast(CASE WHEN regexp_matches({col}, "
        r"'(Z|[+-]\d{2}:\d{2})$') "
        f"THEN {col} ELSE {col} || 'Z' END AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END)"
    )


def round3(expr: str) -> str:
    """SQL: round half to even at 3 places, as a DOUBLE."""
    return f"(CAST(round_even(({expr}) * 1000.0, 0) AS DOUBLE) / 1000.0 + 0.0)"


def label_value(col: str) -> str:
    """SQL: 1 for positif, -1 for négatif (any case), else 0."""
    return f"(CASE lower({col}) WHEN 'positif' THEN 1 WHEN 'négatif' THEN -1 ELSE 0 END)"


def clean_text(col: str) -> str:
    """SQL: the post cleaning rule, step by step."""
    s = f"coalesce(CAST({col} AS VARCHAR), '')"
    s = f"lower(regexp_replace({s}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g'))"
    s = f"regexp_replace({s}, '(?:http|www)[^\\t-\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]+', ' ', 'g')"
    s = f"regexp_replace({s}, '@[\\p{{L}}\\p{{N}}_]+', ' ', 'g')"
    s = f"replace({s}, '#', '')"
    s = f"regexp_replace({s}, '[^a-zA-Z0-9À-ÿ\\t-\\r\\x1c-\\x1f\\x{{85}}\\p{{Z}}]', ' ', 'g')"
    return f"trim(regexp_replace({s}, '{SQL_WS}+', ' ', 'g'))"


def documents_with_hour() -> str:
    """SQL: documents with a parseable time and a match, with their UTC hour."""
    return (f"SELECT *, date_trunc('hour', {iso_ts('created_at')}) AS hour_ts "
            f"FROM post_documents WHERE {iso_ts('created_at')} IS NOT NULL "
            f"AND match_id IS NOT NULL")
