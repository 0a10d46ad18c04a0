"""Building blocks of the DuckDB expected-result SQL that states what each query returns.

The expected-result SQL is an independent statement of each result, used by the
tests to check the Spark plans. It is written for DuckDB over the raw tables
registered as views under their own names. These helpers produce the SQL
text for the expressions that recur: stamp parsing, exact half-up ratios,
whitespace trimming and letter-run title case.
"""

from __future__ import annotations

# Code points of Unicode white space (the White_Space property).
WHITE_SPACE_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WHITE_SPACE_SQL = " || ".join(f"chr({c})" for c in WHITE_SPACE_CODES)

STAMP_PATTERN_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def parse_stamp_sql(col: str) -> str:
    """A stamp parsed from exact 'YYYY-MM-DD HH:MM:SS' text, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({col}, {STAMP_PATTERN_SQL}) "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def date_key_sql(ts: str, unknown: bool = True) -> str:
    """The ddMMyyyy integer key of a stamp, 19000101 when NULL."""
    key = f"CAST(day({ts}) * 1000000 + month({ts}) * 10000 + year({ts}) AS INTEGER)"
    return f"coalesce({key}, 19000101)" if unknown else key


def floor_days_sql(start: str, end: str) -> str:
    """Whole 24-hour periods from start to end, floored."""
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def half_up_sql(num: str, den: str, places: int, num_scale: int = 0, den_scale: int = 0) -> str:
    """num / den rounded half away from zero, exactly, as DECIMAL(38, places)."""
    n = f"CAST(({num}) * {10**num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10**den_scale} AS HUGEINT)"
    top = f"(2 * abs({n}) * {10 ** (den_scale + places)} + abs({d}) * {10**num_scale})"
    bottom = f"(2 * abs({d}) * {10**num_scale})"
    q = f"(sign({n}) * sign({d}) * ({top} // {bottom}))"
    return f"(CASE WHEN {d} <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) / {10**places} AS DECIMAL(38,{places})) END)"


def money_sql(expr: str, places: int = 2) -> str:
    """An exact decimal rounded half away from zero as DECIMAL(38, places)."""
    return f"CAST(round({expr}, {places}) AS DECIMAL(38,{places}))"


def trim_space_sql(col: str) -> str:
    """Text without leading or trailing Unicode white space."""
    return f"trim({col}, {WHITE_SPACE_SQL})"


def title_case_sql(col: str) -> str:
    """Every run of letters with its first letter upper-cased and the rest lower-cased."""
    return (
        f"array_to_string(list_transform(regexp_extract_all({col}, '\\p{{L}}+|\\P{{L}}+'), "
        "lambda t: CASE WHEN regexp_matches(t, '^\\p{L}') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')"
    )


def prettify_sql(col: str) -> str:
    """Snake-case label to title-cased words."""
    return title_case_sql(f"replace(lower({col}), '_', ' ')")


def pad_zip_sql(col: str) -> str:
    """Zip as text, zero-padded to five characters, never truncated."""
    s = f"CAST({col} AS VARCHAR)"
    return f"(CASE WHEN length({s}) >= 5 THEN {s} ELSE lpad({s}, 5, '0') END)"


def with_ctes(ctes: str, body: str) -> str:
    """A statement with a WITH clause from joined CTE text."""
    return f"WITH {ctes}\n{body}"
