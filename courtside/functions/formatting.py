"""Display text for numbers, percentages, records and differences.

Display text uses JavaScript's toFixed(1) rule: the exact binary value of
the double, rounded to one decimal with halves away from zero. SQL
format_number uses the exact value but rounds halves to even, and
format_string('%.1f') rounds the shortest decimal form half up. A double can
only sit exactly on a half when it is an odd number of quarters, and there
the two agree with toFixed only through format_string. So: format_number
everywhere except on exact quarters, sign added separately so that small
negatives keep their '-0.0'.

Each builder takes a SQL expression (a column name such as "PTS" or
"t1.PTS", or any expression) and returns SQL text; the Column forms wrap the
text in one F.expr, so a wide report is built with a handful of calls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "-"


def number_text_sql(x: str) -> str:
    """One decimal, halves away from zero, no grouping; null gives '-'."""
    a = f"abs({x})"
    digits = f"CASE WHEN ({a} * 4) % 2 = 1 THEN format_string('%.1f', {a}) ELSE format_number({a}, '0.0') END"
    return f"CASE WHEN ({x}) IS NULL THEN '{MISSING}' ELSE concat(CASE WHEN ({x}) < 0 THEN '-' ELSE '' END, {digits}) END"


def percent_text_sql(x: str) -> str:
    """A fraction times 100 as number text, then '%'; null gives '-'."""
    return f"CASE WHEN ({x}) IS NULL THEN '{MISSING}' ELSE concat({number_text_sql(f'({x}) * 100')}, '%') END"


def metric_text_sql(x: str, percent: bool) -> str:
    return percent_text_sql(x) if percent else number_text_sql(x)


def dash_if_missing_sql(x: str) -> str:
    """Age and games as shown in a roster: '-' for null or zero, whole values
    without decimals, other values in their shortest decimal form."""
    d = f"CAST({x} AS DOUBLE)"
    return (f"CASE WHEN ({x}) IS NULL OR {d} = 0 THEN '{MISSING}' "
            f"WHEN {d} = floor({d}) THEN CAST(CAST(floor({d}) AS BIGINT) AS STRING) "
            f"ELSE CAST({d} AS STRING) END")


def null_text_sql(x: str) -> str:
    """A value as text, the word 'null' when it is null."""
    return f"coalesce(CAST({x} AS STRING), 'null')"


def team_record_sql(w: str, l: str, w_pct: str) -> str:
    """'50-32 (61.0%)'; a null count prints as 'null'."""
    return f"concat({null_text_sql(w)}, '-', {null_text_sql(l)}, ' (', {percent_text_sql(w_pct)}, ')')"


def stat_difference_sql(v1: str, v2: str, percent: bool) -> str:
    """Team 1 minus team 2 as text: '+' when at least zero, no sign when
    negative, '-' when either side is null."""
    d = f"(({v1}) - ({v2}))"
    return (f"CASE WHEN ({v1}) IS NULL OR ({v2}) IS NULL THEN '{MISSING}' "
            f"ELSE concat(CASE WHEN {d} >= 0 THEN '+' ELSE '' END, {metric_text_sql(f'abs({d})', percent)}) END")


def better_sql(v1: str, v2: str, higher_is_better: bool) -> str:
    """True when both sides are known and v1 is better; ties are false."""
    op = ">" if higher_is_better else "<"
    return f"coalesce(({v1}) {op} ({v2}), false)"


def number_text(x: str) -> Column:
    return F.expr(number_text_sql(x))


def percent_text(x: str) -> Column:
    return F.expr(percent_text_sql(x))


def dash_if_missing(x: str) -> Column:
    return F.expr(dash_if_missing_sql(x))


def null_text(x: str) -> Column:
    return F.expr(null_text_sql(x))


def team_record(w: str, l: str, w_pct: str) -> Column:
    return F.expr(team_record_sql(w, l, w_pct))


def stat_difference(v1: str, v2: str, percent: bool) -> Column:
    return F.expr(stat_difference_sql(v1, v2, percent))


def better(v1: str, v2: str, higher_is_better: bool) -> Column:
    return F.expr(better_sql(v1, v2, higher_is_better))
