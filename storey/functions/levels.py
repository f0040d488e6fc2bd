"""Floor handling: the import gate on ``level`` and the expansion into floors.

Two grammars apply.  The import gate accepts signed decimals joined by ``;``
or ``-``.  Expansion splits on ``;`` (no trimming); a token ``a-b`` of signed
integers gives ``a..b`` inclusive, a signed number with at most one fraction
digit gives itself, anything else gives no floor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string pattern of a well-formed level tag (``\z`` so a final newline fails).
VALID_LEVEL = r"^-?[0-9]+\.?[0-9]*([;-]-?[0-9]+\.?[0-9]*)*\z"
RANGE_TOKEN = r"^(-?[0-9]+)-(-?[0-9]+)\z"
SINGLE_TOKEN = r"^-?[0-9]+\.?[0-9]?\z"

# A range spanning more floors than this gives nothing.
MAX_RANGE_FLOORS = 1000

FLOOR_TYPE = "decimal(18,1)"


def valid_level(level: Column) -> Column:
    """True when a level string passes the import gate; NULL input gives false."""
    return F.coalesce(level.rlike(VALID_LEVEL), F.lit(False))


def _sql_literal(pattern: str) -> str:
    """A regex as a SQL string literal (backslashes doubled for the SQL parser)."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


def _token_floors_sql(token: str) -> str:
    rng = _sql_literal(RANGE_TOKEN)
    single = _sql_literal(SINGLE_TOKEN)
    lo = f"try_cast(regexp_extract({token}, {rng}, 1) AS bigint)"
    hi = f"try_cast(regexp_extract({token}, {rng}, 2) AS bigint)"
    return (
        f"CASE WHEN {token} rlike {rng} THEN "
        f"  CASE WHEN {lo} IS NOT NULL AND {hi} IS NOT NULL AND {lo} <= {hi} "
        f"        AND try_subtract({hi}, {lo}) < {MAX_RANGE_FLOORS} "
        f"       THEN transform(sequence({lo}, {hi}), v -> try_cast(v AS {FLOOR_TYPE})) "
        f"       ELSE cast(array() AS array<{FLOOR_TYPE}>) END "
        f"WHEN {token} rlike {single} THEN array(try_cast({token} AS {FLOOR_TYPE})) "
        f"ELSE cast(array() AS array<{FLOOR_TYPE}>) END"
    )


def floors_sql(col_sql: str) -> str:
    per_token = _token_floors_sql("t")
    return (
        f"filter(flatten(transform(split(coalesce({col_sql}, ''), ';', -1), t -> {per_token})), v -> v IS NOT NULL)"
    )


def level_floors(level: Column | str) -> Column:
    """Floors of one level string as ``array<decimal(18,1)>``; never NULL."""
    name = level if isinstance(level, str) else None
    if name is None:
        raise TypeError("level_floors takes a column name")
    return F.expr(floors_sql(f"`{name}`"))


def expand_floors(level: str, repeat_on: str | None) -> Column:
    """Floors of ``level`` followed by those of ``repeat_on``, repeats kept."""
    if repeat_on is None:
        return F.expr(floors_sql(f"`{level}`"))
    return F.expr(f"concat({floors_sql(f'`{level}`')}, {floors_sql(f'`{repeat_on}`')})")
