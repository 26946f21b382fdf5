"""The loader's cleaning and matching rules written as SQL fragments.

Reference SQL beside the jobs uses these to state, independently of the
DataFrame code, what a job returns; the tests run that SQL in DuckDB over the
same tables and compare.
"""

from __future__ import annotations

# The white space trimmed from both ends of a value, as character codes:
# tab, LF, VT, FF, CR, the separators 28..31, space, NEL, no-break space,
# ogham space, en quad .. hair space, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WS_SQL = "||".join(f"chr({c})" for c in (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288))
TRIMMED_SQL = "replace(replace(replace(trim({x}, " + WS_SQL + "), chr(9), ' '), chr(10), ' '), chr(13), ' ')"


def clean_sql(x: str) -> str:
    t = TRIMMED_SQL.format(x=x)
    return f"(CASE WHEN {t} IN ('nan', 'None', '') THEN NULL ELSE {t} END)"


def key_sql(x: str) -> str:
    return f"lower(strip_accents(trim({x}, {WS_SQL})))"


def whole_sql(x: str) -> str:
    v = clean_sql(x)
    d = f"TRY_CAST({v} AS DOUBLE)"
    return (f"(CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND {d} = floor({d}) THEN {d}::BIGINT END)")


def date_sql(x: str) -> str:
    v = clean_sql(x)
    fmts = ["%Y-%m-%d", "%d/%m/%Y", "%d-%m-%Y", "%d.%m.%Y"]
    tries = [f"try_strptime({v}, '{f}')" for f in fmts] + [f"try_strptime({v}, '{f} %H:%M:%S')" for f in fmts]
    return f"CAST(COALESCE({', '.join(tries)}) AS DATE)"


