"""Reference DuckDB SQL for the built-in jobs, at the default as-of date.

Each file in `sql/` defines one result, written for clarity rather than scale, and shares no code
with the Spark jobs. A file can reference another by name, and can call the macros below as
`{name: argument}`.
"""

import re
from datetime import date, timedelta
from functools import cache
from importlib import resources

_MACROS = {
    "trim": r"regexp_replace(@, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')",
    "fold": "lower({trim: coalesce(@, '')})",
    "blank": "({trim: coalesce(@, '')} = '')",
    "number": (
        "CASE WHEN regexp_full_match({trim: @},"
        " '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        " THEN TRY_CAST({trim: @} AS DOUBLE) END"
    ),
    "flag": "CASE {fold: @} WHEN 'true' THEN true WHEN 'false' THEN false END",
    "day": (
        r"CASE WHEN regexp_full_match({trim: @}, '\d\d?/\d\d?/\d\d\d\d')"
        " THEN try_strptime({trim: @}, '%d/%m/%Y')::DATE END"
    ),
    "cents": "(round((@) * 100 + sign(@) * 5e-7) / 100 + 0.0)",
}

_INNERMOST_MACRO_PATTERN = re.compile(rf"\{{({'|'.join(_MACROS)}): ([^{{}}]*)\}}")

# `{whole: name}` inlines a complete query, whose input tables can be shadowed by enclosing CTEs.
# Adding `as of <date>` after the name overrides the default as-of date.
_STATEMENT_REF_PATTERN = re.compile(r"\{whole: (\w+)(?: as of ([\d-]+))?\}")

_AS_OF = date(2022, 7, 1)


@cache
def _load_sql_templates() -> dict[str, str]:
    sql_files = resources.files(__package__).joinpath("sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }


def names() -> set[str]:
    """Return the names of the available reference queries."""
    return set(_load_sql_templates())


def statement(name: str) -> str:
    """Build a self-contained SQL query over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_macros(_load_sql_templates()[cte_name])})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(
        r"\b(?:FROM|JOIN) (\w+)", _load_sql_templates()[name]
    )
    dependencies = (
        dep
        for table in referenced_tables
        if table in _load_sql_templates()
        for dep in _resolve_dependencies(table)
    )
    return list(dict.fromkeys([*dependencies, name]))


def _expand_macros(sql: str) -> str:
    while _INNERMOST_MACRO_PATTERN.search(sql):
        sql = _INNERMOST_MACRO_PATTERN.sub(
            lambda match: _MACROS[match[1]].replace("@", match[2]), sql
        )
    return _STATEMENT_REF_PATTERN.sub(
        lambda match: _substitute_as_of_dates(statement(match[1]), match[2]), sql
    )


def _substitute_as_of_dates(sql: str, as_of: str | None) -> str:
    offset = date.fromisoformat(as_of) - _AS_OF if as_of else timedelta()
    replacements = {
        str(day): str(day + offset) for day in (_AS_OF, _AS_OF - timedelta(days=1))
    }
    return re.sub("|".join(replacements), lambda match: replacements[match[0]], sql)
