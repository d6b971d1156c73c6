"""Helpers for building longer expressions in Spark SQL.

Functions in this package take column names and return a `Column`. Those ending in `_sql` return a
SQL string, for use inside another expression.
"""

from string import ascii_lowercase, ascii_uppercase


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def let(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` within `body`, so that `value` is evaluated once however often it is referenced."""
    return f"transform(array({value}), {name} -> {body})[0]"


def ascii_upper(expr: str) -> str:
    """Uppercase ASCII letters in keywords. Unlike `upper`, this neither applies nor loads Unicode case mappings."""
    return f"translate({expr}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(expr: str) -> str:
    """Lowercase ASCII letters in UUIDs, with a fast path because most are already lowercase."""
    return f"if({expr} RLIKE '[A-Z]', translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}'), {expr})"
