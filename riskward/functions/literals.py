"""Format Python values as Spark SQL literals.

Large expressions are built as SQL strings, which reach the JVM in a single call. Building them from ``Column``
objects would take several calls per operator and constant.
"""

from collections.abc import Iterable, Mapping


def sql_text(text: str) -> str:
    # Escape dollar signs to prevent Spark SQL variable substitution.
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_double(number: float | None) -> str:
    return "double(null)" if number is None else f"double('{float(number)!r}')"


def sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized list of literals, for use after ``IN`` or ``array``."""
    return f"({', '.join(map(sql_text, values))})"


def sql_map(mapping: Mapping[str, str]) -> str:
    return f"map{sql_list(text for entry in mapping.items() for text in entry)}"
