"""Column expressions for parsing and formatting adjacency-list text.

A line is ``id``, ``id:`` or ``id: id (weight), id (weight)`` with an optional trailing comma.
Spaces and tabs may surround any token. Ids are signed 64-bit ASCII integers. Weights are ASCII
decimals with an optional exponent, ``Infinity`` or ``NaN``. Both may have a leading sign.

All regex repetitions are possessive, so the JVM matches a line of any length in linear time and
constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An isolated vertex is stored as a self-loop with this weight.
ISOLATED_VERTEX_WEIGHT = 0.1


def _bounded_digits_pattern(limit: int) -> str:
    """Build a regex matching an empty digit string or a number <= ``limit`` (no leading zeros)."""
    digits = str(limit)
    shorter_pattern = f"[0-9]{{0,{len(digits) - 1}}}+"
    smaller_patterns = [
        f"{digits[:i]}[0-{int(digit) - 1}][0-9]{{{len(digits) - i - 1}}}"
        for i, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?:{'|'.join([shorter_pattern, *smaller_patterns, digits])})(?![0-9])"


_WHITESPACE = r"[ \t]*+"
_INTEGER = r"[+-]?+[0-9]++"
_ID = rf"(?:[+-]?+(?=[0-9])0*+{_bounded_digits_pattern(2**63 - 1)}|-0*+{2**63})"
_WEIGHT = (
    r"[+-]?+(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|Infinity|NaN)"
)


def _line_pattern(id_pattern: str) -> str:
    entry = rf"{_WHITESPACE}{id_pattern}{_WHITESPACE}\({_WHITESPACE}{_WEIGHT}{_WHITESPACE}\){_WHITESPACE}"
    return rf"\A{_WHITESPACE}{id_pattern}{_WHITESPACE}(?::(?:{entry}(?:,|\z))*+{_WHITESPACE})?+\z"


def is_valid(line: Column) -> Column:
    """Return true if the whole line is well formed. One malformed entry invalidates the line."""
    return line.rlike(_line_pattern(_ID))


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return line.rlike(rf"\A{_WHITESPACE}\z")


def parse_error_reason(line: Column) -> Column:
    """Return the parse error for a line that is known to be neither valid nor blank."""
    return (
        F.when(line.rlike(r"[^\x00-\x7F]"), "non-ASCII character")
        .when(line.rlike(_line_pattern(_INTEGER)), "id beyond signed 64 bits")
        .when(
            ~line.rlike(rf"\A{_WHITESPACE}{_INTEGER}{_WHITESPACE}(?::|\z)"),
            "no vertex id at the start",
        )
        .when(line.rlike(r"\A[^:]*+:[^:]*+:"), "second colon")
        .when(line.rlike(rf"[:,]{_WHITESPACE},"), "empty entry")
        .otherwise("entry not of the form 'id (weight)'")
    )


def line_vertex(line: Column) -> Column:
    """Parse the source vertex id of a valid line. The cast ignores surrounding spaces and tabs."""
    return F.substring_index(line, ":", 1).try_cast("bigint")


def split_line(line: Column) -> Column:
    """Split a valid line on commas into one or more fields, some of which may fail ``is_entry``."""
    return F.split(F.substring_index(line, ":", -1), ",")


def is_entry(field: Column) -> Column:
    """Return false for the field after a trailing comma, or that of a line with no entries."""
    return field.contains("(")


def entry_vertex(field: Column) -> Column:
    """Parse the neighbour id from a field, or return null if it is not an entry."""
    return F.when(is_entry(field), F.substring_index(field, "(", 1).cast("bigint"))


def entry_weight(field: Column) -> Column:
    """Parse the weight from a field, or return null if it is not an entry."""
    weight_text = F.substring_index(F.substring_index(field, "(", -1), ")", 1)
    return F.when(is_entry(field), weight_text.cast("double"))


def format_line(vertex: Column, entries: Column) -> Column:
    """Format a line from an array of ``(dst, weight)`` structs. Weights round-trip exactly."""
    formatted_entries = F.transform(entries, _format_entry)
    return F.concat(
        vertex.cast("string"), F.lit(":"), F.array_join(formatted_entries, ", ")
    )


def _format_entry(entry: Column) -> Column:
    return F.concat(
        entry.dst.cast("string"), F.lit(" ("), entry.weight.cast("string"), F.lit(")")
    )
