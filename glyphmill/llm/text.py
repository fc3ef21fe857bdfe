"""Column expressions for text processing. They run in the JVM and expect non-null input."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters, and a regex that matches one word.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimiser may otherwise inline an expression into a lambda that runs once per element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column, pattern: str = WORD) -> Column:
    """Extract all matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def covered_length(spans: Column) -> Column:
    """Return the length of the union of an array of half-open ``(start, end)`` structs."""

    def make_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        return make_state(
            acc["total"] + max_end - F.greatest(acc["reach"], span["start"]), max_end
        )

    return F.aggregate(F.sort_array(spans), make_state(F.lit(0), F.lit(0)), merge_span)[
        "total"
    ]
