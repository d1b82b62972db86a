"""Column expressions that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, functions as F

WHITE = r"[\x20\x09-\x0D]+"  # what separates words
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, or one like it that none of the columns has, whatever their case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name


def words_of(text: Column) -> Column:
    """The words of a text; none for a null or empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def hex_digest(text: Column) -> Column:
    return F.sha2(text, 256)
