"""Reusable column expressions built only from Spark built-ins.

Everything here stays inside whole-stage code generation: no Python runs
per row.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from litlake.functions import codes


def literal_map(mapping: Mapping[str, str]) -> Column:
    """A constant ``map<string,string>`` column from a Python dict."""
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(mapping.items())])


def lookup(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Exact, case-sensitive lookup; an unknown or NULL key gives NULL."""
    key = F.col(key) if isinstance(key, str) else key
    return F.try_element_at(literal_map(mapping), key.cast("string"))


def nan_to_null(c: Column | str) -> Column:
    """NaN is not NULL in Spark and compares greater than any number;
    conformed data turns it into NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def text_flag(c: Column | str, true_text: str = "1") -> Column:
    """Three-valued flag: true for the exact text, false for other text,
    NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c == F.lit(true_text)


def integer_part(c: Column | str) -> Column:
    """Numeric text to its integer part ('3.0' is 3); other text is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    as_double = nan_to_null(c.try_cast("double"))
    return F.when(F.abs(as_double) < 2.0**31, as_double.cast("int"))


def to_int(c: Column | str) -> Column:
    """Whole-number cast that yields NULL instead of failing."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("int")


def round1(c: Column | str) -> Column:
    """Round to one decimal, halves away from zero on the value's shortest
    decimal text (Spark rounds a double through its decimal string)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double"), 1)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; NULL when the denominator
    is zero or NULL."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def state_code(id_col: Column | str) -> Column:
    """First two characters of a municipality id."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring(id_col, 1, 2)


def state_of_id(id_col: Column | str) -> Column:
    return lookup(codes.STATE_BY_CODE, state_code(id_col))


def region_of_id(id_col: Column | str) -> Column:
    return lookup(codes.REGION_BY_CODE, state_code(id_col))


def region_of_state(uf_col: Column | str) -> Column:
    return lookup(codes.REGION_BY_STATE, uf_col)


def network_name(code_col: Column | str) -> Column:
    return lookup(codes.NETWORK_NAMES, code_col)


def network_code_of_name(name_col: Column | str) -> Column:
    return lookup(codes.NETWORK_CODES_BY_NAME, name_col)


def any_present(columns: list[str]) -> Column:
    """True when any of the columns is non-NULL; false when none is, or when
    the list is empty. Never NULL. NaN counts as present."""
    if not columns:
        return F.lit(False)
    if len(columns) == 1:
        return F.col(columns[0]).isNotNull()
    return F.coalesce(*[F.col(c) for c in columns]).isNotNull()


def count_where(condition: Column) -> Column:
    """Rows for which the condition is true (NULL counts as false)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def sum_where(value: Column, condition: Column) -> Column:
    """Sum of value over rows where the condition is true; NULL values add
    nothing."""
    return F.sum(F.when(condition, value))
