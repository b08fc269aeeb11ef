"""Column expressions for postal codes, permit prefixes, lane names and cost keys."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    length,
    lit,
    lpad,
    substring,
    translate,
    trim,
    when,
)

_COST_KEY_PREFIX = "LOCAL:RES:"
_COST_KEY_SUFFIX = "-202"


def padded(code: Column | str) -> Column:
    """Normalize a postal code to five characters, restoring leading zeros and dropping suffixes."""
    return lpad(code, 5, "0")


def postal_zone(code: Column | str) -> Column:
    """Return the first three characters of the padded postal code."""
    return substring(padded(code), 1, 3)


def tidied(code: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other letters unchanged."""
    return translate(trim(code), ascii_lowercase, ascii_uppercase)


def grade_prefix(code: Column | str, grade: str) -> Column:
    """Return the prefix ending with the first grade token, or the first character if it is absent.

    This prefix is the join key between items and permits. The one-character fallback is part of the
    business rule: ``12RUSOURCE`` matches ``17RU-1`` because neither contains ``AR``.
    """
    start = instr(code, grade)
    return left(code, when(start > 0, start + (len(grade) - 1)).otherwise(1))


def lane_name(source: Column | str = "source", dest: Column | str = "dest") -> Column:
    """Build the name of a lane's transport resource, such as ``P1->C7``."""
    return concat(source, lit("->"), dest)


def cost_key(source: Column | str = "source", dest: Column | str = "dest") -> Column:
    """Build the key of a lane's cost record, such as ``LOCAL:RES:P1->C7-202``."""
    return concat(lit(_COST_KEY_PREFIX), lane_name(source, dest), lit(_COST_KEY_SUFFIX))


def lane_name_to_cost_key(name: Column | str) -> Column:
    """Build a cost key from a lane name."""
    return concat(lit(_COST_KEY_PREFIX), name, lit(_COST_KEY_SUFFIX))


def cost_key_to_lane_name(key: Column | str) -> Column:
    """Extract the lane name from a cost key."""
    affix_length = len(_COST_KEY_PREFIX) + len(_COST_KEY_SUFFIX)
    return substring(key, len(_COST_KEY_PREFIX) + 1, length(key) - affix_length)
