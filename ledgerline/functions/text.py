"""Text helpers for substring search."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other letters such as 'É' keep their case."""
    return F.translate(c, _UPPER, _LOWER)


def contains_pattern(q: Column) -> Column:
    """A LIKE pattern matching text that contains ``q``.

    ``%`` and ``_`` in ``q`` stay wildcards, as in SQL LIKE; a backslash is
    matched literally, so it is doubled for Spark's default escape character.
    The pattern is ASCII-lower-cased; match it against ``ascii_lower(text)``.
    """
    escaped = F.replace(ascii_lower(q), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))
