"""Sequence numbers: validation and a comparable, zero-padded key.

Sequence numbers are decimal strings of up to 40 digits.  They overflow
BIGINT and sort wrongly as text ('9' after '10'), so every comparison in the
library goes through ``seq_key``: the validated number left-padded to 40
characters, whose text order equals numeric order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEQ_WIDTH = 40
# 1 to 40 ASCII digits and nothing else; \A and \z so that a trailing newline fails.
SEQ_PATTERN = r"\A[0-9]{1,40}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_seq(c) -> Column:
    """True when the text is 1 to 40 ASCII digits; false for null too."""
    c = _col(c)
    return F.coalesce(c.rlike(SEQ_PATTERN), F.lit(False))


def seq_key(c) -> Column:
    """Zero-padded 40-digit key of a valid sequence number, else null."""
    c = _col(c)
    return F.when(is_valid_seq(c), F.lpad(c, SEQ_WIDTH, "0"))


def seq_from_key(c) -> Column:
    """Inverse of ``seq_key``: strip the padding zeros (keeping one digit)."""
    c = _col(c)
    stripped = F.regexp_replace(c, r"^0+", "")
    return F.when(c.isNull(), None).when(stripped == "", F.lit("0")).otherwise(stripped)


def is_blank(c) -> Column:
    """Null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | c.rlike(r"\A\s*\z")


def open_end(c) -> Column:
    """An end sequence number normalised: null when null or blank."""
    c = _col(c)
    return F.when(is_blank(c), None).otherwise(c)


POSITIONS = ("TRIM_HORIZON", "LATEST", "AT_SEQUENCE_NUMBER", "AFTER_SEQUENCE_NUMBER")


def normalise_position(c) -> Column:
    """Trim, upper-case and read '-' as '_'; null when not a known position."""
    c = _col(c)
    norm = F.regexp_replace(F.upper(F.trim(c)), "-", "_")
    return F.when(norm.isin(*POSITIONS), norm)
