"""Normalisation of identifiers and codes.

Badge ids and shift or leave codes arrive with stray case and spaces; every
comparison goes through these so that 'day ' and 'DAY' are one code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_id(col) -> Column:
    """Trimmed, upper-cased identifier; null stays null, blank becomes null."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c == "", None).otherwise(c)


def clean_code(col) -> Column:
    """Trimmed, upper-cased code."""
    return F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
