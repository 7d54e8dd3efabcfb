"""Text helpers.

Spark's ``trim``/``rtrim`` strip only the space character (U+0020), which is
exactly the rule the cleansing needs: tabs and other white space survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces; NULL stays NULL."""
    return F.trim(c)


def match_key(c: Column) -> Column:
    """Join key that ignores case and trailing spaces: ``upper(rtrim(c))``."""
    return F.upper(F.rtrim(c))


def has_outer_spaces(c: Column) -> Column:
    """True when a non-NULL value starts or ends with a space."""
    return c != F.trim(c)
