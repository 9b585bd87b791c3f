"""String helpers for names typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U) the class \s covers Unicode white space, including
# tabs and the no-break space that plain \s and trim() leave in place.
_UNICODE_SPACE_RUN = r"(?U)\s+"
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Trim leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _UNICODE_EDGE_SPACE, "")


def normalize_name(c: Column) -> Column:
    """Join key of a free-text region name: collapse white space, trim, lower-case."""
    return F.lower(strip_unicode(F.regexp_replace(c, _UNICODE_SPACE_RUN, " ")))


def blank_to_null(c: Column) -> Column:
    s = strip_unicode(c)
    return F.when(s != "", s)


def whole_number_text(c: Column) -> Column:
    """A numeric code printed as a whole number, e.g. 120345.0 -> '120345'."""
    return F.format_string("%.0f", c.cast("double"))
