"""Decoding of raw code columns into their standard labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code tables of the cleansing rules: raw code (after trimming spaces and
# upper-casing) -> standard label.
MARITAL_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "S": "Other Sales", "R": "Road", "T": "Touring"}
ERP_GENDER_CODES = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}

UNKNOWN = "n/a"


def decode(c: Column, mapping: dict[str, str], default=UNKNOWN) -> Column:
    """Map ``upper(trim(c))`` through ``mapping``; anything else gives ``default``.

    ``default=None`` yields NULL for unknown codes.  NULL input never matches
    a code, so it also gets the default.
    """
    code = F.upper(F.trim(c))
    expr = None
    for label in dict.fromkeys(mapping.values()):
        keys = [k for k, v in mapping.items() if v == label]
        cond = code.isin(keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def marital_status(c: Column) -> Column:
    return decode(c, MARITAL_CODES)


def crm_gender(c: Column) -> Column:
    """CRM gender codes; whole words such as ``Male`` are not codes and give n/a."""
    return decode(c, CRM_GENDER_CODES)


def product_line(c: Column) -> Column:
    return decode(c, PRODUCT_LINE_CODES)


def erp_gender(c: Column) -> Column:
    """ERP gender accepts codes and whole words; anything else is NULL."""
    return decode(c, ERP_GENDER_CODES, default=None)


def country(c: Column) -> Column:
    """Country codes DE, US and USA become names; blank becomes n/a; other text is kept trimmed."""
    t = F.trim(c)
    u = F.upper(t)
    return (F.when(u == "DE", F.lit("Germany"))
            .when(u.isin("US", "USA"), F.lit("United States"))
            .when(t.isNull() | (t == ""), F.lit(UNKNOWN))
            .otherwise(t))
