"""Column rules: ``Column -> Column`` functions built from Spark expressions.

They know no table names and do no I/O, so they compose inside one
whole-stage-codegen projection.
"""

from strata.functions.text import trim_spaces, match_key, has_outer_spaces
from strata.functions.codes import (
    decode, marital_status, crm_gender, product_line, erp_gender, country,
    MARITAL_CODES, CRM_GENDER_CODES, PRODUCT_LINE_CODES, ERP_GENDER_CODES,
)
from strata.functions.keys import (
    category_id, product_number, align_customer_number, remove_hyphens,
)
from strata.functions.dates import (
    int_to_date, null_if_after, month_start, month_diff, whole_years,
)
from strata.functions.amounts import repaired_sales, repaired_price

__all__ = [
    "trim_spaces", "match_key", "has_outer_spaces",
    "decode", "marital_status", "crm_gender", "product_line", "erp_gender", "country",
    "MARITAL_CODES", "CRM_GENDER_CODES", "PRODUCT_LINE_CODES", "ERP_GENDER_CODES",
    "category_id", "product_number", "align_customer_number", "remove_hyphens",
    "int_to_date", "null_if_after", "month_start", "month_diff", "whole_years",
    "repaired_sales", "repaired_price",
]
