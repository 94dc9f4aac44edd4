"""Column expressions: text normalisation, strict number parsing and status rules.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from loanscope.functions.status import (
    canonical_status,
    is_current,
    is_historical,
    is_issued,
    is_late,
    is_malformed,
)
from loanscope.functions.text import (
    finite_double,
    normalize_token,
    parse_numeric,
    term_months,
    to_feature_double,
    zip_prefix,
)

__all__ = [
    "canonical_status",
    "finite_double",
    "is_current",
    "is_historical",
    "is_issued",
    "is_late",
    "is_malformed",
    "normalize_token",
    "parse_numeric",
    "term_months",
    "to_feature_double",
    "zip_prefix",
]
