"""Column-level helpers built from Spark's built-in expressions."""

from leadflow.functions.dates import is_valid_date_text, parse_date_text
from leadflow.functions.metrics import pct
from leadflow.functions.text import canonical_reason

__all__ = ["canonical_reason", "is_valid_date_text", "parse_date_text", "pct"]
