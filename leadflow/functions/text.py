"""Text normalisation for drop-out reasons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The merged spelling of the affordability reason and the folded forms
# that mean the same thing.
AFFORDABILITY_REASON = "Can't afford"
AFFORDABILITY_FOLDED = ["can't afford", "cannot afford"]
# U+2019, the typographic apostrophe, read as a plain one.
TYPOGRAPHIC_APOSTROPHE = "’"


def fold_reason(value: Column) -> Column:
    """Trim white space, fold case and read U+2019 as an apostrophe."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.lower(F.translate(trimmed, TYPOGRAPHIC_APOSTROPHE, "'"))


def canonical_reason(value: Column) -> Column:
    """Merge the spellings of the affordability reason; other values are kept."""
    return F.when(
        fold_reason(value).isin(AFFORDABILITY_FOLDED), F.lit(AFFORDABILITY_REASON)
    ).otherwise(value)
