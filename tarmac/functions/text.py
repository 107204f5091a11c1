"""Text expressions shared by conformance, change detection and record matching."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lower, trim, when

from tarmac.functions.parsing import empty_to_null


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace exact matches using `replacements`, leaving other values unchanged."""
    recoded = text
    for old, new in replacements.items():
        recoded = when(text == old, new).otherwise(recoded)
    return recoded


def normalize_for_matching(text: Column | str) -> Column:
    """Trim spaces and lowercase the text, returning null if the result is empty."""
    return empty_to_null(lower(trim(text)))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or null if none match."""
    return empty_to_null(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        )
    )
