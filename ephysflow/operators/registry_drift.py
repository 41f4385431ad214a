"""Compare the session registry with the saved config documents."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from ephysflow.operators.catalog import BOOL_DEFAULTS, DEFAULT_PROJECT, DEFAULT_SESSION_TYPE, LETTER_FIELDS

# The settings that both hold, and what stands for one that is absent or null.
DEFAULTS = {"session_type": DEFAULT_SESSION_TYPE, "project": DEFAULT_PROJECT, "ephys_day": None,
            "perturbation_day": None, **BOOL_DEFAULTS, **dict.fromkeys(LETTER_FIELDS, "")}


def comparable(value: Column) -> Column:
    """A variant as text that is equal for equal values: 3 and 3.0 are equal, 3 and "3" are not."""
    text = F.to_json(value)
    number = F.when(text.rlike("^[-0-9]"), F.coalesce(F.try_variant_get(value, "$", "decimal(38,15)").cast("string"),
                                                      F.try_variant_get(value, "$", "double").cast("string")))
    return F.coalesce(number, F.nullif(text, F.lit("null")))


def setting(held: Column, name: str) -> Column:
    """One setting of an object as comparable text; letters count in either case."""
    default = None if DEFAULTS[name] is None else json.dumps(DEFAULTS[name])
    value = F.coalesce(comparable(F.try_element_at(held, F.lit(name))), F.lit(default))
    return F.upper(value) if name in LETTER_FIELDS else value
