"""Strict JSON parsing and serialization."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, to_json

# Passing options also disables Spark's JSON schema pruning, which would otherwise make a document's
# validity depend on the fields that a query selects.
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_bad')"

# Sentinel key marking the end of the input. Generated randomly per process, so ingested data cannot contain it.
_END_SENTINEL = f"end_{secrets.token_hex(16)}"


def parse_strict_json(json_col: str, fields: str = "") -> Column:
    """Parse ``json_col`` as exactly one complete JSON object with the given ``fields`` (DDL).

    Returns null for any other input or on a field type mismatch; values are never coerced, and extra keys are
    ignored. ``from_json`` alone stops after the first value and accepts trailing content, so the text is wrapped
    in an array and followed by a sentinel that the parser reaches only if the document is complete.
    """
    schema = (
        f"STRUCT<{fields}, {_END_SENTINEL}: BOOLEAN>"
        if fields
        else f"STRUCT<{_END_SENTINEL}: BOOLEAN>"
    )
    wrapped = (
        f"""concat('{{"_values":[', {json_col}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    )
    parsed = f"from_json({wrapped}, '_values ARRAY<{schema}>, _bad STRING', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"p._bad IS NULL AND size(p._values) = 2 AND get(p._values, 1).{_END_SENTINEL}"
    )
    return expr(
        f"transform(array({parsed}), p -> if({is_valid}, p._values[0], NULL))[0]"
    )


def variant_value_or_null(variant: str, data_type: str) -> Column:
    """Cast a VARIANT field to ``STRING``, ``INT`` or ``BIGINT``, returning null on a type mismatch."""
    json_type = "STRING" if data_type == "STRING" else "BIGINT"
    return expr(
        f"if(schema_of_variant({variant}) = '{json_type}', try_cast({variant} AS {data_type}), NULL)"
    )


def json_text(*columns: Column | str) -> Column:
    """Serialize the columns to a JSON object, including null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})
