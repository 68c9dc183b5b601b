"""Strict parsing of JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.binding import evaluate_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse the text into a struct with the given fields, or return null unless it is exactly one JSON object.

    `from_json` alone ignores trailing content and returns partial results for truncated input. To detect
    both, the text is wrapped in an array and followed by a sentinel: its own hash, which it cannot
    contain. The sentinel is parsed as the second element only if the text is exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"_mark":'), sentinel, F.lit("}]")
    )
    parsed = F.from_json(
        wrapped_json, f"array<struct<{fields}, _mark: bigint>>", _STRICT_JSON_OPTIONS
    )
    return evaluate_once(
        parsed,
        lambda values: F.when(
            F.get(values, 1)["_mark"] == sentinel, F.get(values, 0).dropFields("_mark")
        ),
    )


def parse_json_array(text: Column, array_field: str, fields: Sequence[str]) -> Column:
    """Parse an array field of a JSON object into an array of variants, preserving at least `fields`.

    Variants do not allow duplicate keys. If parsing fails for that reason, fall back to parsing only `fields`.
    """
    element_schema = ", ".join(f"{field} variant" for field in fields)

    def parse_selected_fields(element: Column) -> Column:
        return F.to_variant_object(
            F.from_json(element, element_schema, _STRICT_JSON_OPTIONS)
        )

    return F.coalesce(
        parse_json_object(text, f"{array_field}: array<variant>")[array_field],
        F.transform(
            parse_json_object(text, f"{array_field}: array<string>")[array_field],
            parse_selected_fields,
        ),
    )


def get_json_string(variant: Column, field: str) -> Column:
    """Return a field of a variant object if it is a JSON string, otherwise null."""
    field_value = F.try_variant_get(variant, f"$.{field}", "variant")
    return F.when(
        F.schema_of_variant(field_value) == "STRING", field_value.cast("string")
    )


def get_json_number(variant: Column, field: str) -> Column:
    """Return a field of a variant object as a double if it is a JSON number, otherwise null."""
    field_value = F.try_variant_get(variant, f"$.{field}", "variant")
    field_type = F.substring_index(F.schema_of_variant(field_value), "(", 1)
    return F.when(
        field_type.isin("BIGINT", "DECIMAL", "DOUBLE"), field_value.cast("double")
    )
