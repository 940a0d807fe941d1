"""Parsers for JSON post payloads: timeline pages, envelopes and raw statuses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.schemas import ENVELOPE
from moodlake.session import allow_duplicate_json_keys

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

# Unlike strict JSON, `json_array_length` allows single quotes and raw control characters in strings.
_STRICT_JSON_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1F]++|\\.)*+")*+\z"""

# Raw status fields retained in silver. Tags are parsed as variants so that one element of the
# wrong type doesn't null out the whole array.
_STATUS_FIELDS = """struct<
    reblogs_count: int, favourites_count: int, replies_count: int, quotes_count: int,
    application: struct<name: string>,
    account: struct<followers_count: int, following_count: int, statuses_count: int, bot: boolean>,
    tags: array<variant>
>"""

# Maps Spark variant type names to JSON types. All other variant types are JSON numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def parse_json_document(text: Column, data_type: str) -> Column:
    """Parse a single well-formed JSON document of the given type; return null for other input.

    A field of the wrong type becomes null without affecting its siblings, and duplicate keys keep
    the last value. `from_json` also ignores trailing text and continues after some syntax errors,
    so the text is validated with two wrappers: an object whose final sentinel field must be parsed,
    and an array for which `json_array_length` must be 1. Trailing text cannot satisfy both.
    """
    if "variant" in data_type:
        allow_duplicate_json_keys()
    wrapped = F.concat(F.lit('{"document":'), text, F.lit(',"complete":true}'))
    wrapper_schema = f"document {data_type}, complete boolean, doubtful string"
    is_one_value = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    is_one_field = F.json_array_length(F.concat(F.lit('[{"":'), text, F.lit("}]"))) == 1

    def extract_if_valid(parsed: Column) -> Column:
        # `from_json` output is unreliable after an error, so fully validate corrupt records.
        is_valid = parsed["doubtful"].isNull() | is_one_field & text.rlike(
            _STRICT_JSON_STRINGS_PATTERN
        )
        return F.when(parsed["complete"] & is_one_value & is_valid, parsed["document"])

    return bind_once(
        F.from_json(wrapped, wrapper_schema, _JSON_OPTIONS), extract_if_valid
    )


def parse_json_objects(text: Column, struct_type: str) -> Column:
    """Parse a JSON array into structs of the given type; non-object elements become null."""
    parsed_as_structs = parse_json_document(text, f"array<{struct_type}>")
    parsed_via_variants = F.transform(
        parse_json_document(text, "array<variant>"),
        lambda element: F.try_variant_get(element, "$", struct_type),
    )
    return F.coalesce(parsed_as_structs, parsed_via_variants)


def parse_envelope(value: Column, data_type: str = ENVELOPE.simpleString()) -> Column:
    """Parse a broker record's bytes; return null unless they are a UTF-8 JSON object.

    Pass a narrower `data_type` to skip fields, especially the large `raw` field.
    """
    return parse_json_document(F.try_validate_utf8(value.cast("string")), data_type)


def parse_status(raw: Column) -> Column:
    """Parse counters, client, account details and tags from a raw status."""
    return parse_json_document(raw, _STATUS_FIELDS)


def get_variant_text(variant: Column, path: str = "$") -> Column:
    """Return a JSON value as text: strings unquoted, null or missing as null, others as JSON."""
    return F.try_variant_get(variant, path, "string")


def extract_tag_names(tags: Column) -> Column:
    """Extract tag names, preserving order, duplicates and nulls; a null array becomes empty."""
    names = F.transform(tags, lambda tag: get_variant_text(tag, "$.name"))
    return F.coalesce(names, F.array().cast("array<string>"))


def json_type(variant: Column) -> Column:
    """Return a variant's JSON type: string, number, boolean, object, array or null."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    spark_type = F.coalesce(F.schema_of_variant(variant), F.lit("VOID"))
    return F.coalesce(type_map[F.substring_index(spark_type, "<", 1)], F.lit("number"))
