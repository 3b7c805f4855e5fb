"""Strict JSON parsing with `from_json`.

`from_json` coerces any value to text when the schema asks for a string, so `7` and `"7"` are indistinguishable. To
preserve types, a document is first *tagged*: every JSON string, including field names, is prefixed with a space. A
parsed value is then a string if it starts with a space, an object if it starts with a brace, and so on. VARIANT also
preserves types, but has slower field extraction and rejects duplicate keys by default.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"


def tag_strings(json: str) -> str:
    """Insert a space after every string delimiter. After a closing quote, it is insignificant whitespace.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so all remaining quotes are delimiters.
    """
    unicode_escaped = (
        rf"""replace(replace({json}, r'\\', r'\u005c'), r'\"', r'\u0022')"""
    )
    return f"""replace(IF(contains({json}, chr(92)), {unicode_escaped}, {json}), '"', '" ')"""


def untag_strings(value: str) -> str:
    """Strip the tags from the JSON text of a parsed array or object."""
    return rf"""regexp_replace({value}, r'(?<!\\)" ', '"')"""


def build_struct_type(
    names: Iterable[str], type_overrides: Mapping[str, str] | None = None
) -> str:
    """Build the DDL struct type for a tagged object. Fields are strings unless listed in `type_overrides`."""
    return (
        "struct<"
        + ",".join(
            f"` {name}`:{(type_overrides or {}).get(name, 'string')}" for name in names
        )
        + ">"
    )


def field(struct: str, name: str) -> str:
    """Select a field from a struct whose schema was created by `build_struct_type`."""
    return f"{struct}.` {name}`"


def parse_document(tagged_json: str, struct_type: str) -> str:
    """Parse a complete tagged JSON document. Pass the result to `extract_document_object`.

    The parser stops after the first value and ignores trailing content. To detect that, the document is parsed as
    the first element of an array, which must end with a sentinel that cannot occur in tagged JSON.
    """
    element_type = struct_type.replace("struct<", "struct<last:int,", 1).replace(
        ",>", ">"
    )
    wrapped_json = f"""concat('{{"values":[', {tagged_json}, ',{{"last":1}}]}}')"""
    return f"from_json({wrapped_json}, 'values array<{element_type}>, bad string', {_STRICT_JSON_OPTIONS})"


def extract_document_object(document: str, ignore_mismatch: str = "false") -> str:
    """Return a parsed document's struct, or null unless the input was exactly one object matching the schema.

    The parser reports a type mismatch even if a later duplicate key overrides the offending value. Use the
    `ignore_mismatch` SQL predicate to accept such documents.
    """
    is_valid = f"({document}.bad IS NULL OR {ignore_mismatch}) AND get({document}.values, 1).last = 1"
    return f"IF({is_valid}, {document}.values[0], NULL)"


def is_object_document(tagged_json: str) -> str:
    """Check whether a tagged document is exactly one JSON object, regardless of its fields."""
    object_with_sentinel = (
        "struct(array(struct(NULL), struct(1)), CAST(NULL AS STRING))"
    )
    return f"({parse_document(tagged_json, build_struct_type([]))} <=> {object_with_sentinel})"


def parse_object(tagged_json: str, struct_type: str) -> str:
    """Parse tagged JSON into a struct. The input must already be known to be an object."""
    return f"from_json({tagged_json}, '{struct_type}', {_STRICT_JSON_OPTIONS})"


def as_string(value: str) -> str:
    """Return a parsed value as a string, or null if it has another JSON type."""
    return f"IF(startswith({value}, ' '), substring({value}, 2), NULL)"


def is_object(value: str) -> str:
    """Check whether a parsed value is a JSON object, i.e. starts with an opening brace."""
    return f"startswith({value}, chr(123))"


def as_object(value: str, struct_type: str) -> str:
    """Return a parsed value as a struct, or null if it is not a JSON object."""
    return parse_object(f"IF({is_object(value)}, {value}, NULL)", struct_type)


def as_list(value: str, element_type: str = "string") -> str:
    """Return a parsed value as an array, or null if it is not a JSON array of `element_type`."""
    return f"from_json(IF(startswith({value}, '['), {value}, NULL), 'array<{element_type}>')"


def most_fields(json: str) -> str:
    """Return an upper bound on the number of fields, including nested ones. Counts colons to avoid parsing."""
    return f"(octet_length({json}) - octet_length(replace({json}, ':')))"


def count_non_null_fields(struct: str, names: Iterable[str]) -> str:
    """Count how many of the named fields in a parsed object are non-null."""
    return (
        "("
        + " + ".join(
            [f"int({field(struct, name)} IS NOT NULL)" for name in names] or ["0"]
        )
        + ")"
    )


def field_names(value: str) -> str:
    """Return the tagged keys of a JSON object string, including keys with null values."""
    return f"json_object_keys({value})"
