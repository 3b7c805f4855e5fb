"""Schemas for the exchange's records, and the Spark SQL expressions that decode and validate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oddslake.functions import strict_json
from oddslake.functions.ladders import EMPTY_LADDER, PRICE, QUANTITY
from oddslake.functions.strict_json import as_list, as_string, untag_strings
from oddslake.functions.text import quote_literals


@dataclass(frozen=True)
class FieldType:
    """Parsing and validation rules for a field type.

    Attributes:
        description: The expected value, as worded in a rejected record's `reason`.
        read: SQL template that casts the parsed value `{v}` to this type, or to null on a type mismatch.
        sound: SQL predicate template that checks whether the typed `{value}` is valid.
        blank_is_null: Whether an empty string is treated as null.
    """

    description: str
    read: str
    sound: str = "{value} IS NOT NULL"
    blank_is_null: bool = False


@dataclass(frozen=True)
class Field:
    """A field in a record schema.

    A `required` field must be present and non-null. A field with a `default` may be missing but not null. Any other
    field may be missing or null. `column` overrides the output column name. If `used` is false, the field is
    validated but dropped from the output.
    """

    name: str
    kind: FieldType
    required: bool = False
    default: str | None = None
    column: str | None = None
    used: bool = True


_PARSE_BIGINT_SQL = r"try_cast(IF(NOT startswith({v}, ' ') OR {v} RLIKE r'^ \d+\z', {v}, NULL) AS BIGINT)"
_ISO_MINUTE = r"^ \d\d\d\d-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)\z"
_SECONDS_TO_YEAR_10000 = 253_402_300_800


def _parse_decimal_sql(value_sql: str, sql_type: str) -> str:
    return rf"try_cast(IF({value_sql} RLIKE r'^ [+-]?(\d+(\.\d*)?|\.\d+)\z', {value_sql}, NULL) AS {sql_type})"


def _decimal_type(sql_type: str) -> FieldType:
    return FieldType(
        f"a string holding a {sql_type}",
        _parse_decimal_sql("{v}", sql_type),
        blank_is_null=True,
    )


def _epoch_type(unit: str, units_per_second: int) -> FieldType:
    range_check_sql = (
        f"{{value}} >= 0 AND {{value}} < {_SECONDS_TO_YEAR_10000 * units_per_second}"
    )
    return FieldType(
        f"epoch {unit} up to the year 9999", _PARSE_BIGINT_SQL, range_check_sql
    )


TEXT = FieldType("a string", as_string("{v}"))
TEXT_OR_INTEGER = FieldType(
    "a string or an integer",
    rf"coalesce({TEXT.read}, IF({{v}} RLIKE r'^-?\d+\z', {{v}}, NULL))",
)
INTEGER = FieldType("a 64-bit integer", _PARSE_BIGINT_SQL)
BOOLEAN = FieldType(
    "true or false", "CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END"
)
EPOCH_MILLIS = _epoch_type("milliseconds", 1000)
EPOCH_SECONDS = _epoch_type("seconds", 1)
ISO_TIMESTAMP = FieldType(
    "an ISO 8601 time with a zone",
    rf"""try_cast(CASE WHEN {{v}} RLIKE r'{_ISO_MINUTE}:\d\d(\.\d+)?{_ISO_ZONE}' THEN {{v}}
        WHEN {{v}} RLIKE r'{_ISO_MINUTE}{_ISO_ZONE}' THEN regexp_replace({{v}}, r'{_ISO_MINUTE}', '$0:00')
        END AS TIMESTAMP)""",
)
DOLLARS = _decimal_type(PRICE)
SIZE = _decimal_type(QUANTITY)
TRADE_SIZE = _decimal_type("decimal(12,2)")
LEVELS = FieldType(
    "a list of [price, quantity] pairs",
    f"""transform({as_list("{v}", "array<string>")}, pair -> IF(array_size(pair) = 2, named_struct(
        'price', {_parse_decimal_sql("pair[0]", PRICE)}, 'qty', {_parse_decimal_sql("pair[1]", QUANTITY)}), NULL))""",
    "forall({value}, level -> level.price IS NOT NULL AND level.qty IS NOT NULL)",
)
TEXT_LIST = FieldType(
    "a list of strings",
    f"transform({as_list('{v}')}, element -> {as_string('element')})",
    "forall({value}, element -> element IS NOT NULL)",
)
OBJECT = FieldType(
    "an object", f"IF({strict_json.is_object('{v}')}, {untag_strings('{v}')}, NULL)"
)
OBJECT_LIST = FieldType(
    "a list of objects",
    f"IF(forall({as_list('{v}')}, element -> {strict_json.is_object('element')}), {untag_strings('{v}')}, NULL)",
)
ANY_LIST = FieldType("a list", "IF(startswith({v}, '['), true, NULL)")
# A nested record is parsed into a struct along with its parent, so only its presence is checked here.
NESTED_RECORD = FieldType("an object", "IF({v} IS NULL, NULL, true)")


def _optional_fields(field_type: FieldType, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, field_type) for name in names)


_MARKET_TICKER = Field("market_ticker", TEXT, required=True, column="ticker")
_EXCHANGE_MARKET_ID = Field("market_id", TEXT, used=False)
_METADATA = Field("additional_metadata", OBJECT)
_TRADE_FIELDS = (
    Field("yes_price_dollars", DOLLARS, required=True),
    Field("no_price_dollars", DOLLARS, required=True),
    Field("count_fp", TRADE_SIZE, required=True),
    *_optional_fields(TEXT, "taker_side", "taker_outcome_side", "taker_book_side"),
    Field("is_block_trade", BOOLEAN, default="false"),
)

# The exchange's wire format, by record type. Undeclared fields are allowed and reported as schema drift.
RECORD_SCHEMAS: dict[str, tuple[Field, ...]] = {
    "envelope": (
        Field("type", TEXT, required=True, column="frame_type"),
        *_optional_fields(INTEGER, "sid", "seq"),
        Field("msg", NESTED_RECORD, default="true", used=False),
    ),
    "orderbook_snapshot": (
        _MARKET_TICKER,
        _EXCHANGE_MARKET_ID,
        Field("yes_dollars_fp", LEVELS, default=EMPTY_LADDER, column="yes_bids"),
        Field("no_dollars_fp", LEVELS, default=EMPTY_LADDER, column="no_bids"),
    ),
    "orderbook_delta": (
        _MARKET_TICKER,
        _EXCHANGE_MARKET_ID,
        Field("price_dollars", DOLLARS, required=True),
        Field("delta_fp", SIZE, required=True),
        Field("side", TEXT, required=True),
        Field("ts_ms", EPOCH_MILLIS),
    ),
    "trade": (
        Field("trade_id", TEXT_OR_INTEGER, required=True),
        _MARKET_TICKER,
        *_TRADE_FIELDS,
        Field("ts_ms", EPOCH_MILLIS, required=True),
    ),
    "market_lifecycle_v2": (
        Field("event_type", TEXT, required=True),
        _MARKET_TICKER,
        *_optional_fields(
            EPOCH_SECONDS, "open_ts", "close_ts", "determination_ts", "settled_ts"
        ),
        *_optional_fields(TEXT, "result", "price_level_structure"),
        Field("settlement_value", DOLLARS),
        Field("is_deactivated", BOOLEAN),
        _METADATA,
    ),
    "series": (
        Field("ticker", TEXT, required=True),
        *_optional_fields(TEXT, "title", "category", "frequency"),
        Field("tags", TEXT_LIST, default="CAST(array() AS array<string>)"),
        Field("settlement_sources", OBJECT_LIST),
        _METADATA,
    ),
    "event": (
        Field("event_ticker", TEXT, required=True),
        Field("series_ticker", TEXT, required=True),
        *_optional_fields(TEXT, "title", "category", "status"),
        *_optional_fields(ISO_TIMESTAMP, "open_time", "close_time"),
        _METADATA,
        Field("markets", ANY_LIST, used=False),
    ),
    "market": (
        Field("ticker", TEXT, required=True),
        Field("event_ticker", TEXT, required=True),
        *_optional_fields(
            TEXT,
            "series_ticker",
            "market_type",
            "title",
            "subtitle",
            "yes_sub_title",
            "no_sub_title",
        ),
        *_optional_fields(ISO_TIMESTAMP, "open_time", "close_time"),
        *_optional_fields(
            TEXT,
            "status",
            "result",
            "rules_primary",
            "rules_secondary",
            "price_level_structure",
        ),
        *_optional_fields(
            DOLLARS,
            "yes_bid_dollars",
            "yes_ask_dollars",
            "no_bid_dollars",
            "no_ask_dollars",
        ),
        Field("last_price_dollars", DOLLARS),
        *_optional_fields(SIZE, "volume_fp", "volume_24h_fp", "open_interest_fp"),
        _METADATA,
    ),
    "polled_trade": (
        Field("trade_id", TEXT, required=True),
        Field("ticker", TEXT, required=True),
        *_TRADE_FIELDS,
        Field("ts_ms", EPOCH_MILLIS),
        Field("created_time", ISO_TIMESTAMP),
    ),
    "polled_book": (
        Field("yes_dollars", LEVELS, default=EMPTY_LADDER, column="yes_bids"),
        Field("no_dollars", LEVELS, default=EMPTY_LADDER, column="no_bids"),
    ),
}

# Optional fields of which at least one must be non-null, by record type.
REQUIRED_ANY_OF = {"polled_trade": ("ts_ms", "created_time")}


def declared_fields(record_types: Sequence[str]) -> dict[str, Field]:
    """Return the record types' fields by name. Types decoded together use one definition for a shared field name."""
    return {
        field.name: field
        for record_type in record_types
        for field in RECORD_SCHEMAS[record_type]
    }


def decode(
    df: DataFrame,
    record_types: Sequence[str],
    json_sql: str,
    raw_column: str,
    max_fields_sql: str | None = None,
) -> DataFrame:
    """Add a typed column for each of the parsed `fields` of the given record types.

    Each row is validated against the schema for its `record_type`; rows of other types pass through unvalidated.
    `reason` holds the validation error for an invalid record, and `unlisted` lists the fields not in its schema.

    Args:
        json_sql: SQL expression for the record's tagged JSON. Evaluated only when its keys are needed: to compute
            `unlisted`, and to distinguish an explicit null from a missing field.
        raw_column: A column whose text contains the record's JSON. If it lacks the substring "null", no field is
            explicitly null.
        max_fields_sql: SQL expression for an upper bound on the record's field count. If that many declared fields
            are non-null, there are no undeclared fields and the JSON is not reparsed for its keys.
    """
    fields = declared_fields(record_types)
    json_keys_sql = strict_json.field_names(json_sql)
    null_checks = [
        f"record_type = '{name}' AND {strict_json.field('fields', field.name)} IS NULL"
        for name in record_types
        for field in RECORD_SCHEMAS[name]
        if field.default
    ]
    needs_json_keys = (
        f"({' OR '.join(null_checks) or 'false'}) AND contains({raw_column}, 'null')"
    )
    with_keys_df = df.selectExpr(
        "*", f"IF({needs_json_keys}, {json_keys_sql}, NULL) AS _names_sent"
    )
    typed_df = with_keys_df.selectExpr(
        "*", *(f"{_value(field)} AS _{name}" for name, field in fields.items())
    )
    reason_cases = " ".join(
        f"WHEN '{name}' THEN {_validation_error_sql(name)}" for name in record_types
    )
    declared_key_cases = " ".join(
        f"WHEN '{name}' THEN array({quote_literals([' ' + f.name for f in RECORD_SCHEMAS[name]])})"
        for name in record_types
    )
    undeclared_sql = f"transform(array_except({json_keys_sql}, CASE record_type {declared_key_cases} END), name -> {as_string('name')})"
    if max_fields_sql:
        non_null_count_cases = " ".join(
            f"WHEN '{name}' THEN {strict_json.count_non_null_fields('fields', declared_fields([name]))}"
            for name in record_types
        )
        undeclared_sql = f"IF(fields IS NOT NULL AND CASE record_type {non_null_count_cases} END = {max_fields_sql}, array(), {undeclared_sql})"
    output_exprs = [
        f"_{name} AS {field.column or name}"
        for name, field in fields.items()
        if field.used
    ]
    # Emit the columns through a generator (`inline`) to block predicate pushdown. Otherwise every filter on
    # a decoded column would duplicate the JSON parsing.
    return typed_df.selectExpr(
        *df.columns,
        f"inline(array(struct({', '.join(output_exprs)}, CASE record_type {reason_cases} END AS reason)))",
        f"{undeclared_sql} AS unlisted",
    )


def filter_valid(decoded_df: DataFrame, *record_types: str) -> DataFrame:
    """Return the records that passed validation, optionally restricted to the given types."""
    valid_df = decoded_df.filter("reason IS NULL")
    return filter_by_type(valid_df, *record_types) if record_types else valid_df


def filter_by_type(decoded_df: DataFrame, *record_types: str) -> DataFrame:
    """Return the records of the given types."""
    return decoded_df.filter(f"record_type IN ({quote_literals(record_types)})")


def to_quarantine_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, projected to the quarantine table schema."""
    return decoded_df.filter("reason IS NOT NULL").selectExpr(
        "source", "arrival_no", "item_no", "stage", "received_ts", "reason", "raw"
    )


def _value(field: Field) -> str:
    raw_value_sql = strict_json.field("fields", field.name)
    typed_value_sql = field.kind.read.format(v=raw_value_sql)
    is_missing = f"{raw_value_sql} IS NULL AND array_contains(_names_sent, ' {field.name}') IS NOT TRUE"
    return (
        f"IF({is_missing}, {field.default}, {typed_value_sql})"
        if field.default
        else typed_value_sql
    )


def _validation_error_sql(record_type: str) -> str:
    checks = [("fields IS NULL", "must be an object")]
    for field in RECORD_SCHEMAS[record_type]:
        is_invalid = f"({field.kind.sound.format(value='_' + field.name)}) IS NOT TRUE"
        if not field.required and not field.default:
            raw_value_sql = strict_json.field("fields", field.name)
            is_invalid += (
                f" AND {raw_value_sql} <> ' '"
                if field.kind.blank_is_null
                else f" AND {raw_value_sql} IS NOT NULL"
            )
        checks.append((is_invalid, f"{field.name} must be {field.kind.description}"))
    if any_of_fields := REQUIRED_ANY_OF.get(record_type):
        checks.append(
            (
                " AND ".join(f"_{name} IS NULL" for name in any_of_fields),
                f"needs {' or '.join(any_of_fields)}",
            )
        )
    return (
        "CASE "
        + " ".join(
            f"WHEN {is_invalid} THEN '{record_type}: {message}'"
            for is_invalid, message in checks
        )
        + " END"
    )
