"""Strict event contracts as column expressions.

Raw message bytes are decoded and parsed into VARIANT once; every rule is a
plain expression over that value, so validation runs vectorised on the
executors for batch tables and streams alike. JSON types are read from
``schema_of_variant``: integers are BIGINT, decimals DECIMAL(p,s), exponent
or out-of-range numbers DOUBLE, so "an integer" and "a number" can be told
apart without casting. Tokens such as NaN or Infinity are not JSON and fail
to parse. A repeated key keeps its last occurrence (session setting
``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE_ERROR = "UnicodeDecodeError"
VALIDATION_ERROR = "ValidationError"

TRANSACTION_EVENT_KEYS = ["event_id", "transaction_id", "event_time", "amount", "transaction_dt", "product_cd",
                          "card_features", "address_features", "email_domain_features", "identity_features",
                          "schema_version"]
FEATURE_MAPS = ["card_features", "address_features", "email_domain_features", "identity_features"]
LABEL_EVENT_KEYS = ["event_id", "transaction_id", "labeled_at", "is_fraud", "label_source", "schema_version"]

# An ISO-8601 text that ends in a zone designator: 'Z' or a +/-hh[:mm] offset.
ZONED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)\z"
# The same without separators, as in 20260610T120000Z.
BASIC_TIME_PATTERN = r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2}(?:\.\d+)?)([Zz]|[+-]\d{2}(?::?\d{2})?)\z"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Only numbers with an exponent or hundreds of digits can exceed a double.
LARGE_NUMBER = r"-?\d[\d.]*[eE][+-]?\d+|\d{300,}"


def decoded_text(value: Column) -> Column:
    return value.cast("string")


def utf8_ok(value: Column) -> Column:
    """A missing payload counts as empty text (valid UTF-8, invalid JSON)."""
    return F.coalesce(F.is_valid_utf8(decoded_text(value)), F.lit(True))


def enclosed(text: Column) -> Column:
    """The text parsed as the first of two array elements, the second being a
    hash of the text. Anything after the first JSON value (more text, another
    value, a stray bracket) breaks that shape, which a plain parse would let pass."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.xxhash64(text).cast("string"), F.lit('"]')))


def single_value(pair: Column, text: Column) -> Column:
    """The one JSON value of ``text`` from its enclosed parse; NULL if there is not exactly one."""
    whole = (F.try_variant_get(pair, "$[1]", "string") == F.xxhash64(text).cast("string")) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def _get(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """Type name of a top-level field: NULL when absent, VOID for JSON null."""
    return F.schema_of_variant(_get(v, name))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_number_type(t: Column) -> Column:
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def no_non_finite(text: Column) -> Column:
    """True unless the JSON text holds a number beyond the range of a double,
    at any depth. Strings are blanked first, so their content doesn't matter."""
    numbers = F.regexp_extract_all(F.regexp_replace(text, JSON_STRING, '""'), F.lit(LARGE_NUMBER), F.lit(0))
    return F.coalesce(~text.rlike(LARGE_NUMBER) | F.forall(numbers, lambda n: F.abs(n.try_cast("double")) < F.lit(float("inf"))), F.lit(True))


def only_keys(keys: Column, allowed: list[str]) -> Column:
    """``keys`` is the top-level key list of the payload (json_object_keys)."""
    return F.coalesce(F.size(F.array_except(keys, F.array(*[F.lit(k) for k in allowed]))) == 0, F.lit(False))


def has_keys(keys: Column, required: list[str]) -> Column:
    return F.coalesce(F.size(F.array_except(F.array(*[F.lit(k) for k in required]), keys)) == 0, F.lit(False))


def parsed_columns(value: Column) -> dict[str, Column]:
    """The per-record values every rule reads, to be projected once (as
    ``_pair``, ``_keys``, ``_utf8``, ``_finite``) so the payload is parsed a single time."""
    text = decoded_text(value)
    return {"_pair": enclosed(text), "_keys": F.json_object_keys(text), "_utf8": utf8_ok(value), "_finite": no_non_finite(text)}


def non_empty_string(v: Column, name: str) -> Column:
    s = F.try_variant_get(v, f"$.{name}", "string")
    return F.coalesce((json_type(v, name) == "STRING") & (F.length(s) > 0), F.lit(False))


def positive_integer(v: Column, name: str) -> Column:
    """A JSON integer above 0 that fits a bigint, the type it is stored as."""
    x = F.try_variant_get(v, f"$.{name}", "bigint")
    return F.coalesce((json_type(v, name) == "BIGINT") & (x > 0), F.lit(False))


def _extended(s: Column) -> Column:
    """A time in basic form written with separators; other texts unchanged."""
    return F.regexp_replace(s, BASIC_TIME_PATTERN, "$1-$2-$3T$4:$5:$6$7")


def zoned_time(v: Column, name: str) -> Column:
    s = _extended(F.try_variant_get(v, f"$.{name}", "string"))
    return F.coalesce((json_type(v, name) == "STRING") & s.rlike(ZONED_TIME_PATTERN)
                      & F.try_to_timestamp(s).isNotNull(), F.lit(False))


def zoned_timestamp(v: Column, name: str) -> Column:
    return F.try_to_timestamp(_extended(F.try_variant_get(v, f"$.{name}", "string")))


def non_negative_number(v: Column, name: str) -> Column:
    x = F.try_variant_get(v, f"$.{name}", "double")
    return F.coalesce(is_number_type(json_type(v, name)) & finite(x) & (x >= 0), F.lit(False))


def optional_non_negative_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isNull() | (t == "VOID") | non_negative_number(v, name)


def optional_object(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isNull() | F.coalesce(t.startswith("OBJECT"), F.lit(False))


def transaction_event_rules(v: Column, keys: Column, ok_utf8: Column, all_finite: Column) -> tuple[Column, Column]:
    """(valid, error_type) of a raw transaction event from its parsed columns."""
    rules = [
        is_object(v),
        all_finite,
        only_keys(keys, TRANSACTION_EVENT_KEYS),
        non_empty_string(v, "event_id"),
        positive_integer(v, "transaction_id"),
        zoned_time(v, "event_time"),
        non_negative_number(v, "amount"),
        optional_non_negative_number(v, "transaction_dt"),
        non_empty_string(v, "product_cd"),
        non_empty_string(v, "schema_version"),
        *[optional_object(v, m) for m in FEATURE_MAPS],
    ]
    valid = ok_utf8
    for r in rules:
        valid = valid & F.coalesce(r, F.lit(False))
    error = (F.when(~ok_utf8, F.lit(UNICODE_ERROR)).when(~valid, F.lit(VALIDATION_ERROR))
             .otherwise(F.lit(None).cast("string")))
    return valid, error


def label_event_rules(v: Column, keys: Column, ok_utf8: Column) -> Column:
    """Whether a raw fraud label message is valid, from its parsed columns."""
    rules = [
        is_object(v),
        only_keys(keys, LABEL_EVENT_KEYS),
        has_keys(keys, LABEL_EVENT_KEYS),
        non_empty_string(v, "event_id"),
        positive_integer(v, "transaction_id"),
        zoned_time(v, "labeled_at"),
        F.coalesce(json_type(v, "is_fraud") == "BOOLEAN", F.lit(False)),
        non_empty_string(v, "label_source"),
        non_empty_string(v, "schema_version"),
    ]
    valid = ok_utf8
    for r in rules:
        valid = valid & F.coalesce(r, F.lit(False))
    return valid


def label_event_error(valid: Column, ok_utf8: Column) -> Column:
    """Why a fraud label message was rejected; NULL for a valid one."""
    return (F.when(~ok_utf8, F.lit(UNICODE_ERROR)).when(~valid, F.lit(VALIDATION_ERROR))
            .otherwise(F.lit(None).cast("string")))


def feature_map(v: Column, name: str) -> Column:
    m = F.try_variant_get(v, f"$.{name}", "map<string, variant>")
    return F.coalesce(m, F.create_map().cast("map<string, variant>"))


def merged_features(v: Column) -> Column:
    """card, address, email-domain and identity maps merged in that order;
    a later map's key replaces an earlier one (LAST_WIN dedup policy)."""
    return F.map_concat(*[feature_map(v, m) for m in FEATURE_MAPS])


def map_entry(m: Column, key: str, as_type: str) -> Column:
    return F.try_variant_get(F.try_element_at(m, F.lit(key)), "$", as_type)
