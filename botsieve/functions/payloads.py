"""JSON payload handling for topic messages and log lines.

Payloads are parsed with Spark's VARIANT parser (``try_parse_json``), which
never fails a job, and every field is type checked: a key holding a value of
the wrong JSON type reads as null instead of being coerced.

The helpers that take a DataFrame add their intermediate results as columns
one step at a time. A parsed payload is referenced by every field, and as a
separate projection it is computed once per row instead of once per use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space: space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"


def payload_text(value: Column) -> Column:
    """Binary payload as UTF-8 text; invalid UTF-8 or a null value gives null."""
    return F.try_validate_utf8(value.cast("string"))


def strip_trailing_comma(text: Column) -> Column:
    """Remove one trailing comma, as JSON-lines writers that frame arrays leave behind."""
    return F.regexp_replace(text, ",$", "")


def _framed(text: Column, first: str, last: str) -> Column:
    return text.startswith(first) & text.endswith(last) & (F.length(text) >= 2)


def normalized_json_text(text: Column) -> Column:
    """Drop surrounding JSON white space and one trailing comma.

    Trimming takes as long as parsing, so texts that begin and end as objects do are left as they are.
    """
    trimmed = F.trim(text, F.lit(JSON_SPACE))
    return F.when(_framed(text, "{", "}"), text).otherwise(F.trim(strip_trailing_comma(trimmed), F.lit(JSON_SPACE)))


# Follows the payload in an array. A parser that stops early never gets there, and no payload can know it.
_END_OF_PAYLOAD = uuid.uuid4().hex


def _in_array(text: Column) -> Column:
    """VARIANT array of the text's value and an end mark; text with anything after its first value gives another one."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_OF_PAYLOAD}"]')))


def _only_value(array: Column) -> Column:
    """The value of a text that is exactly one JSON value, from its array; else null."""
    return F.when(
        F.try_variant_get(array, "$[1]", "string") == _END_OF_PAYLOAD, F.try_variant_get(array, "$[0]", "variant")
    )


def json_object(text: Column) -> Column:
    """VARIANT of normalized text that is exactly one JSON object, else null.

    An object that has a key twice is damaged: readers disagree on which value counts.
    """
    return F.when(_framed(text, "{", "}"), _only_value(_in_array(text)))


def with_json_object(df: DataFrame, text: Column, out: str, unwrap_string: bool = False) -> DataFrame:
    """Add column ``out``: the JSON object in ``text``, or null.

    The text loses surrounding white space and one trailing comma first. With
    ``unwrap_string``, a JSON string whose content is an object (an event
    encoded twice) yields that object; one level of wrapping is undone. The
    normalized text is kept as ``<out>_text`` and, with ``unwrap_string``, the
    unwrapped content as ``<out>_inner``. Each payload is parsed once, plus
    once more only when it is a wrapped string.
    """
    t = F.col(f"{out}_text")
    df = df.withColumn(f"{out}_text", text).withColumn(f"{out}_text", normalized_json_text(t))
    if not unwrap_string:
        return df.withColumn(out, json_object(t))
    candidate = t.startswith("{") | t.startswith('"')
    df = df.withColumn(f"{out}_array", F.when(candidate, _in_array(t)))
    df = df.withColumn(f"{out}_parsed", _only_value(F.col(f"{out}_array")))
    parsed = F.col(f"{out}_parsed")
    df = df.withColumn(
        f"{out}_inner",
        F.trim(F.when(_framed(t, '"', '"'), F.try_variant_get(parsed, "$", "string")), F.lit(JSON_SPACE)),
    )
    inner = F.col(f"{out}_inner")
    direct = F.when(_framed(t, "{", "}"), parsed)
    return df.withColumn(out, F.coalesce(direct, json_object(inner))).drop(f"{out}_array", f"{out}_parsed")


def with_json_fields(df: DataFrame, obj: str, fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Add typed columns read from the VARIANT object column ``obj``.

    ``fields`` maps an output name to (JSON key, kind). ``kind`` is
    ``"bigint"`` for JSON integers that fit a long, or ``"string"`` for JSON
    strings. A missing key, JSON null, or a value of another type gives null.
    """
    raws = {name: F.try_variant_get(F.col(obj), f"$.{key}", "variant") for name, (key, _) in fields.items()}
    df = df.select("*", *[raw.alias(f"_raw_{name}") for name, raw in raws.items()])
    typed = []
    for name, (_, kind) in fields.items():
        raw = F.col(f"_raw_{name}")
        expected = {"bigint": "BIGINT", "string": "STRING"}[kind]
        typed.append(F.when(F.schema_of_variant(raw) == F.lit(expected), F.try_variant_get(raw, "$", kind)).alias(name))
    return df.select("*", *typed).drop(*[f"_raw_{name}" for name in fields])


def has_key(obj: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return F.try_variant_get(obj, f"$.{key}", "variant").isNotNull()


def encode_logger_line(event_time: Column, category_id: Column, ip: Column, interaction_type: Column) -> Column:
    """One traffic-logger JSON line: keys unix_time (epoch seconds), category_id, ip, type.

    Nulls are written as JSON null, never omitted.
    """
    return F.to_json(
        F.struct(
            F.unix_seconds(event_time).alias("unix_time"),
            category_id.cast("long").alias("category_id"),
            ip.alias("ip"),
            interaction_type.alias("type"),
        ),
        {"ignoreNullFields": "false"},
    )


def encode_consumer_payload(event_time: Column, category_id: Column, ip: Column, interaction_type: Column) -> Column:
    """One consumer-dialect payload (see :func:`consumer_payload`) of a typed interaction."""
    return consumer_payload(F.unix_millis(event_time), category_id, ip, interaction_type)


def consumer_payload(unix_time: Column, category_id: Column, ip: Column, interaction_type: Column) -> Column:
    """One consumer-dialect payload as UTF-8 bytes: unix_time (epoch milliseconds),
    category_id, ip, interactionType; nulls written as JSON null."""
    return F.encode(
        F.to_json(
            F.struct(
                unix_time.alias("unix_time"),
                category_id.cast("long").alias("category_id"),
                ip.alias("ip"),
                interaction_type.alias("interactionType"),
            ),
            {"ignoreNullFields": "false"},
        ),
        "UTF-8",
    )
