"""JSON encoding and decoding of tick records (topic values and landing-zone lines)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import TICK_FIELDS


# Text fields and the price are parsed as variants, which keep the JSON type of the field itself.
_TICK_FIELDS = "symbol:variant,price_usd:variant,timestamp:bigint,ingest_time:variant"

# Closes the array in which a text is parsed.
_MARK = "#end"


def parse_one_object(text: Column, fields: str, **options: str) -> Column:
    """``text`` parsed as a JSON object with the given ``fields`` (DDL), for ``only_object`` to check.

    Spark's parser ignores what follows a complete value. The text is therefore parsed as the first element of an
    array that ends with an object of our own: whatever else the text holds displaces that one or hides it.
    """
    return _parse_framed(text, f"struct<{fields},`{_MARK}`:int>", options)


def _parse_framed(text: Column, element: str, options: dict[str, str]) -> Column:
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":1}}]'))
    return F.when(text.rlike(r"^\s*\{"), F.from_json(framed, f"array<{element}>", {"allowSingleQuotes": "false", **options}))


def only_object(parsed: Column) -> Column:
    """The object that ``parse_one_object`` has read; null unless the text is exactly one JSON object."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_MARK] == 1), F.get(parsed, F.lit(0)))


def parse_entries(text: Column) -> Column:
    """``text`` parsed as a JSON object with any fields, for ``only_entries`` to check."""
    return _parse_framed(text, "map<string,variant>", {})


def only_entries(parsed: Column) -> Column:
    """The ``(key, value)`` entries of the object that ``parse_entries`` has read, the last one of each key; null unless
    the text is exactly one JSON object."""
    entries, keys = F.map_entries(F.get(parsed, F.lit(0))), F.map_keys(F.get(parsed, F.lit(0)))
    last = F.filter(entries, lambda entry, at: ~F.array_contains(F.slice(keys, at + 2, F.size(keys)), entry["key"]))
    whole = (F.size(parsed) == 2) & F.array_contains(F.map_keys(F.get(parsed, F.lit(1))), _MARK)
    return F.when(whole, F.when(F.size(F.array_distinct(keys)) < F.size(keys), last).otherwise(entries))


def json_text(value: Column) -> Column:
    """The text of a variant that holds a JSON string; null for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def json_number(value: Column, text: Column, name: str) -> Column:
    """The double of a variant that holds a JSON number; null for any other JSON type.

    A variant keeps no sign of zero, so that is looked up in ``text``, where the number belongs to the field ``name``.
    """
    kind = F.schema_of_variant(value)
    is_number = (kind == "BIGINT") | (kind == "DOUBLE") | kind.startswith("DECIMAL")
    number = F.variant_get(value, "$", "double")
    return F.when(is_number & (number == 0) & text.rlike(rf'"{name}"\s*:\s*-'), F.lit(-0.0)).when(is_number, number)


def parse_tick_json(text: Column) -> Column:
    """Spark's parse of tick JSON with the explicit schema (before the type checks of ``typed_tick_fields``)."""
    return parse_one_object(text, _TICK_FIELDS)


def parse_fence() -> Column:
    """A cheap non-deterministic column to add to the projection that parses JSON.

    Spark does not push filters through a projection holding a non-deterministic expression. Without
    it, a later ``where`` on a decoded field is pushed below the parse with the parse substituted
    into its condition, and the optimizer then prunes that into one more parse per referenced field.
    Refer to it with ``fence_holds`` so that column pruning keeps it.
    """
    return F.spark_partition_id()


def fence_holds(fence: Column) -> Column:
    """A condition that is always true but keeps the fence column referenced."""
    return fence >= 0


def typed_tick_fields(parsed: Column, text: Column, readable: Column | None = None) -> list[Column]:
    """The four tick fields of ``parsed`` (from ``parse_tick_json(text)``), each null unless its JSON
    type is right: text fields must be JSON strings, the price a JSON number (a quoted price is not),
    the timestamp a JSON integer. All four are null unless ``text`` is one JSON object (and
    ``readable``, when given, holds). NaN, Infinity and -Infinity tokens are read as doubles.

    Pass ``parsed`` as a column of an earlier projection (see ``parse_fence``): taking fields of
    ``from_json`` directly lets the optimizer split it into one parse per field.
    """
    tick = only_object(parsed)
    if readable is not None:
        tick = F.when(readable, tick)
    return [
        json_text(tick["symbol"]).alias("symbol"),
        json_number(tick["price_usd"], text, "price_usd").alias("price_usd"),
        tick["timestamp"].alias("timestamp"),
        json_text(tick["ingest_time"]).alias("ingest_time"),
    ]


def encode_tick_value(*cols: Column) -> Column:
    """The tick fields of the current row (or ``cols``) as a UTF-8 JSON object (binary).

    Null fields are left out; NaN and infinite prices are written as the tokens NaN, Infinity and
    -Infinity, and doubles are written in their shortest exact form, so decoding gives back every bit.
    """
    fields = list(cols) or [F.col(name) for name in TICK_FIELDS]
    # Spark quotes non-finite doubles ("NaN"); the topic format writes the bare tokens. Inside a
    # JSON string every quote is escaped, so this pattern can only match the price field itself.
    text = F.regexp_replace(
        F.to_json(F.struct(*fields)), r'"price_usd":"(NaN|Infinity|-Infinity)"', r'"price_usd":$1'
    )
    return text.cast("binary")
