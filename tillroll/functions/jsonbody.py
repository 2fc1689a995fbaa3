"""Checks and member extraction for JSON response bodies, on the JVM via VARIANT."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: VARIANT type names that count as JSON numbers.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_complete_json(text: Column) -> Column:
    """True when the text is exactly one JSON value (surrounding white space allowed).

    Spark's JSON readers stop after the first value and ignore what follows, so the text is
    wrapped as ``[<text>,0]``: that is a valid two-element array exactly when the text is one
    complete value; trailing text either breaks the parse or changes the element count.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2, F.lit(False))


def body_check(body="body") -> dict[str, Column]:
    """Classify a response body.

    Returns columns ``reason`` (``null_body``, ``not_json``, ``not_object`` or null),
    ``is_object`` and ``members`` (number of different top-level keys of an object, else null).
    """
    b = _col(body)
    reason = (
        F.when(b.isNull(), F.lit("null_body"))
        .when(~is_complete_json(b), F.lit("not_json"))
        .when(~b.rlike(r"^\s*\{"), F.lit("not_object"))
    )
    return {
        "reason": reason,
        "is_object": reason.isNull(),
        "members": F.when(reason.isNull(), F.size(F.array_distinct(F.json_object_keys(b)))).cast("int"),
    }


def json_members(body, member: str) -> Column:
    """``map<string, variant>`` of an object member of the body; null when absent or not an object.

    Of a key that the object repeats, the last value counts.
    """
    entries = F.map_entries(F.from_json(_col(body), f"`{member}` map<string, variant>")[member])
    keys_from_end = F.reverse(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(
        F.filter(entries, lambda e, i: F.array_position(keys_from_end, e["key"]) == F.size(entries) - i))


def number_of(value: Column) -> Column:
    """A VARIANT value as double when it is a JSON number, else null (strings are not numbers)."""
    return F.when(F.schema_of_variant(value).rlike(NUMERIC_VARIANT), F.try_variant_get(value, "$", "double"))


def key_date(key: Column) -> Column:
    """The calendar date in a rate key's first ten characters (yyyy-MM-dd), null if invalid."""
    head = F.substring(key, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(head, "yyyy-MM-dd"))


def rate_members(body="body", member: str = "Rate") -> Column:
    """Array of ``struct(key, date, rate)`` for each member of the body's rate object."""
    return F.transform(
        F.map_entries(json_members(body, member)),
        lambda e: F.struct(
            e["key"].alias("key"),
            key_date(e["key"]).alias("date"),
            number_of(e["value"]).alias("rate"),
        ),
    )
