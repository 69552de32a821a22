"""Typed reading of the JSON answer payload.

A payload is parsed once with `from_json` against a declared schema whose
five fields are VARIANT. A VARIANT keeps the JSON type of its value, which is
what tells a quoted number or boolean apart from a real one (a typed schema
would silently convert them), while every other payload field, such as a long
free-text answer, is skipped by the tokenizer instead of being materialized.
Text that is not a JSON object, or is cut off, is caught by the corrupt-record
column and by a check of its first character.

The parsed document and the JSON types of its fields are bound once per row
with a higher-order function (`bind_payload`). Every column that needs them
reads the bound values, so neither the optimizer nor a pushed-down filter can
re-parse the text.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload fields and the canonical column each one fills.
FIELD_COLUMNS = {
    "ruleId": "rule_id",
    "exerciseId": "exercise_id",
    "correct": "correct",
    "progress": "progress",
    "timestamp": "ts_ms",
}
REQUIRED = ["ruleId", "correct", "timestamp", "exerciseId"]

# Accepted JSON types per field, as reported by `schema_of_variant`.
_INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
_ACCEPTED = {
    "ruleId": ["STRING"],
    "exerciseId": ["STRING"],
    "correct": ["BOOLEAN"],
    "timestamp": _INTEGER_TYPES,
}
_SPARK_TYPES = {"ruleId": "string", "exerciseId": "string", "correct": "boolean", "timestamp": "bigint", "progress": "double"}

_JSON_SPACE = " \t\n\r"


# An element that follows the payload, so that its end is seen.
END_MARK = "end of payload"
PAYLOAD_SCHEMA = "array<struct<" + ", ".join(f"{name}: variant" for name in FIELD_COLUMNS) + ", _end: string>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(raw: Column) -> Column:
    """The payload's five fields as a struct of VARIANTs when it is a well-formed
    JSON object, else NULL.

    The parser stops after the first value of a text, so the text is read as the
    first element of an array whose second and last one is known: anything after
    the object, a closing bracket included, keeps that one from its place.
    """
    is_object = F.ltrim(raw, F.lit(_JSON_SPACE)).startswith("{") & F.rtrim(raw, F.lit(_JSON_SPACE)).endswith("}")
    found = F.from_json(F.concat(F.lit("["), raw, F.lit(f',{{"_end": "{END_MARK}"}}]')), PAYLOAD_SCHEMA, STRICT_JSON)
    whole = lambda docs: (F.size(docs) == 2) & (F.get(docs, F.lit(1))["_end"] == END_MARK)
    only = F.transform(F.array(found), lambda docs: F.when(whole(docs), F.get(docs, F.lit(0))))
    return F.when(is_object, only[0])


def bind_types(doc: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Evaluate `body(doc, types)` with the document evaluated once; `types` is described
    at `bind_payload`."""
    def with_doc(doc: Column) -> Column:
        types = F.struct(*[F.schema_of_variant(doc[name]).alias(name) for name in FIELD_COLUMNS])
        return F.transform(F.array(F.struct(doc.alias("doc"), types.alias("types"))), lambda b: body(b["doc"], b["types"]))[0]

    return F.transform(F.array(doc), with_doc)[0]


def bind_payload(raw: Column, body: Callable[[Column, Column], Column]) -> Column:
    """Evaluate `body(doc, types)` with the payload parsed exactly once.

    `doc` is the struct of payload fields (NULL when the payload is not a
    well-formed JSON object) and `types` a struct holding, per field, its JSON
    type name: NULL when absent, 'VOID' for a JSON null.
    """
    return bind_types(parse_document(raw), body)


# What a quoted value must look like to be read as the value that it quotes.
QUOTED = {
    "timestamp": r"^-?(0|[1-9][0-9]*)$",
    "progress": r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$",
    "correct": r"^(true|false)$",
}


def unquoted(doc: Column, types: Column) -> Column:
    """The payload fields with quoted numbers and booleans replaced by what they quote.
    Other text, and text in fields that hold text, stays as it is."""
    fields = []
    for name in FIELD_COLUMNS:
        value = doc[name]
        if name in QUOTED:
            text = F.try_variant_get(value, "$", "string")
            value = F.when((types[name] == "STRING") & text.rlike(QUOTED[name]), F.try_parse_json(text)).otherwise(value)
        fields.append(value.alias(name))
    return F.when(doc.isNotNull(), F.struct(*fields))


def _is_number(type_name: Column) -> Column:
    return type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT", *_INTEGER_TYPES)


def typed_fields(doc: Column, types: Column) -> list[Column]:
    """Canonical payload columns; a field is NULL unless it holds the declared JSON type.

    Any JSON number is a valid progress; an integer reads as the same double.
    """
    out = []
    for name, column in FIELD_COLUMNS.items():
        t = types[name]
        ok = _is_number(t) if name == "progress" else t.isin(*_ACCEPTED[name])
        out.append(F.when(ok, F.try_variant_get(doc[name], "$", _SPARK_TYPES[name])).alias(column))
    return out


def reject_reason(raw: Column, doc: Column, types: Column, level_id: Column) -> Column:
    """Why a log row is not a valid answer, or NULL when it is one.

    The first reason that applies wins: null_payload, malformed_json,
    missing_field, wrong_type, missing_level. Most rows are valid, so that is asked first.
    """
    valid = level_id.isNotNull()
    for name in REQUIRED:
        valid = valid & types[name].isin(*_ACCEPTED[name])
    missing = F.lit(False)
    wrong = F.lit(False)
    for name in REQUIRED:
        t = types[name]
        missing = missing | t.isNull() | (t == "VOID")
        wrong = wrong | ~t.isin(*_ACCEPTED[name])
    p = types["progress"]
    wrong = wrong | (p.isNotNull() & (p != "VOID") & ~_is_number(p))
    valid = valid & (p.isNull() | (p == "VOID") | _is_number(p))
    return (
        F.when(valid, F.lit(None).cast("string"))
        .when(raw.isNull(), F.lit("null_payload"))
        .when(doc.isNull(), F.lit("malformed_json"))
        .when(missing, F.lit("missing_field"))
        .when(wrong, F.lit("wrong_type"))
        .when(level_id.isNull(), F.lit("missing_level"))
    )
