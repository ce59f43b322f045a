"""JSON message bodies of the transaction topic.

Encoding writes one flat JSON object per transaction with the fields
``Time``, ``V1``..``V28``, ``Amount`` and ``Class``, every value as a
floating number and a missing value as ``NaN``.

Decoding checks a raw payload and, when it is usable, types its fields.  A
payload is rejected for the first of three reasons: it is not valid UTF-8
(``not_utf8``); it is not one JSON object (``not_json_object``: empty,
truncated, junk, or JSON of another kind); or one of the known fields holds
a string, boolean, array or object (``bad_field_type``).  ``NaN``,
``Infinity`` and ``-Infinity`` are numbers.  Field names match exactly and
other fields are ignored.  Everything runs inside the JVM with Spark's JSON
reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskflow.columns import FEATURES, WIRE_FIELDS, WIRE_TO_COLUMN

NOT_UTF8 = "not_utf8"
NOT_JSON_OBJECT = "not_json_object"
BAD_FIELD_TYPE = "bad_field_type"

_CORRUPT = "_corrupt_record"

# The fields the rule scorer reads; the other fields only matter to models.
RULE_FIELDS = ["Time", "Amount", "Class"]


def payload_schema(fields: Sequence[str] = WIRE_FIELDS) -> T.StructType:
    """Typed view of a payload: each of ``fields`` as a double."""
    return T.StructType(
        [T.StructField(f, T.DoubleType()) for f in fields] + [T.StructField(_CORRUPT, T.StringType())]
    )


def _shape_schema(fields: Sequence[str]) -> T.StructType:
    """Untyped view used only to tell a malformed payload from a wrongly typed
    field: any JSON value fits a string field."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields] + [T.StructField(_CORRUPT, T.StringType())]
    )


# Strict JSON: no single quotes, comments or other lenient syntax, but the
# non-finite numbers NaN, Infinity and -Infinity are accepted.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

_INF = float("inf")


def _non_finite(c: Column) -> Column:
    return F.isnan(c) | (F.abs(c) == F.lit(_INF))


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _options_sql(corrupt: bool = True) -> str:
    options = {k: v for k, v in _JSON_OPTIONS.items() if corrupt or k != "columnNameOfCorruptRecord"}
    return "map(" + ", ".join(f"'{k}', '{v}'" for k, v in options.items()) + ")"


def _sql_pattern(pattern: str) -> str:
    """A regular expression as an SQL string."""
    return "'" + pattern.replace("\\", "\\\\") + "'"


# Possessive, so that Java matches strings of any length without recursion.
_STRING = r'"(?:[^"\\]|\\.)*+"'
# Outside strings: NaN, Infinity, or an exponent, which can make a number infinite.
_BARE_NON_FINITE = rf'\G((?:[^"NIeE]|[eE](?![-+0-9])|{_STRING})*+)(?:NaN|Infinity|[eE][-+]?[0-9]+)'


def _sql_non_finite(c: str) -> str:
    return f"(isnan({c}) OR abs({c}) = double('inf'))"


def _number_text_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'NaN' "
        f"WHEN {c} = double('inf') THEN 'Infinity' "
        f"WHEN {c} = double('-inf') THEN '-Infinity' "
        f"ELSE CAST({c} AS STRING) END"
    )


def encode_transaction(columns: list[str] | None = None) -> Column:
    """JSON body for a transaction row, fields in wire order, label included.

    Every value is written as a floating number (label 1 as ``1.0``) and a
    null or NaN cell as ``NaN``, so a reader gets each double back exactly.
    """
    sources = columns or [*FEATURES, "label"]
    parts = []
    for i, (wire, src) in enumerate(zip(WIRE_FIELDS, sources)):
        sep = "{" if i == 0 else ", "
        parts.append(f"'{sep}\"{wire}\": '")
        parts.append(_number_text_sql(f"CAST(`{src}` AS DOUBLE)"))
    parts.append("'}'")
    return F.expr("concat(" + ", ".join(parts) + ")")


def parse_payload(text: Column, fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Typed parse of the payload text: a struct of doubles plus the corrupt record."""
    return F.from_json(text, payload_schema(fields), _JSON_OPTIONS)


def reject_reason(value: str, text: str, typed: str, fields: Sequence[str] = WIRE_FIELDS) -> Column:
    """Why a payload is rejected, or null when it is usable.

    Arguments name columns: ``value`` the raw binary payload, ``text`` it as
    a string and ``typed`` the result of :func:`parse_payload` for the same
    ``fields``; only those fields are type-checked.  The untyped
    parse runs only for payloads the typed parse rejects.  The expression is
    built as one SQL string so that it costs a single call to construct.
    """
    v, x, t = f"`{value}`", f"`{text}`", f"`{typed}`"
    shape = f"from_json({x}, '{_ddl(_shape_schema(fields))}', {_options_sql()})"
    # The typed reader turns the quoted strings "NaN" and "Infinity" into
    # numbers.  With 0 in place of every unquoted one, a known field that still
    # reads so holds a string.
    replaced = f"from_json(regexp_replace({x}, {_sql_pattern(_BARE_NON_FINITE)}, '$10'), '{_ddl(_shape_schema(fields))}', {_options_sql()})"
    any_non_finite = " OR ".join(f"coalesce({_sql_non_finite(f'{t}.`{f}`')}, false)" for f in fields)
    any_word = " OR ".join(f"coalesce(s.`{f}` RLIKE '[NI]', false)" for f in fields)
    quoted = f"(CASE WHEN {any_non_finite} THEN exists(array({replaced}), s -> {any_word}) ELSE false END)"
    # Spark's reader stops after the first complete value; strict JSON allows
    # only white space after it.  In a flat object the first closing brace is
    # the last sign.  Others must be the first of exactly two array elements.
    listed = f"from_json(concat('[', {x}, ', \"<end>\"]'), 'array<string>', {_options_sql(corrupt=False)})"
    one_object = (
        f"(locate('}}', {x}) = length(rtrim(' \\t\\n\\r', {x})) "
        f"OR coalesce(size({listed}) = 2 AND {listed}[1] = '<end>', false))"
    )
    # It also takes INF and a plus sign, which are no JSON numbers.
    odd_number = (
        f"(CASE WHEN contains({x}, 'INF') OR contains({x}, '+') "
        f"THEN regexp_replace({x}, {_sql_pattern(_STRING)}, '0') RLIKE {_sql_pattern(r'[:,\[][ \t\n\r]*([+]|-?INF)')} ELSE false END)"
    )
    sql = f"""
    CASE WHEN NOT is_valid_utf8({v}) THEN '{NOT_UTF8}'
         WHEN {t} IS NULL OR NOT {one_object} OR {odd_number} THEN '{NOT_JSON_OBJECT}'
         WHEN {t}.`{_CORRUPT}` IS NOT NULL THEN
              CASE WHEN {shape} IS NULL OR {shape}.`{_CORRUPT}` IS NOT NULL THEN '{NOT_JSON_OBJECT}'
                   ELSE '{BAD_FIELD_TYPE}' END
         WHEN {quoted} THEN '{BAD_FIELD_TYPE}'
    END"""
    return F.expr(sql)


def truncated_label(class_value: Column) -> Column:
    """``Class`` truncated toward zero; null when absent, null, non-finite or out of range."""
    return F.when(_non_finite(class_value), F.lit(None).cast("int")).otherwise(class_value.try_cast("int"))


def payload_fields(typed: str, reason: str, fields: Sequence[str] = WIRE_FIELDS) -> list[str]:
    """SQL for the columns of a typed payload, null when ``reason`` is set:
    ``time_s``, ``v1``..``v28`` and ``amount`` for the decoded features, and
    ``class_value`` for ``Class``."""
    names = {**WIRE_TO_COLUMN, "Class": "class_value"}
    return [f"CASE WHEN `{reason}` IS NULL THEN `{typed}`.`{f}` END AS `{names[f]}`" for f in fields]
