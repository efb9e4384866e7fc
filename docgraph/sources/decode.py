"""Decode message values into typed records and give every unloadable message a reason.

A message is checked once, in this order:

* ``unparsable``: empty, cut short, or not one object;
* ``wrong_type``: a present field of the declared schema has another type;
* ``missing_key``: a key field of the feed is null or absent.

Valid records carry the declared fields (absent fields null); rejected messages keep their value
as received. Decoding is a single ``from_json`` per message against the declared schema; a second,
all-text parse runs only for messages the first one flagged, to tell bad syntax from bad types.

A pattern made from the declared schema recognises documents whose fields plainly have their types. Only
the others are searched for text behind their object and for values that the parse takes for text.

The parse runs inside a one-row generator. Without that boundary the optimizer pushes filters
on the decoded fields (such as "valid records only") below the projection by copying the parse
expression into the filter, and every document is parsed again for each reference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docgraph.functions.text import literal_to_json
from docgraph.schema import FeedSpec

CORRUPT = "_corrupt_record"
REASONS = ("unparsable", "wrong_type", "missing_key")


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def _all_text(schema: T.StructType) -> T.StructType:
    # Text accepts any JSON value, so this parse fails only on bad syntax.
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]
                        + [T.StructField(CORRUPT, T.StringType())])


def _json_options(feed: FeedSpec) -> dict:
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "allowSingleQuotes": "true" if feed.literal_notation else "false",
        "allowNonNumericNumbers": "false",
    }


def document_text(feed: FeedSpec, value: Column) -> Column:
    return literal_to_json(value) if feed.literal_notation else value


_PLAIN_NUMBER = "-?[0-9][-+.eE0-9]*+"  # whether it fits the declared type is left to the parse


def _plain_value(kind: T.DataType, string: str, other: str = "") -> str:
    """A pattern for null and values of one declared type; ``string`` is the pattern of a quoted text,
    and ``other`` that of further fields of an object."""
    def some(opening: str, item: str, closing: str) -> str:
        return rf"{opening}\s*+(?:{item}\s*+(?:,\s*+{item}\s*+)*+)?+{closing}"

    if isinstance(kind, T.StructType):
        fields = "|".join(rf"""(?:"{f.name}"|'{f.name}')\s*+:\s*+{_plain_value(f.dataType, string)}""" for f in kind.fields)
        value = some(r"\{", f"(?:{fields}{other})", r"\}")
    elif isinstance(kind, T.MapType):
        value = some(r"\{", rf"{string}\s*+:\s*+{_plain_value(kind.valueType, string)}", r"\}")
    elif isinstance(kind, T.ArrayType):
        value = some(r"\[", _plain_value(kind.elementType, string), r"\]")
    else:
        value = string if isinstance(kind, T.StringType) else _PLAIN_NUMBER
    return f"(?:{value}|null)"


def _is_plain(text: Column, feed: FeedSpec) -> Column:
    """Whether the text is one object in which each declared field is null or of its type, and all others
    are texts, numbers, booleans or null."""
    quoted = [rf"{q}[^{q}\\]*+(?:\\.[^{q}\\]*+)*+{q}" for q in (("'", '"') if feed.literal_notation else ('"',))]
    string, declared = f"(?:{'|'.join(quoted)})", "|".join(f.name for f in all_fields(feed.schema))
    other = rf"""|(?!["'](?:{declared})["']){string}\s*+:\s*+(?:{string}|{_PLAIN_NUMBER}|true|false|null)"""
    return text.rlike(rf"(?s)\A\s*+(?!null){_plain_value(feed.schema, string, other)}\s*+\z")


def _shape(text: Column, feed: FeedSpec) -> Column:
    """The document with ``~`` for each text value and unknown name, and after each declared name.

    The JSON reader takes numbers, objects and lists for text and stops at the end of the first
    object; what is left here shows both.
    """
    quoted = ['"[^"]*+"', "'[^']*+'"] if feed.literal_notation else ['"[^"]*+"']
    string = "|".join(quoted)
    plain = F.regexp_replace(text, r"(?s)\\.", "_")
    names = "|".join(f.name for f in all_fields(feed.schema))
    return F.regexp_replace(plain, rf"""(["'](?:{names})["'])(?=\s*:)|{string}""", "$1~")


def all_fields(schema: T.StructType) -> list[T.StructField]:
    """Declared fields, those of nested records after their record."""
    return [one for f in schema.fields for one in
            [f, *(all_fields(f.dataType) if isinstance(f.dataType, T.StructType) else [])]]


def _fields_pattern(names: list[str]) -> str:
    return rf"""["'](?:{'|'.join(names)})["']~\s*:\s*"""


def _trailing_text(shape: Column, text: Column, options: dict) -> Column:
    """Whether something follows the document's object.

    A pattern clears objects of up to six levels with nothing behind them. All others are parsed within
    a list, which shows any text behind them but a closing bracket, and within an object, which shows that.
    """
    inner = r"\{[^{}]*+\}"
    for _ in range(5):
        inner = rf"\{{(?:[^{{}}]++|{inner})*+\}}"
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options)
    within = F.from_json(F.concat(F.lit('{"a":'), text, F.lit("}")), f"a string, {CORRUPT} string", options)
    alone = (F.size(listed) == 1) & F.get(listed, 0).isNotNull() & within.getField(CORRUPT).isNull()
    return ~shape.rlike(rf"(?s)^\s*{inner}\s*$") & ~F.coalesce(alone, F.lit(False))


def _wrong_text(shape: Column, schema: T.StructType) -> Column:
    """Whether a field declared as text, or as lists of text, holds anything else."""
    texts, lists, maps = [], [], []
    for field in all_fields(schema):
        kind = field.dataType
        while isinstance(kind, T.ArrayType):
            kind = kind.elementType
        if isinstance(kind, T.StringType):
            (texts if kind is field.dataType else lists).append(field.name)
        elif isinstance(kind, T.MapType):
            maps.append(field.name)
    if maps:  # names inside a map are data, not fields
        shape = F.regexp_replace(shape, _fields_pattern(maps) + r"\{[^{}]*+\}", "")
    wrong = shape.rlike(_fields_pattern(texts) + r"(?!~|null|\s)")
    return wrong | shape.rlike(_fields_pattern(lists) + r"(?:[\[\]~,\s]|null)*+[-0-9tf{]") if lists else wrong


# One number as JSON writes it, and one without fraction or exponent.
_NUMBER, _WHOLE_NUMBER = (rf"\A-?(?:0|[1-9][0-9]*){rest}\z" for rest in (r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", ""))


def _is_number(kind: T.DataType) -> bool:
    return isinstance(kind, (T.DoubleType, T.LongType))


def _numbers_as_text(kind: T.DataType) -> T.DataType:
    """The same type with text for every number, which takes numbers as well."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _numbers_as_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_numbers_as_text(kind.elementType))
    if isinstance(kind, T.MapType):
        return T.MapType(kind.keyType, _numbers_as_text(kind.valueType))
    return T.StringType() if _is_number(kind) else kind


def _number(text: Column, kind: T.DataType) -> Column:
    """The number that a text is, null if it isn't exactly one of the declared kind."""
    pattern = _NUMBER if isinstance(kind, T.DoubleType) else _WHOLE_NUMBER
    return F.when(text.rlike(pattern), text.try_cast(kind))


def _read_numbers(value: Column, kind: T.DataType) -> tuple[Column, Column | None]:
    """A field parsed with its numbers as text in its declared type, and whether one is no number."""
    lost = lambda inner: lambda x: x.isNotNull() & _number(x, inner).isNull()
    if _is_number(kind):
        return _number(value, kind), lost(kind)(value)
    if isinstance(kind, T.ArrayType) and _is_number(kind.elementType):
        return F.transform(value, lambda x: _number(x, kind.elementType)), F.exists(value, lost(kind.elementType))
    if isinstance(kind, T.MapType) and _is_number(kind.valueType):
        return (F.transform_values(value, lambda _, x: _number(x, kind.valueType)),
                F.exists(F.map_values(value), lost(kind.valueType)))
    return value, None


def decode_messages(messages: DataFrame, feed: FeedSpec, numbers_as_text: bool = False) -> DataFrame:
    """Message columns, every declared field of the record, and ``reason`` (null when valid).

    With ``numbers_as_text``, a text that is exactly one number counts as that number wherever one is
    declared.
    """
    options = _json_options(feed)
    text = document_text(feed, F.col("value"))
    schema = _numbers_as_text(feed.schema) if numbers_as_text else feed.schema
    strict = F.from_json(text, _with_corrupt(schema), options)
    loose = F.from_json(text, _all_text(feed.schema), options)
    fields, no_number = {f.name: F.col(f"_doc.{f.name}") for f in feed.schema.fields}, F.lit(False)
    if numbers_as_text:
        for field in feed.schema.fields:
            fields[field.name], lost = _read_numbers(fields[field.name], field.dataType)
            no_number = no_number if lost is None else no_number | F.coalesce(lost, F.lit(False))
    key_missing = None
    for key in feed.keys:
        cond = F.col(f"_doc.{key}").isNull()
        key_missing = cond if key_missing is None else (key_missing | cond)
    reason = (
        F.when(F.col("_doc").isNull(), F.lit("unparsable"))
        .when(F.col(f"_doc.{CORRUPT}").isNotNull()
              & (loose.isNull() | loose.getField(CORRUPT).isNotNull()), F.lit("unparsable"))
        .when(F.col("_shape").isNotNull() & _trailing_text(F.col("_shape"), text, options), F.lit("unparsable"))
        .when(F.col(f"_doc.{CORRUPT}").isNotNull() | _wrong_text(F.col("_shape"), feed.schema) | no_number,
              F.lit("wrong_type"))
        .when(key_missing, F.lit("missing_key"))
    )
    message_cols = [c for c in messages.columns if c != "_doc"]
    parsed = messages.select(*message_cols, F.inline(F.array(F.struct(
        strict.alias("_doc"), F.when(~_is_plain(text, feed), _shape(text, feed)).alias("_shape")))))
    return (parsed
            .select(*message_cols,
                    *[value.alias(name) for name, value in fields.items()],
                    reason.alias("reason")))


def valid_records(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Decoded records of the messages that can be loaded (no value column)."""
    decoded = decode_messages(messages, feed)
    return decoded.where(F.col("reason").isNull()).drop("reason", "value")


def rejected(messages: DataFrame, feed: FeedSpec) -> DataFrame:
    """Messages that cannot be loaded: topic, partition, offset, reason, and the value as received."""
    decoded = decode_messages(messages, feed)
    return (decoded.where(F.col("reason").isNotNull())
            .select(F.lit(feed.topic).alias("topic") if "topic" not in messages.columns
                    else F.col("topic"), "partition", "offset", "reason", "value"))
