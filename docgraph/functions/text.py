"""Turn literal-dictionary notation into JSON text that Spark's JSON reader accepts.

Metadata documents are written as literal dictionaries: strings in single quotes (double quotes
when the text holds a single quote), with ``\\'``, ``\\n``, ``\\xNN``, ``\\uNNNN`` and
``\\UNNNNNNNN`` escapes. Spark's JSON reader (with single quotes allowed) already understands all
of that except the ``\\x`` and ``\\U`` escapes, which are rewritten here to ``\\u`` escapes
(a surrogate pair above U+FFFF). Everything runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An escape preceded by an even number of backslashes (an odd number would escape the backslash).
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_WIDE_ESCAPE = r"(?<!\\)((?:\\\\)*)\\U([0-9a-fA-F]{8})"
_MARK = "\u0001"  # a raw control character never survives inside a valid document


def _json_escape_for(code_point: Column) -> Column:
    """``\\uXXXX`` text for a code point, as a surrogate pair above the basic plane."""

    def u(value: Column) -> Column:
        return F.concat(F.lit("\\u"), F.lpad(F.hex(value), 4, "0"))

    above = code_point - F.lit(0x10000)
    pair = F.concat(u(F.lit(0xD800) + F.shiftright(above, 10)),
                    u(F.lit(0xDC00) + above.bitwiseAND(F.lit(0x3FF))))
    return F.when(code_point < 0x10000, u(code_point)).otherwise(pair)


def _expand_wide_escapes(text: Column) -> Column:
    codes = F.regexp_extract_all(text, F.lit(_WIDE_ESCAPE), 2)
    pieces = F.split(F.regexp_replace(text, _WIDE_ESCAPE, "$1" + _MARK), _MARK, -1)
    tail = F.zip_with(
        codes, F.slice(pieces, 2, F.size(pieces)),
        lambda code, piece: F.concat(_json_escape_for(F.conv(code, 16, 10).cast("long")), piece))
    return F.concat(F.element_at(pieces, 1), F.array_join(tail, ""))


def literal_to_json(value: Column | str) -> Column:
    """JSON text (single quotes allowed) for a literal-dictionary document."""
    text = F.col(value) if isinstance(value, str) else value
    text = F.when(F.instr(text, "\\x") > 0,
                  F.regexp_replace(text, _HEX_ESCAPE, "$1\\\\u00$2")).otherwise(text)
    return F.when(F.instr(text, "\\U") > 0, _expand_wide_escapes(text)).otherwise(text)
