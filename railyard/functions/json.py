"""Strict JSON parsing of feed frames and lake objects with built-in functions.

``from_json`` stops after the first JSON value and ignores what follows, so a
truncated or padded text could pass for a good one.  The text is therefore
parsed as the first field of an object with a second one behind it: only if the
text is one whole value does the parser reach that field.  Text that would add
fields of its own is recognised by the object's keys.

The reader writes some numbers its own way (``1.50`` as ``1.5``), so numbers
that are not plain integers are put in quotes before it sees them.

Legacy lake objects hold several arrays written back to back (``[..][..]``).
They are split at every ``]`` followed by ``[`` that lies outside a JSON string.

Both steps walk over the text once: each match starts where the last one ended
and passes strings whole, and no pattern gives back what it has taken.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# One array and what surrounds it: up to a ']' before a '[', or to the end.
_ARRAY = rf'(?s)\G(?!\z)(?:[^"\]]++|{_STRING}|\](?!{_SPACE}\[))*+(?:\]|.*+)'
# A value of digits that is no plain integer, behind everything that is none.
_PLAIN_INTEGER = r"-?+[1-9][0-9]*+(?![.eE])|0(?![0-9.eE])"
_OTHER_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_BEFORE_AND_NUMBER = rf'(?s)\G((?:[^"0-9-]++|{_STRING}|{_PLAIN_INTEGER})*+)({_OTHER_NUMBER})(?={_SPACE}[,}}\]])'

RECORDS_SCHEMA = "array<map<string,string>>"
FRAME_SCHEMA = "array<struct<header:map<string,string>,body:map<string,string>>>"

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# What a text needs in order to add fields to the object around it.
_MORE_FIELDS = r'\]\s*,\s*"'


def _whole_value(text: Column, schema: str) -> Column:
    """``text`` parsed as one JSON value of ``schema``; NULL if it is not exactly that."""
    exact = F.when(text.rlike("[0-9][.eE]|-0"), F.regexp_replace(text, _BEFORE_AND_NUMBER, '$1"$2"')).otherwise(text)
    wrapped = F.concat(F.lit('{"v":'), exact, F.lit(',"end":1}'))
    parsed = F.from_json(wrapped, f"struct<v:{schema},end:int>", _STRICT)
    alone = F.when(text.rlike(_MORE_FIELDS), F.json_object_keys(wrapped) == F.array(F.lit("v"), F.lit("end"))).otherwise(F.lit(True))
    # Passed through an array, the parsed value is computed once and read twice.
    return F.get(F.filter(F.array(parsed), lambda p: (p["end"] == 1) & alone), F.lit(0))["v"]


def split_arrays(content: Column) -> Column:
    """The texts of one or more JSON arrays written back to back."""
    return F.regexp_extract_all(content, F.lit(_ARRAY), 0)


def parse_record_array(text: Column) -> Column:
    """A JSON array of objects as ``array<map<string,string>>`` (NULL when the
    text is not a JSON array; a null element stays a NULL entry).

    Values are kept as text: numbers as they are written, nested values as JSON
    (with numbers other than plain integers in quotes), JSON null as a NULL
    entry (so a missing key and a null value differ).
    """
    return _whole_value(text, RECORDS_SCHEMA)


def parse_record_arrays(content: Column) -> Column:
    """Every array of a content text, parsed: ``array<array<map<string,string>>>``."""
    return F.transform(split_arrays(content), parse_record_array)


def records_if_valid(arrays: Column) -> Column:
    """Flattened records of ``parse_record_arrays`` output, or NULL when the
    content was empty or any part is not an array of objects."""
    ok = (F.size(arrays) > 0) & F.forall(
        arrays, lambda a: a.isNotNull() & ~F.exists(a, lambda r: r.isNull()))
    return F.when(ok, F.flatten(arrays))


def parse_frame(payload: Column) -> Column:
    """A feed frame as ``array<struct<header, body>>`` (NULL when not a JSON array)."""
    return _whole_value(payload, FRAME_SCHEMA)


def messages_if_valid(messages: Column) -> Column:
    """``parse_frame`` output, or NULL unless every element is an object."""
    return F.when(~F.exists(messages, lambda m: m.isNull()), messages)
