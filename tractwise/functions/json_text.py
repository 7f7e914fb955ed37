"""Strict JSON bodies as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(body: Column) -> Column:
    """The body as the only element of a VARIANT array (path ``$[0]``), or NULL.

    NULL unless the body is exactly one complete JSON value.  The parser stops
    at the end of a value, so the body is parsed inside brackets and inside
    braces: text after the value breaks one or the other.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"a":'), body, F.lit("}")))
    single = F.try_variant_get(listed, "$[0]", "variant").isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(single & named.isNotNull(), listed)
