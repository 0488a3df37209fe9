"""JSON message coding: decode a message column against a fixed schema, encode
rows back into one JSON object each, and project to a schema's columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PARTS, _TEXT, _MARK = "_parts", "_text", "<end>"
_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true", "allowNonNumericNumbers": "false"}


def _unsure(name: str) -> Column:
    """Whether the parser may have made this text of something other than a string or an integer.

    Fractions always come with a point.
    """
    return F.substring(name, 1, 1).isin("t", "f", "{", "[") | F.contains(name, F.lit("."))


def _as_written(name: str, payload: Column) -> Column:
    """A string field of a payload that may hold another value there: a number as written, null for what is no number.

    The parser hands out ``true`` and ``1.5`` for the values ``true`` and ``1.50`` too.
    """
    value, kind = F.col(name), F.schema_of_variant(F.try_variant_get(payload, f"$['{name}']", "variant"))
    number = F.regexp_extract(_TEXT, f"""["']{name}["']\\s*:\\s*(-?[0-9][-+.0-9eE]*)""", 1)
    literal = F.when(number.try_cast("double") == value.try_cast("double"), number).otherwise(value)
    return F.when(payload.isNull() | (kind == "STRING"), value).when(~kind.rlike("^(?:BOOLEAN|OBJECT|ARRAY)"), literal)


def decode_json(
    df: DataFrame,
    schema: T.StructType,
    column: str = "value",
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Decode a JSON message column into the fields of ``schema``.

    Never drops or merges rows: bytes are read as UTF-8; a null, empty, invalid
    or truncated payload, a top-level array, and any text behind the first object
    give all-null fields; NaN and infinity are not JSON; a field of the wrong
    type nulls only itself (Spark's partial results); names match
    case-sensitively; extra fields are ignored; single quotes are accepted; a
    JSON number in a string field keeps its literal text.  ``keep`` carries
    other columns (e.g. broker metadata) through unchanged, in front.

    Each payload is parsed once: the generator keeps filters on decoded fields
    from being pushed below it, where they would parse the payload again. (An
    inner one would itself be given a filter that parses.)
    """
    text = F.col(column).cast("string")
    # The parser stops behind the first value and overlooks what follows. So the payload is read as the first of two
    # elements, and the second has to be the mark that was put behind it.
    mark = F.xxhash64(text)
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{_MARK}":'), mark.cast("string"), F.lit("}]"))
    element = T.StructType([*schema.fields, T.StructField(_MARK, T.LongType())])
    parsed = df.select(*keep, text.alias(_TEXT), F.array(F.from_json(marked, T.ArrayType(element), _OPTIONS)).alias(_PARTS))
    kept = parsed.columns[:-2]
    parts = parsed.select(*kept, _TEXT, F.explode_outer(_PARTS).alias(_PARTS))
    whole = (F.size(_PARTS) == 2) & (F.col(_PARTS)[1][_MARK] == F.xxhash64(_TEXT))
    message = parts.select(*kept, _TEXT, F.when(whole, F.col(_PARTS)[0]).alias(_PARTS)).select(*kept, _TEXT, f"{_PARTS}.*")
    strings = [f.name for f in schema.fields if f.dataType == T.StringType()]
    unsure = reduce(or_, (F.coalesce(_unsure(n), F.lit(False)) for n in strings), F.lit(False))
    variant = F.coalesce(F.try_parse_json(_TEXT), F.try_parse_json(F.translate(_TEXT, "'", '"')))
    # Inside a lambda the rare case is interpreted, so that it doesn't swell the code compiled for all others.
    exact = F.transform(F.array(F.when(unsure, variant)), lambda v: F.array(*(_as_written(n, v) for n in strings)))[0]
    checked = message.withColumn(_PARTS, F.when(unsure, exact))
    fields = {n: F.when(F.col(_PARTS).isNull(), F.col(n)).otherwise(F.col(_PARTS)[i]).alias(n) for i, n in enumerate(strings)}
    return checked.select(*kept, *(fields.get(n, n) for n in schema.names))


def encode_json(df: DataFrame, column: str = "value") -> DataFrame:
    """Pack every column of each row into one JSON object, null fields omitted.

    Integers stay integers, doubles keep a fractional part (4.0), strings are
    JSON strings; an all-null row gives ``{}``.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(column))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep only the schema's columns, in its order, without casting."""
    return df.select(*[F.col(n) for n in schema.names])
