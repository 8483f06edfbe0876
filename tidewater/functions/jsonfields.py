"""Typed access to JSON payloads, parsed once into a VARIANT.

``from_json`` turns a JSON number into text when the target is a string, so
it cannot tell ``"5"`` from ``5``.  Parsing into a variant keeps the JSON type
of every value; each getter below returns a value only when its JSON type is
the expected one, and null when the field is missing, null or of another type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_type(v: Column, path: str) -> Column:
    """The JSON type name of the value at ``path`` (``BIGINT``, ``STRING``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def json_bigint(v: Column, path: str) -> Column:
    """A JSON integer as bigint; quoted numbers, decimals and overflow give null."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def json_int(v: Column, path: str) -> Column:
    """A JSON integer as int, without range checks beyond the int type itself."""
    return F.when(json_type(v, path) == "BIGINT", F.try_variant_get(v, path, "int"))


def json_string(v: Column, path: str) -> Column:
    """A JSON string; numbers, booleans and containers give null."""
    return F.when(json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def is_json_number(v: Column, path: str) -> Column:
    """True for any JSON number, integer or not."""
    t = json_type(v, path)
    return F.coalesce(
        (t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT"), F.lit(False)
    )


def json_present(v: Column, path: str) -> Column:
    """True when the field exists and is not JSON null."""
    t = json_type(v, path)
    return t.isNotNull() & (t != "VOID")


def json_array(v: Column, path: str, element) -> Column:
    """A JSON array with ``element`` (a function of one variant) applied to each of its values."""
    return F.when(json_type(v, path).startswith("ARRAY"), F.transform(F.try_variant_get(v, path, "array<variant>"), element))


def json_object(v: Column, fields: dict[str, Column]) -> Column:
    """A struct of ``fields`` where ``v`` is a JSON object; null where it is anything else."""
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.struct(*[c.alias(n) for n, c in fields.items()]))


def decode_columns(df: DataFrame, payload: str, keep: list[str], fields) -> DataFrame:
    """``keep`` columns plus the decoded fields of ``payload``, parsed once per row.

    ``fields(v)`` maps names to expressions over the parsed variant ``v``, which is null unless the
    payload is one complete JSON object.  White space around the object is allowed; of a repeated key
    the last value counts, for which the session's ``spark.sql.variant.allowDuplicateKeys`` is set.

    Spark's parser stops after the first complete value.  So the payload is parsed as the first element
    of an array that ends with the payload's hash: if anything follows the object, the hash isn't second.

    Each step is its own projection, and the fields are produced by a
    one-row generator: a later filter on a decoded field stays above the
    generator instead of being pushed down and inlined, which would repeat
    the parse for every field it mentions.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, mark, both = F.col(payload), F.xxhash64(payload), F.col("_tw_both")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    kept = [c for c in keep if c != payload]
    whole = text.rlike(r"^[ \t\r\n]*\{") & (F.try_variant_get(both, "$[1]", "bigint") == mark)
    parsed = df.select(*kept, text, listed.alias("_tw_both")).select(
        *kept, text, F.when(whole, F.try_variant_get(both, "$[0]", "variant")).alias("_tw_v"))
    row = parsed.select(*keep, F.struct(*[c.alias(n) for n, c in fields(F.col("_tw_v")).items()]).alias("_tw_row"))
    return row.select(*keep, F.inline(F.array(F.col("_tw_row"))))
