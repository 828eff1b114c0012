"""JSON checks on fetched bodies, done in the JVM with Spark's variant parser.

Parsing is the expensive part, so callers parse a body once into a variant column
(:func:`parsed`) in its own projection and pass that column to the checks; Spark keeps a
projected non-trivial expression instead of inlining it into every use.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.schemas import RAW_JSON_SCHEMA, RAW_MOVIE_SCHEMA

# JSON value kinds a declared field accepts, as named by schema_of_variant.
_END = "#end"
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("FLOAT", "DOUBLE")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(body: Column | str) -> Column:
    """NULL, empty or only white space."""
    b = _col(body)
    return b.isNull() | F.regexp_like(b, F.lit(r"^\s*$"))


def parsed(body: Column | str) -> Column:
    """The body as a variant; NULL when it is not the text of exactly one JSON document.

    A repeated key is valid JSON, and its last value counts; the session is told to accept it. The
    parser stops after the first document, so the body is parsed as the first of two elements
    of a list: with anything after it, the list is invalid or the second element is another.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    both = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{_END}"]')))
    one = (F.try_variant_get(both, "$[1]", "string") == _END) \
        & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(one, F.variant_get(both, "$[0]", "variant"))


def is_valid_json(body: Column | str, variant: Column | None = None) -> Column:
    """Exactly one JSON document and nothing else but white space."""
    return (parsed(body) if variant is None else variant).isNotNull()


def has_members(body: Column | str) -> Column:
    """A JSON object with at least one member."""
    b = _col(body)
    return F.coalesce(F.size(F.json_object_keys(b)) > 0, F.lit(False))


def usable_body(status: Column | str, body: Column | str, variant: Column | None = None) -> Column:
    """HTTP 200 with a body that is a JSON object with at least one member. ``variant`` is the
    parsed body, if there is one already."""
    s, b = _col(status), _col(body)
    ok = F.coalesce(s == 200, F.lit(False))
    return ok & ~is_blank(b) & has_members(b) & is_valid_json(b, variant)


def _field_fits(v: Column, name: str, dtype: T.DataType) -> Column:
    """True when field ``name`` of variant ``v`` is absent, JSON null, or fits ``dtype``."""
    path = f"$.{name}"
    value = F.variant_get(v, path, "variant")
    if isinstance(dtype, T.StructType):
        fits = F.try_variant_get(v, path, "map<string,variant>").isNotNull()
    elif isinstance(dtype, T.ArrayType):
        fits = F.try_variant_get(v, path, "array<variant>").isNotNull()
    else:
        kind = F.schema_of_variant(value)
        if isinstance(dtype, T.LongType):
            fits = kind.isin(*_INTEGER_KINDS)
        elif isinstance(dtype, T.DoubleType):
            fits = kind.isin(*_NUMBER_KINDS) | kind.startswith("DECIMAL")
        elif isinstance(dtype, T.BooleanType):
            fits = kind == "BOOLEAN"
        else:
            fits = kind == "STRING"
    return value.isNull() | F.is_variant_null(value) | fits


def fits_raw_schema(variant: Column | str) -> Column:
    """Every top-level member named like a raw movie field holds a value of that field's type.

    Takes the parsed body (a variant). bigint needs a JSON integer within 64 bits, double any
    JSON number, boolean true or false, string a JSON string, struct an object and array an
    array. Unknown members are allowed.
    """
    v = _col(variant)
    checks = [F.coalesce(_field_fits(v, f.name, f.dataType), F.lit(False))
              for f in RAW_MOVIE_SCHEMA.fields]
    # One array element per field: the generated code is split per element into small
    # methods the JIT compiles, where one long AND chain would be a single huge method.
    return F.forall(F.array(*checks), lambda ok: ok)


def raw_movie_fields(record: str = "") -> list[Column]:
    """The columns of the raw movie schema from a record read with ``RAW_JSON_SCHEMA`` (a struct
    column, or the row itself). A top-level text field that holds anything but text is NULL."""
    out = []
    for field in RAW_JSON_SCHEMA:
        value = F.col(f"{record}.{field.name}" if record else field.name)
        if isinstance(field.dataType, T.VariantType):
            value = F.when(F.schema_of_variant(value) == "STRING",
                           F.try_variant_get(value, "$", "string"))
        out.append(value.alias(field.name))
    return out
