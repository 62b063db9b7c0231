"""Typed lookups into JSON documents held as Spark variants.

A field of the wrong JSON type counts as absent: the number 7 is not a service name. Each
document is parsed once with ``try_parse_json``; lookups navigate the binary variant, and a
type check with ``schema_of_variant`` guards every read. All helpers return Columns, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Whole-number text accepted where a flexible integer is read (sign and leading blanks allowed).
WHOLE_NUMBER = r"^\s*[+-]?[0-9]+$"
# Decimal or scientific number text accepted where a flexible double is read.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

END_MARK = "end of the document"


def path(*keys: str) -> str:
    """Variant path of literal keys; dotted keys such as ``service.name`` stay one key."""
    return "$" + "".join("['%s']" % k for k in keys)


def parse_document(text: Column) -> Column:
    """The text's one JSON value as a variant, NULL when it is not exactly one.

    ``try_parse_json`` ignores what follows a value, so the text is parsed as the first element of an
    array whose second element is a fixed mark: whatever follows the value, even a closing bracket,
    keeps the mark from its place. Objects may repeat a key (see :func:`stratus.session.checkpoint_dir`).
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARK}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == END_MARK, F.try_variant_get(pair, "$[0]", "variant"))


def parse_object(text: Column) -> Column:
    """The document as a variant when the text is one JSON object, else NULL."""
    value = parse_document(text)
    return F.when(F.schema_of_variant(value).startswith("OBJECT"), value)


def sub(v: Column, *keys: str) -> Column:
    """The value under ``keys`` as a variant (NULL when absent)."""
    if not keys:
        return v
    return F.try_variant_get(v, path(*keys), "variant")


def kind(v: Column, *keys: str) -> Column:
    """The JSON kind of the value under ``keys``: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...>, VOID for JSON null, NULL when absent."""
    return F.schema_of_variant(sub(v, *keys))


def is_string(v: Column, *keys: str) -> Column:
    return kind(v, *keys) == "STRING"


def is_object(v: Column, *keys: str) -> Column:
    return kind(v, *keys).startswith("OBJECT")


def is_array(v: Column, *keys: str) -> Column:
    return kind(v, *keys).startswith("ARRAY")


def is_number(v: Column, *keys: str) -> Column:
    k = kind(v, *keys)
    return k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def get_str(v: Column, *keys: str) -> Column:
    """The string under ``keys``; NULL when absent or not a JSON string."""
    return F.when(is_string(v, *keys), F.try_variant_get(v, path(*keys), "string"))


def get_bool(v: Column, *keys: str) -> Column:
    return F.when(kind(v, *keys) == "BOOLEAN", F.try_variant_get(v, path(*keys), "boolean"))


def get_object(v: Column, *keys: str) -> Column:
    """The object under ``keys`` as a variant; NULL when absent or not an object."""
    return F.when(is_object(v, *keys), sub(v, *keys))


def get_array(v: Column, *keys: str) -> Column:
    return F.when(is_array(v, *keys), sub(v, *keys))


def first_str(*candidates: Column) -> Column:
    """First candidate that is a string, even an empty one."""
    return F.coalesce(*candidates)


def flex_long(v: Column, *keys: str) -> Column:
    """A JSON integer, a real (truncated toward zero) or a whole-number string, else NULL."""
    k = kind(v, *keys)
    p = path(*keys)
    s = F.try_variant_get(v, p, "string")
    return (
        F.when(k.isin(*INTEGER_KINDS), F.try_variant_get(v, p, "long"))
        .when(k.isin("DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
              F.try_variant_get(v, p, "double").try_cast("long"))
        .when((k == "STRING") & s.rlike(WHOLE_NUMBER), F.trim(s).try_cast("long"))
    )


def flex_double(v: Column, *keys: str) -> Column:
    """A JSON number or a numeric string as a double, else NULL."""
    k = kind(v, *keys)
    p = path(*keys)
    s = F.try_variant_get(v, p, "string")
    return (
        F.when(k.isin(*INTEGER_KINDS, "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
               F.try_variant_get(v, p, "double"))
        .when((k == "STRING") & s.rlike(DECIMAL_NUMBER), F.trim(s).try_cast("double"))
    )


def json_text(v: Column) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(v)


def string_map(v: Column) -> Column:
    """An object's entries as ``map<string,variant>`` (NULL when not an object)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def as_written(m: Column, text: Column, renames: str) -> Column:
    """Entries of a ``map<string,variant>`` in the order in which the JSON object ``text`` first
    names them. Variants sort their keys; the written order only matters where keys can become
    equal, so the text is read again only if a key matches the pattern ``renames``."""
    names = F.array_distinct(F.json_object_keys(text))
    written = F.transform(names, lambda k: F.struct(k.alias("key"), F.try_element_at(m, k).alias("value")))
    return F.when(F.exists(F.map_keys(m), lambda k: k.rlike(renames)),
                  F.coalesce(written, F.map_entries(m))).otherwise(F.map_entries(m))


def entries(*pairs: tuple[str, Column]) -> Column:
    """A ``map<string,variant>`` of fixed keys; NULL values are dropped later by :func:`bag`."""
    args = []
    for key, value in pairs:
        args += [F.lit(key), value.cast("variant")]
    return F.create_map(*args)


def merge_first_wins(*maps: Column) -> Column:
    """Concatenate maps; a key already present is never overwritten.

    All entries go into one array that a single fold reads, so no lambda refers to another
    costly expression (which would re-evaluate it for every element).
    """
    empty = F.create_map().cast("map<string,variant>")
    return unique_keys(F.concat(*[F.map_entries(F.coalesce(m, empty)) for m in maps]))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated a single time per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def unique_keys(m_entries: Column) -> Column:
    """``array<struct<key,value>>`` to a map keeping the first entry of each key.

    Entries without a repeated key become a map as they are. Only others need a left fold, which
    copies the map for every entry.
    """
    empty = F.create_map().cast("map<string,variant>")

    def first_wins(found: Column) -> Column:
        return F.aggregate(found, empty, lambda acc, x: F.when(F.map_contains_key(acc, x["key"]), acc).otherwise(
            F.map_concat(acc, F.create_map(x["key"], x["value"]))))

    return once(m_entries, lambda found: F.when(
        F.size(F.array_distinct(found["key"])) == F.size(found), F.map_from_entries(found)).otherwise(first_wins(found)))


def clean(m: Column) -> Column:
    """Drop absent values and empty strings from a ``map<string,variant>``."""
    return F.map_filter(
        m, lambda _k, v: v.isNotNull() & ~F.try_variant_get(v, "$", "string").eqNullSafe(F.lit(""))
    )


def bag(*maps: Column) -> Column:
    """Merge attribute maps first-writer-wins into JSON text; a bag with no keys is NULL.

    Callers pass built parts through :func:`clean` so empty strings are left out, and copied
    parts (payload fields as landed) as they are.
    """
    return once(merge_first_wins(*maps), lambda merged: F.when(F.size(merged) > 0, F.to_json(merged)))
