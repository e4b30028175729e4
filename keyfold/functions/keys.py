"""Key expressions of the catalog: composite keys and content-derived ids.

All of them are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(c: Column | str) -> Column:
    """A key part: the string itself, or '' when it is null (getters of absent fields give '')."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def joined_key(*parts: Column | str) -> Column:
    """Parts joined with ':' with no escaping, trimming or case folding.

    Nulls become '' first; ``concat_ws`` alone would skip them and shift the separators.
    Because ':' is not escaped, ('a:b', 'c') and ('a', 'b:c') give the same key.
    """
    out: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(":"))
        out.append(or_empty(p))
    return F.concat(*out)


def name_uuid(seed: Column | str) -> Column:
    """Name-based UUID (version 3, MD5) of the UTF-8 bytes of ``seed``, with no namespace.

    The lower-case hex MD5 digest is laid out as 8-4-4-4-12 with the version nibble set to 3
    and the two variant bits set to 10.  The variant nibble maps 0-3, 4-7, 8-b and c-f alike to
    8, 9, a and b respectively.
    """
    seed = F.col(seed) if isinstance(seed, str) else seed
    h = F.md5(seed.cast("binary"))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-"),
        variant,
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )


def category_key(value: Column | str = "value") -> Column:
    """Identity of a category value: ``name:parent``."""
    v = F.col(value) if isinstance(value, str) else value
    return joined_key(v.getField("name"), v.getField("parent"))


def brand_key(value: Column | str = "value") -> Column:
    """Identity of a brand value: its name, '' when missing."""
    v = F.col(value) if isinstance(value, str) else value
    return or_empty(v.getField("name"))


def product_id(name: Column, brand_name: Column) -> Column:
    """Content-derived product id: name-based UUID of ``name:brand name``."""
    return name_uuid(joined_key(name, brand_name))
