"""Recognising licence texts by a digest of their canonical form.

Copies of a licence differ in case, punctuation, line breaks, the copyright line and spellings such
as "licence".  The canonical form has none of these, so one digest stands for all copies, and texts
are matched with a hash join instead of being compared with every licence.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Licences that a file can name by an SPDX line.
SPDX_NAMES = [
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later",
    "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Zlib",
]

#: Short statements, and lines of the usual file headers, that stand on a line of their own.
NOTICES = {
    'Licensed under the Apache License, Version 2.0 (the "License");': "Apache-2.0",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "Apache-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public": "MPL-2.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under the MIT License.": "MIT",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
} | {f"SPDX-License-Identifier: {name}": name for name in SPDX_NAMES}

#: Spellings that count as equal.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorise": "authorize",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https ": "http ",
    "fulfil ": "fulfill ",
    "licence": "license",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "sub license": "sublicense",
}


#: Lines that differ between copies: who holds the copyright, and where the Free Software Foundation had its office.
VARIABLE_LINES = "|".join(
    [
        r"(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|<year>)[^\n]*",
        r"(?:copyright\s*(?:\(c\)|©|by\b)|©)[^\n]*",
        r"all rights reserved[^\p{L}\p{N}\n]*",
        r"[0-9]+ (?:franklin st|temple place|mass ave)[^\n]*",
    ]
)

#: A first line that only names the licence; many copies lack it.
TITLE = r"^(?:the )?(?:[a-z0-9]+ ){1,6}license(?: (?:mit|isc|bsd|zlib))?$"


def canonical_lines(text: Column) -> Column:
    """The text's lines in canonical form, without variable lines and lines without letters or digits.

    A null text has no lines.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), rf"(?m)^[^\p{{L}}\p{{N}}\n©]*(?:{VARIABLE_LINES})$", "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.filter(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def whole_text(lines: Column) -> Column:
    """The canonical lines as one text, without a title."""
    titled = (F.size(lines) > 1) & F.get(lines, F.lit(0)).rlike(TITLE)
    return F.array_join(F.when(titled, F.slice(lines, 2, F.greatest(F.size(lines), F.lit(1)))).otherwise(lines), " ")


def digest(canonical: Column) -> Column:
    return F.unhex(F.sha2(canonical, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``digest`` and ``license`` of the texts and notices that come with the library: a few dozen rows."""
    texts = [(f.read_text(encoding="utf-8"), f.name.removesuffix(".txt")) for f in files(__package__).joinpath("license_texts").iterdir()]
    values = [F.struct(F.lit(t).alias("text"), F.lit(name).alias("license")) for t, name in [*sorted(texts), *NOTICES.items()]]
    rows = spark.range(1).select(F.inline(F.array(*values)))
    return rows.select(digest(whole_text(canonical_lines(F.col("text")))).alias("digest"), "license").dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame, keep: str = "doc_id") -> DataFrame:
    """One row per document: ``keep``, ``text_digest``, ``license`` and ``notices``.

    ``license`` is the licence that the whole text is a copy of, or null.  ``notices`` lists, in
    order and once each, the licences that single lines are copies of.
    """
    rows = docs.select(keep, F.monotonically_increasing_id().alias("_row"), canonical_lines(F.col("text")).alias("_lines"))
    whole = F.struct(F.lit(True).alias("whole"), digest(whole_text(F.col("_lines"))).alias("digest"))
    lines = F.transform(F.array_distinct("_lines"), lambda x: F.struct(F.lit(False).alias("whole"), digest(x).alias("digest")))
    parts = rows.select(keep, "_row", F.inline(F.concat(F.array(whole), lines)))
    found = parts.join(known, "digest", "left")
    # All parts of a document are in one task, which sums them up before anything is shuffled.
    return (
        found.groupBy("_row", keep)
        .agg(
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("text_digest"),
            F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        )
        .drop("_row")
    )
