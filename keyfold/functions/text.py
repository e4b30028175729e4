"""Text folding for near-duplicate detection.

Spark has no built-in Unicode normalization, so the folding runs in an Arrow-batched pandas UDF
(a small per-value helper; grouping and joining stay in Spark).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def fold(text: str | None) -> str:
    """NFC, case folding, trimming, and one space for each run of white space.

    Folding can take composed letters apart, so the text is normalized again after it.
    """
    folded = unicodedata.normalize("NFC", text or "").casefold()
    return " ".join(unicodedata.normalize("NFC", folded).casefold().split())


def folded_text(c: Column | str) -> Column:
    """``fold`` of each value as a column.

    The UDF is built here, so its code travels with the task and executors need not have this
    package installed.
    """
    def fold_one(x: str | None) -> str:
        folded = unicodedata.normalize("NFC", x or "").casefold()
        return " ".join(unicodedata.normalize("NFC", folded).casefold().split())

    def fold_series(s: pd.Series) -> pd.Series:
        return s.map(fold_one)

    c = F.col(c) if isinstance(c, str) else c
    return pandas_udf(fold_series, "string")(c)
