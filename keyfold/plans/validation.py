"""Whether log positions order the command logs unambiguously, which every catalog run relies on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


class UnorderedLogs(RuntimeError):
    """Log positions do not order the command logs unambiguously."""


def _parts(column: Column, kind: DataType) -> Iterator[Column]:
    """What tells values of ``column`` apart: whether each part of it is null, and what it holds."""
    yield column.isNull()
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from _parts(column[field.name], field.dataType)
    else:
        yield column


def log_order_problems(command_logs: Mapping[str, DataFrame]) -> DataFrame:
    """``seq, problem`` for each seq in several logs ('shared') or with differing copies ('conflict').

    Copies are compared by a 64-bit hash of every column, nulls included, so the rows themselves aren't moved.
    """
    rows = []
    for entity, log in command_logs.items():
        parts = [part for c in ("ts", "key", "value") for part in _parts(F.col(c), log.schema[c].dataType)]
        rows.append(log.select("seq", F.lit(entity).alias("entity"), F.xxhash64(*parts).alias("hash")))
    per_log = reduce(DataFrame.unionByName, rows).repartition("seq").groupBy("seq", "entity").agg((F.min("hash") < F.max("hash")).alias("differ"))
    found = per_log.groupBy("seq").agg((F.min("entity") < F.max("entity")).alias("shared"), F.max("differ").alias("differ")).where("shared or differ")
    problems = F.array(F.when(F.col("shared"), "shared"), F.when(F.col("differ"), "conflict"))
    return found.select("seq", F.explode(F.array_compact(problems)).alias("problem"))


def require_ordered(command_logs: Mapping[str, DataFrame]) -> None:
    """Stop before anything is written when the logs are ambiguous."""
    found = log_order_problems(command_logs).limit(5).collect()
    if found:
        raise UnorderedLogs("ambiguous log positions, among them " + ", ".join(f"{r['seq']} ({r['problem']})" for r in found))
