"""Packing token pieces into fixed-length training sequences with little padding.

Documents are cut into pieces of at most one sequence length.  The pieces are dealt at random
into groups of bounded size, and each group is packed on its own by first-fit decreasing: pieces
in order of falling length, each into the first sequence that still has room for it.  A tournament
tree over the sequences' free room finds that sequence in logarithmic time.  Random groups keep
the mix of lengths alike everywhere, so only the last few sequences of a group stay part empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEQUENCE_TOKENS = 2048
#: Pieces that are packed together, on average.
GROUP_PIECES = 8192


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, counted from 0, and the piece's offset in it.

    Ties keep the order in which the pieces come.  Every length must be from 0 to ``capacity``.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    # A node holds the most free room among the sequences below it; the leaves are the sequences.
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece], offsets[piece] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def cut_pieces(tokenized: DataFrame, tokens: str = "tokens", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, with the other columns kept.

    ``tokens`` holds uint32 values as bytes.  Adds ``start`` (the document's tokens before the
    piece), ``length`` and ``doc_tokens``; ``tokens`` then holds the piece alone.  A document
    without tokens gives no piece.
    """
    total = (F.octet_length(tokens) / 4).cast("long")
    starts = F.when(total > 0, F.sequence(F.lit(0).cast("long"), total - 1, F.lit(capacity).cast("long")))
    return (
        tokenized.withColumn("doc_tokens", total)
        .withColumn("start", F.explode(starts))
        .withColumn("length", F.least(F.lit(capacity), F.col("doc_tokens") - F.col("start")))
        .withColumn(tokens, F.substring(tokens, (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")))
    )


def pack(pieces: DataFrame, n_groups: int, spread_by: list[Column], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` in that sequence; other columns are kept.

    ``pieces`` has a ``length`` of 0 to ``capacity``.  ``spread_by`` names what differs between
    pieces (such as a row number and the start), so that repeated documents spread over all
    groups too.  An empty input gives an empty result.
    """
    keep = [f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
    schema = T.StructType([*keep, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(np.int64), capacity)
        return rows[[f.name for f in keep]].assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    group = F.pmod(F.xxhash64(*spread_by), F.lit(n_groups)).alias("_group")
    return pieces.select(*[F.col(f.name) for f in keep], group).groupBy("_group").applyInPandas(packed, schema)


def most_pieces(docs: DataFrame, text: str = "text", capacity: int = SEQUENCE_TOKENS) -> int:
    """How many pieces the documents can give at most: no token is shorter than a byte, and each has one more at its end."""
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    return docs.agg(F.sum(F.floor(size / capacity) + 1)).first()[0] or 0


def groups_for(n_pieces: int) -> int:
    """How many groups keep about ``GROUP_PIECES`` pieces each."""
    return max(1, round(n_pieces / GROUP_PIECES))
