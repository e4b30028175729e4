"""Packing against plain first-fit decreasing, and token ids against the tokenizer itself."""

import random
import struct

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm import jobs, packing
from keyfold.llm.tokens import token_ids

TEXTS = [
    "It's 2024, isn't it?  Two  spaces.\n\nNew\tline, and\r\na return.", "naïve café ÜBER İstanbul",
    "你好 \U0001f600\U0001f600 x", "a b c", "\x01 and \x01", "<|endoftext|> <|END", "", None, "   ", "x" * 5000, "word. " * 3000,
    "3.14,15 e.g., (a,b). C++ __init__ http://a.b/c?d=e", "é ﬁ Å", "same text", "same text",
]


def test_ids_equal_the_tokenizers_own(spark):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = docs.select("doc_id", token_ids(spark, F.col("text"), jobs.tokenizer_file(), 1).alias("ids")).collect()
    for doc, ids in found:
        want = tokenizer.encode(TEXTS[doc] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*want, 1], TEXTS[doc]


def test_first_fit_decreasing():
    rng = random.Random(3)
    for n in (0, 1, 2, 200):
        lengths = np.array([rng.randint(0, 50) for _ in range(n)], np.int64)
        bins, offsets = packing.first_fit_decreasing(lengths, 50)
        used = []
        for piece in sorted(range(n), key=lambda k: -lengths[k]):
            at = next((k for k, u in enumerate(used) if u + lengths[piece] <= 50), len(used))
            used += [0] * (at == len(used))
            assert (bins[piece], offsets[piece]) == (at, used[at])
            used[at] += lengths[piece]


def test_pieces_put_together_are_the_documents(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS), (3, "an id again"), (None, "no id")], "doc_id long, text string")
    packed = packing.pack(jobs.token_pieces(spark, docs), 2, [F.col("row"), F.col("start")]).toPandas()
    for _, rows in packed.groupby("row"):
        rows = rows.sort_values("start")
        assert rows["start"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() == rows["doc_tokens"].iloc[0]
        assert b"".join(rows["tokens"]).endswith(b"\1\0\0\0") and len(b"".join(rows["tokens"])) == 4 * rows["length"].sum()
    assert packed["row"].nunique() == len(TEXTS) + 2
    for _, rows in packed.groupby("sequence_id"):
        rows = rows.sort_values(["offset", "length"])
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= packing.SEQUENCE_TOKENS
    assert packing.pack(jobs.token_pieces(spark, docs.limit(0)), 1, [F.col("row")]).count() == 0


def test_long_documents_count_by_their_pieces(spark):
    docs = spark.createDataFrame([("a" * 2047,), ("a" * 2048,), (None,), ("",), ("é" * 10240,)], "text string")
    assert packing.most_pieces(docs) == 1 + 2 + 1 + 1 + 11
    assert packing.most_pieces(docs.limit(0)) == 0 and packing.groups_for(0) == 1
