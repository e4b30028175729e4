"""Token ids of whole texts, made on the executors with a given tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose ids a Python worker keeps; beyond it the worker starts its memory anew.
CACHED_WORDS = 1_000_000
#: Characters of text split into words at a time, and characters whose ids are sent back at once.
SPLIT_CHARS = 200_000
SENT_CHARS = 4_000_000
#: Stands between words that are tokenized in one call; a control character with an id of its own.
MARK = "\x01"

_memory: dict[int, tuple] = {}


#: Words that the tokenizer's split pattern leaves whole.
WHOLE = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")


class WordIds(dict):
    """Little-endian uint32 ids of words, learned from a tokenizer that never joins across white space."""

    def __init__(self, spec: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        # Whole words need no split pattern, which takes longer than the merges.
        self.plain = Tokenizer.from_str(spec)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )

    def learn(self, words: set[str]) -> None:
        """Learn new words.  A full stop or comma after a letter is always a token of its own."""
        stopped = {w for w in words if w[-1:] in (".", ",") and w[-2:-1].isalpha()}
        parts = set(filterfalse(self.__contains__, (words - stopped) | {w[:-1] for w in stopped} | {".", ","}))
        whole = set(filter(WHOLE.fullmatch, parts))
        self._tokenize(list(whole), self.plain)
        self._tokenize([w for w in parts - whole if MARK not in w], self.tokenizer)
        for word in parts - whole:
            if MARK in word:
                self[word] = _ids(self.tokenizer, word).tobytes()
        for word in stopped:
            self[word] = self[word[:-1]] + self[word[-1]]

    def _tokenize(self, words: list[str], tokenizer) -> None:
        """Tokenize words in one call, with a mark between them."""
        if words:
            ids = _ids(tokenizer, f" {MARK} ".join(words))
            ends = np.append(np.flatnonzero(ids == _ids(tokenizer, MARK)[0]), len(ids)) * 4
            packed, at = ids.tobytes(), 0
            for word, end in zip(words, ends.tolist(), strict=True):
                self[word] = packed[at:end]
                at = end + 4

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        if len(self) > CACHED_WORDS:
            self.clear()
        # The tokenizer folds case itself; doing it first for plain texts leaves fewer distinct words.
        split = [(t.lower() if t.isascii() and "<|" not in t else t).replace("\n", " ").split(" ") for t in texts]
        found = [list(map(self.get, words)) for words in split]
        unknown = [[at for at, ids in enumerate(pieces) if ids is None] for pieces in found]
        self.learn({words[at] for words, places in zip(split, unknown, strict=True) for at in places})
        for words, pieces, places in zip(split, found, unknown, strict=True):
            for at in places:
                pieces[at] = self[words[at]]
            pieces.append(end)
        return [b"".join(pieces) for pieces in found]


def _ids(tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


def _worker_ids(spec: str) -> WordIds:
    """The worker's memory for this tokenizer; it outlives a task where Spark reuses workers."""
    key = hash(spec)
    if key not in _memory:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _memory.clear()
        _memory[key] = (spec, WordIds(spec))
    return _memory[key][1]


def token_ids(spark: SparkSession, text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Token ids of each text and then ``end_id``, as one binary of little-endian uint32 values.

    The tokenizer must split at spaces and line feeds before it merges (word-level BPE does), so
    that each distinct word is tokenized once per worker.  The file is read where the job starts
    and sent along, so executors need no copy.  A null text counts as empty: only ``end_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    end = struct.pack("<I", end_id)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = _worker_ids(spec.value)
        for texts in batches:
            out: list[bytes] = []
            part: list[str] = []
            size = done = 0
            for t in texts:
                part.append(t or "")
                size += len(part[-1])
                if size >= SPLIT_CHARS:
                    out += ids.encode(part, end)
                    part, size, done = [], 0, done + size
                if done >= SENT_CHARS:
                    yield pd.Series(out, dtype=object)
                    out, done = [], 0
            yield pd.Series(out + ids.encode(part, end), dtype=object)

    return encode(text)
