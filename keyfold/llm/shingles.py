"""Word shingles of texts as sorted sets of 64-bit hashes, and signatures of fragments of those sets."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Lower-case ASCII letters, and a space for every white-space byte.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def find_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The folded bytes of all texts, where each word starts and ends in them, and for each text where its
    words begin among all words; one more number closes the last text."""
    sizes = np.array([len(t) + 1 for t in texts])
    data = np.frombuffer(b" ".join([*texts, b""]).translate(FOLD), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], data == 32, [True]]).astype(np.int8)))
    return data, edges[::2], edges[1::2], np.searchsorted(edges[::2], np.append(0, np.cumsum(sizes)))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that depends on its bytes alone."""
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))))
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[bytes], width: int = 4) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, sorted; a shorter text is one shingle, an empty one none."""
    data, starts, ends, first = find_words(texts)
    words = hash_words(data, starts, ends)
    places = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        joined += words[k : k + len(joined)] * places[k]
    joined = mix(joined)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            sets.append(np.unique(joined[a : b - width + 1]))
        else:
            short = (words[a:b] * places[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
            sets.append(mix(short) if b > a else np.array([], np.uint64))
    return sets


class Fragments:
    """Signatures of which similar sets share at least one.

    Hash order is the global order of shingles.  It is cut into so many fragments that two sets of a
    size class can't differ in all of them: with a similarity of at least ``percent`` / 100 they
    differ in at most (1 - s) / (1 + s) of their summed sizes.  A set also takes part in the class
    above its own if a set there can be similar to it.

    There are some fragments to spare: similar sets share more than ``spare``.  So each set may do
    without that many signatures, as long as all sets leave them out in the same order.  First to go
    are weak fragments, of one shingle or none; then those that most sets share.  A set with weak ones to
    spare never names them.  A set with more of them than it may do without keeps all its others: what
    it shares with a set of the first kind is among those.
    """

    RATIO = 1.5

    def __init__(self, percent: int):
        self.percent = percent
        lows = [1]
        while lows[-1] < 1 << 40:
            lows.append(max(lows[-1] + 1, int(lows[-1] * self.RATIO)))
        self.lows = np.array(lows)

    @cache
    def _class(self, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Inner edges of the fragments in the order, a salt for each fragment, and the fragments to spare."""
        most = int(self.lows[k + 1]) - 1
        differ = (100 - self.percent) * 2 * most // (100 + self.percent)
        spare = differ // 4
        n = differ + spare + 1
        edges = np.array([(j << 64) // n for j in range(1, n)], np.uint64)
        return edges, mix(np.arange(n, dtype=np.uint64) + np.uint64(k << 40)), spare

    def signatures(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The signatures, and for each a number made of its size class, a bit for weak, and 16 bits for the
        place, among the set's signatures of this class, up to which it may be left out."""
        n = len(shingles)
        if not n:
            return np.array([], np.int64), np.array([], np.int64)
        own = int(np.searchsorted(self.lows, n, side="right")) - 1
        sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
        out, rooms = [], []
        for k in (own, own + 1):
            if k > own and 100 * n < self.percent * int(self.lows[k]):
                break
            edges, salts, spare = self._class(k)
            cut = np.concatenate([[0], np.searchsorted(shingles, edges), [n]])
            strong = np.diff(cut) > 1
            found = mix(np.diff(sums[cut]) ^ salts)
            weak = ~strong
            spent = int(weak.sum())
            if spent <= spare:
                found, weak = found[strong], weak[strong]
            out.append(found)
            rooms.append((k << 17) + (weak.astype(np.int64) << 16) + (spare - spent if spent <= spare else np.where(weak, spare, 0)))
        return np.concatenate(out).view(np.int64), np.concatenate(rooms)


def sketch(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap with a bit for each shingle; two sets differ in at least as many shingles as their bitmaps in bits."""
    marks = np.zeros(bits, np.uint8)
    marks[(mix(shingles) >> np.uint64(32)) % np.uint64(bits)] = 1
    return np.packbits(marks).view(np.int64)
