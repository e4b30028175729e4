"""The chance of running text, from bit predictions that are mixed while the text is read.

Frequent words have a prefix code of their own, and others are spelled byte by byte in the same code.  Every bit
is predicted from several contexts: the words or bytes just before, in several lengths, and the word so far, alone
and with the word before it.  A context and the bits so far are hashed to a slot, which holds what the zeros and
ones counted there in training texts say.  The predictions are added up in the logistic domain.  Their weights
start from a learned set, picked by the bit's place and by how well the contexts are known, and adapt to each
text by how its bits so far came out.  The set is learned from all training texts: each is predicted before it is
counted.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from keyfold.llm.shingles import FOLD, find_words, hash_words

#: Symbols before the next one that make a context; two more are the word so far, alone and with the word before it.
LENGTHS = (1, 2, 3)
CONTEXTS = len(LENGTHS) + 2
#: Closes every text; no word contains it.
END = 10
#: Places in a symbol's code that have weights of their own; later ones share the last.
PLACES = 16
#: Those places, times four grades each of how often the two word contexts and the longest run of symbols were seen.
GATES = PLACES * 64
#: A learner looks through its counts again when they have grown so many times.
RENEWED = 1.5
#: The weights of a text adapt after so many symbols, then each time it has doubled, and at least every LONGEST bytes.
SHORTEST, LONGEST = 256, 4096
#: How far the weights go towards the best ones for a stretch of text, and how many bits' worth they resist.
RATE, INERTIA = 0.3, 300.0
#: Texts whose bits are worked on together, so that they stay in a processor's cache.
TEXTS_AT_ONCE = 30
_TOP = np.uint32(0x85EBCA6B)
#: What a slot says, in the logistic domain, is rounded to one of 63 steps, which are finest around zero.
_STEP = np.arcsinh(12) / 31
_SAID = np.sinh((np.arange(256) // 4 - 31) * _STEP).astype(np.float32)


def count_bytes(texts: list[bytes]) -> np.ndarray:
    """How often each folded byte comes in the texts, and ``END`` after them."""
    found = np.bincount(np.frombuffer(b"".join(texts).translate(FOLD), np.uint8), minlength=256)
    found[END] += len(texts)
    return found


def _huffman(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol the size of its code in bits, and the code as a number."""
    trees = [(n, at) for at, n in enumerate(counts.tolist())]
    heapq.heapify(trees)
    pairs = []
    while len(trees) > 1:
        (n, zeros), (m, ones) = heapq.heappop(trees), heapq.heappop(trees)
        heapq.heappush(trees, (n + m, len(counts) + len(pairs)))
        pairs.append((zeros, ones))
    sizes, codes = np.zeros((2, len(counts) + len(pairs)), np.int64)
    for k in reversed(range(len(pairs))):
        size, code = sizes[len(counts) + k] + 1, codes[len(counts) + k] * 2
        for bit, child in enumerate(pairs[k]):
            sizes[child], codes[child] = size, code + bit
    return sizes[: len(counts)], codes[: len(counts)]


class Words(NamedTuple):
    """The words of some texts."""

    data: np.ndarray  # the folded bytes of all texts
    starts: np.ndarray  # where in them each word starts
    ends: np.ndarray
    first: np.ndarray  # for each text its first word, and one more number for the end
    hashes: np.ndarray
    places: np.ndarray  # each word's place among the known words, or -1


class Bits(NamedTuple):
    """The bits of some symbols, and where they are counted: slot ``16 * places[context, group] + node``."""

    bit: np.ndarray
    gate: np.ndarray  # of the bit's place in its symbol
    group: np.ndarray  # for each bit
    node: np.ndarray  # its slot in the group
    places: np.ndarray  # for each context (rows) and group


class Spelling:
    """Spells text in bits: known words by a code of their own, others byte by byte.

    It is one Huffman code over both.  Symbols rarer than one in a million count as that, which bounds its length.
    """

    def __init__(self, known: np.ndarray, counts: np.ndarray, byte_counts: np.ndarray):
        """``known``: hashes of words, in order, that come ``counts`` times; ``byte_counts``: of what is spelled."""
        self.known = known
        weights = np.concatenate([byte_counts, counts]).astype(np.int64)
        self.sizes, codes = _huffman(np.maximum(weights, max(int(weights.sum()) >> 20, 1)))
        self.at = np.cumsum(self.sizes) - self.sizes
        # Up to four bits make a group, whose 15 slots lie side by side.
        self.groups = (self.sizes + 3) // 4
        self.groups_at = np.cumsum(self.groups) - self.groups
        group = np.arange(self.groups.sum()) - np.repeat(self.groups_at, self.groups)
        before = np.repeat(codes, self.groups) >> (np.repeat(self.sizes, self.groups) - 4 * group)
        self.salts = ((before + (1 << 4 * group) - 1) * 0x9E3779B1).astype(np.uint32)
        place = np.arange(self.sizes.sum()) - np.repeat(self.at, self.sizes)
        upto = np.repeat(codes, self.sizes) >> (np.repeat(self.sizes, self.sizes) - place - 1)
        top = 1 << place % 4
        self.bits, self.nodes = (upto & 1).astype(np.uint8), ((upto >> 1) % top + top).astype(np.uint8)
        self.gates = (np.minimum(place, PLACES - 1) * 64).astype(np.uint16)

    def find(self, texts: list[bytes]) -> Words:
        data, starts, ends, first = find_words(texts)
        hashes = hash_words(data, starts, ends)
        signed = hashes.view(np.int64)
        places = np.searchsorted(self.known, signed)
        there = np.append(self.known, 0)[places] == signed
        return Words(data, starts, ends, first, hashes, np.where(there & (places < len(self.known)), places, -1))

    def spell(self, data: np.ndarray, found: np.ndarray, slot_bits: int) -> Bits:
        """The bits of all symbols; ``found`` has a row for each context."""
        groups, sizes = self.groups[data], self.sizes[data]
        salts = self.salts[np.repeat(self.groups_at[data] - np.cumsum(groups) + groups, groups) + np.arange(groups.sum())]
        at = np.repeat(self.at[data] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        nodes = self.nodes[at]
        salted = np.repeat(found, groups, axis=1) + salts
        salted = (salted ^ (salted >> np.uint32(16))) * _TOP
        places = (salted >> np.uint32(32 - slot_bits + 4)).astype(np.int64)
        return Bits(self.bits[at], self.gates[at], np.cumsum(nodes == 1) - 1, nodes, places)


def running_text(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts: a known word is one, others are their bytes and a space, and ``END`` closes a text.
    Also where each text starts, with one more number for the end; and for each symbol hashes of its word so far,
    alone and with the word before it."""
    data, starts, ends, first, hashes, places = words
    known = places >= 0
    sizes = np.where(known, 1, ends - starts + 1)
    upto = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])
    symbols = data[at].astype(np.int64)
    symbols[upto[:-1][known]] = places[known] + 256
    before = np.append(np.uint64(0), hashes)[: len(hashes)]
    before[first[:-1][first[:-1] < first[1:]]] = 0
    word = hash_words(data, np.repeat(starts, sizes), at)
    both = word + np.repeat(before, sizes) * np.uint64(0x9E3779B97F4A7C15)
    closes = upto[first[1:]]
    so_far = np.stack([np.insert((x >> np.uint64(32)).astype(np.uint32), closes, 1) for x in (word, both)])
    return np.insert(symbols, closes, END), upto[first] + np.arange(len(first)), so_far


def contexts(data: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each context (rows) before each symbol; nothing before a text's start counts."""
    found, context = np.empty((CONTEXTS, len(data)), np.uint32), np.zeros(len(data), np.uint32)
    for length in range(1, max(LENGTHS) + 1):
        before = np.zeros(len(data), np.uint32)
        before[length:] = data[:-length]
        for k in range(length):
            at = bounds[:-1] + k
            before[at[at < bounds[1:]]] = 0
        context = (context + before + np.uint32(1)) * np.uint32(0x2C1B3C6D)
        context ^= context >> np.uint32(15)
        if length in LENGTHS:
            found[LENGTHS.index(length)] = context
    found[len(LENGTHS) :] = words
    return found


def count_bits(found: Bits, counts: np.ndarray) -> None:
    """Add the bits to ``counts``, of shape (contexts, slots, 2)."""
    inside, one = found.node * np.int64(2) + found.bit, counts.dtype.type(1)
    for k, place in enumerate(found.places * 32):
        np.add.at(counts[k].reshape(-1), place.take(found.group, mode="clip") + inside, one)


def opinion(counts: np.ndarray) -> np.ndarray:
    """What pairs of counts say, as a byte each: a step, and in the two lowest bits how often the slot was seen."""
    zeros, ones = counts[..., 0].astype(np.float32), counts[..., 1].astype(np.float32)
    step = np.rint(np.arcsinh(np.log((ones + 0.4) / (zeros + 0.4))) / _STEP).clip(-31, 31) + 31
    seen = zeros + ones
    return (step.astype(np.uint8) << 2) + (seen > 0) + (seen > 3) + (seen > 30)


#: What counts below 16 say; most slots have such.
_OF_FEW = opinion(np.stack(np.divmod(np.arange(256), 16), axis=-1))


def opinions(counts: np.ndarray) -> np.ndarray:
    """``opinion`` of many pairs of whole numbers."""
    zeros, ones = counts[..., 0], counts[..., 1]
    said = _OF_FEW.take((zeros << 4) + ones, mode="clip")
    many = (zeros | ones) > 15
    said[many] = opinion(counts[many])
    return said


def _look_up(table: np.ndarray, found: Bits) -> tuple[np.ndarray, np.ndarray]:
    """What each context says about each bit, and the bit's gate."""
    inside, said = found.group * 16 + found.node, np.empty((CONTEXTS, len(found.bit)), np.uint8)
    for k, place in enumerate(found.places):
        table[k].reshape(-1, 16).take(place, axis=0, mode="clip").reshape(-1).take(inside, out=said[k], mode="clip")
    grades = said[-3:] & np.uint8(3)
    return said, found.gate + ((grades[0] << 4) + (grades[1] << 2) + grades[2])


class Learner:
    """Counts the bits of training texts, and learns from each text, before it is counted, how to weigh the contexts.

    ``counts`` (contexts, slots, 2) and ``lessons`` are sums: those of several learners can be added up.
    """

    def __init__(self, code: Spelling, slots: int):
        self.code, self.slot_bits = code, slots.bit_length() - 1
        self.counts = np.zeros((CONTEXTS, slots, 2), np.uint32)
        self.lessons = np.zeros((GATES, CONTEXTS + 1, CONTEXTS))
        # What the counts said when they were last looked through.
        self.table = np.full((CONTEXTS, slots), opinion(np.zeros(2)), np.uint8)
        self.counted = self.looked_through = 0

    def read(self, texts: list[bytes]) -> None:
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            if self.counted > RENEWED * self.looked_through:
                for said, counts in zip(self.table.reshape(-1, 4096), self.counts.reshape(-1, 4096, 2), strict=True):
                    said[:] = opinions(counts)
                self.looked_through = self.counted
            data, bounds, words = running_text(self.code.find(texts[first : first + TEXTS_AT_ONCE]))
            found = self.code.spell(data, contexts(data, bounds, words), self.slot_bits)
            self._learn(found.bit, *_look_up(self.table, found))
            count_bits(found, self.counts)
            self.counted += len(found.bit)

    def _learn(self, bit: np.ndarray, said: np.ndarray, gate: np.ndarray) -> None:
        """Add a Newton step from the best weights so far, as the two sides of its equations."""
        order = np.argsort(gate, kind="stable")
        gate = gate.take(order)
        firsts = np.append(0, np.flatnonzero(np.diff(gate)) + 1)
        there, sizes = gate[firsts], np.diff(np.append(firsts, len(gate)))
        weights = best_weights(self.lessons[there]).astype(np.float32)
        x, mixed = np.empty(said.shape, np.float32), np.zeros(len(bit), np.float32)
        for k in range(CONTEXTS):
            _SAID.take(said[k].take(order), out=x[k], mode="clip")
            mixed += x[k] * np.repeat(weights[:, k], sizes)
        chance = 1 / (1 + np.exp(-np.clip(mixed, -12, 12)))
        doubt = chance * (1 - chance)
        sides = np.empty((CONTEXTS + 1, len(bit)), np.float32)
        np.multiply(x, doubt, out=sides[:-1])
        sides[-1] = doubt * mixed + bit.take(order) - chance
        found = [sides[:, a:b] @ x[:, a:b].T for a, b in zip(firsts.tolist(), (firsts + sizes).tolist(), strict=True)]
        self.lessons[there] += np.stack(found)


def best_weights(lessons: np.ndarray) -> np.ndarray:
    """The weights (gates, contexts) that ``lessons`` lead to; without any, all contexts weigh the same."""
    return np.linalg.solve(lessons[:, :-1] + 10 * np.eye(CONTEXTS), lessons[:, -1, :, None] + 10 / CONTEXTS)[..., 0]


class Reader:
    """The chance of each text, from what all contexts say (contexts, slots) and the weights to start from."""

    def __init__(self, code: Spelling, table: np.ndarray, weights: np.ndarray):
        self.code, self.table, self.weights = code, table, np.ascontiguousarray(weights.T, np.float32)
        self.slot_bits = table.shape[1].bit_length() - 1

    def log10_chance(self, words: Words) -> np.ndarray:
        data, bounds, words = running_text(words)
        found, sizes = contexts(data, bounds, words), np.diff(bounds)
        adapted, total = np.zeros((len(sizes), CONTEXTS), np.float32), np.zeros(len(sizes))
        start, text = 0, np.arange(len(sizes))
        while len(text := text[sizes[text] > start]):
            size = min(max(start, SHORTEST), LONGEST)
            lengths = np.minimum(sizes[text] - start, size)
            firsts = np.cumsum(lengths) - lengths
            at = np.repeat(bounds[text] + start - firsts, lengths) + np.arange(lengths.sum())
            bits = self.code.spell(data[at], found[:, at], self.slot_bits)
            said, gate = _look_up(self.table, bits)
            said = _SAID.take(said, mode="clip")
            ends = np.cumsum(np.add.reduceat(self.code.sizes[data[at]], firsts))
            firsts = np.append(0, ends[:-1])
            parts = [(t, said[:, a:b], slice(a, b)) for t, a, b in zip(text.tolist(), firsts.tolist(), ends.tolist(), strict=True)]
            mixed = np.concatenate([adapted[t] @ own for t, own, _ in parts])
            for k in range(CONTEXTS):
                mixed += said[k] * self.weights[k].take(gate, mode="clip")
            # How much less likely the bit that came is than the other one.
            sign = bits.bit.astype(np.float32) * 2 - 1
            odds = np.exp(np.clip(mixed, -12, 12) * -sign)
            total[text] -= np.add.reduceat(np.log(1 + odds), firsts, dtype=float)
            other = odds / (1 + odds)
            error, doubt = other * sign, other * (1 - other)
            for t, own, part in parts:
                adapted[t] += RATE * (own @ error[part]) / ((own * own) @ doubt[part] + INERTIA)
            start += size
        return total / np.log(10)
