"""A compact n-gram trie in memory-mapped arrays.

Each level lists, for the entries of the level before it (the contexts), the
words that follow them. Monotone sequences are Elias-Fano coded: the low bits
of each value are packed, the high bits are unary in a bit vector. A context's
pointers give its range of successors. A successor is stored relative to its
context: word ids are spread evenly, so the id, scaled to the length of the
range, nearly tells the position, and a search looks at one or two values.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ONE = np.uint64(1)
_BLOCK = 1 << 16
#: Position of the n-th one in each byte, from a rule over all 256 bytes.
_BIT = np.argsort(~np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little") & 1, axis=1, kind="stable")


class BitRanks:
    """Positions of the ones or zeros of a bit vector held in 64-bit words."""

    def __init__(self, words: np.ndarray):
        self.words = words
        ones = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        self.before = {True: np.concatenate([[0], ones])}
        self.before[False] = 64 * np.arange(len(words) + 1) - self.before[True]

    def select(self, number: np.ndarray, ones: bool) -> np.ndarray:
        """Position of the one (or zero) with each number, counted from 0."""
        before = self.before[ones]
        word = np.searchsorted(before, number, side="right") - 1
        left = (number - before[word]).astype(np.uint8)
        octets = (self.words[word] if ones else ~self.words[word]).view(np.uint8).reshape(-1, 8)
        upto = np.cumsum(np.bitwise_count(octets), axis=1, dtype=np.uint8)
        octet = (upto <= left[:, None]).sum(axis=1)
        cell = 8 * np.arange(len(word)) + octet
        left -= np.where(octet > 0, upto.ravel()[cell - 1], 0).astype(np.uint8)
        return 64 * word + 8 * octet + _BIT[octets.ravel()[cell], left]


class EliasFano:
    """A non-decreasing sequence of non-negative integers with random access and search."""

    def __init__(self, size: int, low_bits: int, high: np.ndarray, low: np.ndarray):
        self.size, self.low_bits, self.low = size, np.uint64(low_bits), low
        self.high = BitRanks(high)
        self.mask = (_ONE << self.low_bits) - _ONE

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """(low bits per value, words of the high part, words of the low part)."""
        top = int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, len(values))).bit_length() - 1)
        bits = np.zeros(-(-((top >> low_bits) + len(values) + 2) // 64) * 64, bool)
        low = np.zeros(len(values) * low_bits // 64 + 2, np.uint64)
        for start in range(0, len(values), _BLOCK):  # few at a time: the steps between take several times their room
            block = values[start : start + _BLOCK].astype(np.uint64)
            index = np.arange(start, start + len(block), dtype=np.uint64)
            bits[((block >> np.uint64(low_bits)) + index).astype(np.int64)] = True
            part, at = block & ((_ONE << np.uint64(low_bits)) - _ONE), index * np.uint64(low_bits)
            word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            np.bitwise_or.at(low, word + 1, (part >> _ONE) >> (np.uint64(63) - shift))
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        return low_bits, high, low

    def low_part(self, index: np.ndarray) -> np.ndarray:
        at = index.astype(np.uint64) * self.low_bits
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        return ((self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (np.uint64(63) - shift))) & self.mask

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        high = (self.high.select(index, True) - index).astype(np.uint64)
        return ((high << self.low_bits) | self.low_part(index)).astype(np.int64)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Index of each value in a strictly increasing sequence, or -1."""
        found = np.full(len(values), -1)
        values = values.astype(np.uint64)
        bucket = (values >> self.low_bits).astype(np.int64)
        last = len(self.high.words) * 64 - self.size - 1
        open_ = np.flatnonzero(bucket <= last)
        at = np.zeros(len(open_), np.int64)
        later = bucket[open_] > 0
        at[later] = self.high.select(bucket[open_][later] - 1, False) + 1
        index, wanted = at - bucket[open_], values[open_] & self.mask
        while len(open_):  # the values of one bucket stand side by side
            more = (self.high.words[at >> 6] >> (at & 63).astype(np.uint64)) & _ONE == _ONE
            open_, at, index, wanted = open_[more], at[more], index[more], wanted[more]
            low = self.low_part(index)
            same = low == wanted
            found[open_[same]] = index[same]
            more = low < wanted
            open_, at, index, wanted = open_[more], at[more] + 1, index[more] + 1, wanted[more]
            inside = at < 64 * len(self.high.words)
            open_, at, index, wanted = open_[inside], at[inside], index[inside], wanted[inside]
        return found


# -- quantised probabilities ----------------------------------------------------------------------

_STEP = 0.00025  # of the decimal logarithm; the codes reach down to 10^-16


def quantise_share(share: np.ndarray) -> np.ndarray:
    """Two bytes per probability, rounded down so that a context's shares never sum to over one."""
    return np.clip(np.ceil(-np.log10(share) / _STEP - 1e-9), 0, 65535).astype(np.uint16)


def share_of(code: np.ndarray) -> np.ndarray:
    return 10.0 ** (-_STEP * code)


# -- levels ---------------------------------------------------------------------------------------

ARRAYS = {
    "pointer_high": np.uint64, "pointer_low": np.uint64, "word_high": np.uint64, "word_low": np.uint64,
    "shares": np.uint16, "rest": np.uint16,
}


def count_of(code: np.ndarray, total: np.ndarray, discount: float) -> np.ndarray:
    """The count behind a share: exact while counts are small, never too low."""
    return np.minimum(np.floor(share_of(code.astype(int) - 1) * total + discount), total)


def build_shard(
    context: np.ndarray, word: np.ndarray, n: np.ndarray, total: np.ndarray, n_words: int, discount: float
) -> dict:
    """One shard of a level from rows sorted by (context, word); ``total`` is the context's own count.

    A successor's share is its count less the discount over the total; what
    the shares leave of one goes to the shorter context.
    """
    first = int(context[0])
    owner, contexts = context - first, int(context[-1]) - first + 1
    pointers = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=contexts))]).astype(np.int64)
    codes, places = np.empty(len(word), np.uint16), np.empty(len(word), np.int64)
    for start in range(0, len(word), _BLOCK):  # few at a time, as in encoding
        block = slice(start, start + _BLOCK)
        codes[block] = quantise_share((n[block] - discount) / total[block])
        begin, end = pointers[owner[block]], pointers[owner[block] + 1]
        places[block] = begin * n_words + word[block] * (end - begin)
    rest = 1 - np.bincount(owner, share_of(codes), contexts)
    del owner
    pointer_bits, pointer_high, pointer_low = EliasFano.encode(pointers)
    word_bits, word_high, word_low = EliasFano.encode(places)
    arrays = {
        "pointer_high": pointer_high, "pointer_low": pointer_low, "word_high": word_high, "word_low": word_low,
        "shares": codes, "rest": quantise_share(np.maximum(rest, 1e-16)),
    }
    return {
        "first": first, "contexts": contexts, "entries": len(word), "pointer_bits": pointer_bits,
        "word_bits": word_bits, **{k: v.tobytes() for k, v in arrays.items()},
    }


@dataclass
class Shard:
    first: int
    contexts: int
    base: int
    pointers: EliasFano
    words: EliasFano
    shares: np.ndarray
    rest: np.ndarray


class Level:
    """Successors of the contexts of one order, in shards by context."""

    def __init__(self, shards: list[Shard], n_words: int):
        self.shards, self.n_words = shards, n_words
        self.firsts = np.array([s.first for s in shards], np.int64)

    def find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per (context, word): the entry's number or -1, its share's code, and what the context leaves to a shorter one."""
        asked, which = np.unique((context + 1) * (self.n_words + 1) + word + 1, return_inverse=True)
        found = self._find(asked // (self.n_words + 1) - 1, asked % (self.n_words + 1) - 1)
        return tuple(values[which] for values in found)

    def _find(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entry, code, rest = np.full(len(context), -1), np.zeros(len(context), np.uint16), np.ones(len(context))
        shard_of = np.searchsorted(self.firsts, context, side="right") - 1
        shard_of[context < 0] = -1
        for i, shard in enumerate(self.shards):
            rows = np.flatnonzero(shard_of == i)
            rows = rows[context[rows] < shard.first + shard.contexts]
            local, which = np.unique(context[rows] - shard.first, return_inverse=True)
            rest[rows] = share_of(shard.rest[local])[which]
            start = shard.pointers[local]
            start, span = start[which], (shard.pointers[local + 1] - start)[which]
            ask = (span > 0) & (word[rows] >= 0)
            rows, start, span = rows[ask], start[ask], span[ask]
            at = shard.words.find(start * self.n_words + word[rows] * span)
            hit = at >= 0
            entry[rows[hit]] = at[hit] + shard.base
            code[rows[hit]] = shard.shares[at[hit]]
        return entry, code, rest
