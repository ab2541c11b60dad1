"""Hashes of words and of stretches of words, and tables of bits that say which hashes were seen."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Bits that Spark's bitmap functions keep in one row.
BITS_A_ROW = 32768


class WordHashes(dict):
    """The hash of every word asked for, remembered up to a bounded number of words."""

    def __init__(self, most: int = 200_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word) | 1
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Every value with its high bits spread over all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


class Powers:
    """Powers of the base of stretch hashes and of its inverse, as far as a text has needed them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, size: int) -> None:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            for name, base in (("up", BASE), ("down", UNBASE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))


POWERS = Powers()


class Stretches:
    """Hashes of any stretches of one text, given the hashes of its words.

    Equal words give equal hashes wherever the stretch begins.
    """

    def __init__(self, hashes: np.ndarray):
        POWERS.reach(len(hashes) + 1)
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * POWERS.up[: len(hashes)], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * POWERS.down[starts])

    def all_of(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` words."""
        count = max(len(self.sums) - size, 0)
        return mixed((self.sums[size:] - self.sums[:count]) * POWERS.down[:count])


def bit_table(rows: DataFrame, place: Column, size: int) -> np.ndarray:
    """A table of ``size`` bits, packed in bytes, in which the places that ``rows`` name are set.

    The bits are gathered on the executors; the driver gets the table, whatever the number of rows.
    """
    counted = place + 1
    parts = rows.groupBy(F.bitmap_bucket_number(counted).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(counted)).alias("bits")
    )
    table = np.zeros(-(-size // BITS_A_ROW) * BITS_A_ROW // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        begin = (part - 1) * BITS_A_ROW // 8
        table[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each place of a table made by :func:`bit_table` is set."""
    places = places.astype(np.int64)
    return (table[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
