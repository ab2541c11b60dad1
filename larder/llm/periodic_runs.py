"""Finding runs: stretches of a text that repeat one sequence of words over and over.

A text's suffixes, sorted, form a tree of intervals that share a beginning. Going up that tree, every
interval joins the places of its parts, in text order, each with the word before it as its class. Two
neighbouring places from different parts and of different classes are a maximal pair: their common
words cannot be extended to either side. If these reach over the distance between the places often
enough, both occurrences and what lies between are exactly one run, and the distance is its period.

Places that share words closer together than half their common length lie one period apart, so the
neighbours of a place tell all there is: of each merge only the smaller part's places are looked at.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.hashing import Stretches, WordHashes

#: How often a run repeats its words, at least.
TIMES = 3


class Run(NamedTuple):
    start: int
    length: int
    period: int


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order, and how many words each shares with the one before it.

    Suffixes are sorted by their first word, then by twice as many each time.
    """
    size = len(ids)
    ranks, reach = [ids.astype(np.int32)], 1
    while True:
        behind = np.zeros(size, np.int64)
        behind[: size - reach] = ranks[-1][reach:] + 1
        keys = ranks[-1] * np.int64(size + 2) + behind
        order = np.argsort(keys, kind="stable")
        new = np.diff(keys[order], prepend=-1) != 0
        rank = np.empty(size, np.int32)
        rank[order] = np.cumsum(new) - 1
        ranks.append(rank)
        reach *= 2
        if new.all() or reach >= size:
            break
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(size, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(left, right) < size)
        same = inside[ranks[level][left[inside]] == ranks[level][right[inside]]]
        # Ranks of suffixes that end early are equal only for equal suffixes, of which there are none.
        for part in (left, right, shared[1:]):
            part[same] += 1 << level
    return order, shared


def find_runs(ids: np.ndarray, least_words: int) -> list[Run]:
    """All runs of at least ``least_words`` words and ``TIMES`` periods, by start and period."""
    order, shared = sorted_suffixes(ids)
    # Two occurrences one period apart share all but one period of their run.
    least_shared = -(-least_words * (TIMES - 1) // TIMES)
    before = [-1, *ids.tolist()]
    found: dict[tuple[int, int], int] = {}

    def joined(a: list[int], b: list[int], common: int) -> list[int]:
        """The places of two parts of an interval in order; runs between them are noted."""
        if len(a) < len(b):
            a, b = b, a
        near = common // (TIMES - 1)
        spots = [bisect_left(a, place) for place in b]
        for place, spot in zip(b, spots):
            for other in a[max(spot - 1, 0) : spot + 1]:
                first, second = min(place, other), max(place, other)
                period = second - first
                if period <= near and period + common >= least_words and before[first] != before[second]:
                    run = first, period + common
                    found[run] = min(period, found.get(run, period))
        for place in b:
            a.insert(bisect_left(a, place), place)
        return a

    deep = np.flatnonzero(shared >= least_shared)
    if not len(deep):
        return []
    for group in np.split(deep, np.flatnonzero(np.diff(deep) > 1) + 1):
        # Intervals that are still open, by how many words they share, each with its places so far.
        stack: list[tuple[int, list[int]]] = []
        last = [int(order[group[0] - 1])]
        for common, place in zip([*shared[group].tolist(), 0], [*order[group].tolist(), -1]):
            while stack and stack[-1][0] > common:
                depth, places = stack.pop()
                last = joined(places, last, depth)
            if stack and stack[-1][0] == common:
                stack[-1] = common, joined(stack[-1][1], last, common)
            else:
                stack.append((common, last))
            last = [place]
    return sorted((Run(start, length, period) for (start, length), period in found.items()), key=lambda r: (r.start, r.period))


def may_repeat(hashes: np.ndarray, size: int) -> bool:
    """Whether any ``size`` neighbouring words occur twice."""
    if len(hashes) <= size:
        return False
    found = np.sort(Stretches(hashes).all_of(size))
    return bool((found[1:] == found[:-1]).any())


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run contains after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def strongest(runs: list[Run]) -> Run | None:
    """The run with most repeats of its period; of equal ones the first, then that of the least period."""
    best = None
    for run in runs:
        if best is None or run.length * best.period > best.length * run.period:
            best = run
    return best


RUN = T.StructType([T.StructField(name, T.LongType()) for name in Run._fields])


def collapse_runs(docs: DataFrame, least_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, strongest, text)`` for every row: all runs of its text, and the text without repeats.

    A run is a stretch of words in which words one period apart are equal and that no neighbouring word
    extends; it has at least ``least_words`` words and three periods. ``start``, ``length`` and ``period``
    count words from 0. ``strongest`` has the greatest length by period, and is null without runs. ``text``
    keeps each run's first period, words joined by one blank. A null or empty text has no words and no
    runs. Repeated rows give the same result; extra columns are left out; an empty table gives an empty
    result. Time grows with a text's words and the logarithm of their number.
    """
    key = docs.schema[id_col].dataType
    schema = T.StructType().add("doc_id", key).add("runs", T.ArrayType(RUN)).add("strongest", RUN).add("text", "string")
    shared = least_words * (TIMES - 1) // TIMES

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found, best, texts = [], [], []
            for value in batch.column(1):
                words = (value.as_py() or b"").split()
                runs: list[Run] = []
                if len(words) >= least_words and may_repeat(known.of(words), shared):
                    number: dict[bytes, int] = {}
                    runs = find_runs(np.array([number.setdefault(w, len(number)) for w in words]), least_words)
                found.append([run._asdict() for run in runs])
                top = strongest(runs)
                best.append(top and top._asdict())
                texts.append(b" ".join(collapsed(words, runs) if runs else words))
            run_type = pa.struct([(name, pa.int64()) for name in Run._fields])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(run_type)), pa.array(best, run_type),
                 pa.array(texts, pa.binary()).cast(pa.string())], schema.names
            )

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return rows.mapInArrow(collapse, schema)
