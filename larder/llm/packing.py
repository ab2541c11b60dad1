"""Packing tokenized documents into training sequences of one length with little padding.

Whole windows are cut from long documents. What remains of each is counted by length, and the
combinations of up to three lengths that fill a window exactly are listed. Non-negative least
squares finds how often to repeat each combination to match the counts; rounded, that places most
documents uncut. The rest is laid end to end and cut at the windows' ends.

Documents are packed in shards as a task reads them: there is no shuffle, a task holds one shard,
and a task that is run again gives the same sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.word_tokens import word_tokenizer

#: Lengths are counted in steps of this share of a window; a combined sequence has up to three
#: pieces, each padded by half a step on average.
STEPS = 256
#: Token ids that a task gathers before it packs them.
SHARD_TOKENS = 4_000_000
TEXTS_AT_ONCE = 2500
#: Pieces that leave a task at once; each holds at most a window of ids.
PIECES_AT_ONCE = 500
#: Sequence numbers left to each task.
TASK_SEQUENCES = 1 << 40


@cache
def combinations(steps: int) -> np.ndarray:
    """All ``(a, b, c)`` with ``a >= b >= c >= 0`` and ``a + b + c == steps``."""
    b, c = np.meshgrid(np.arange(steps), np.arange(steps), indexing="ij")
    a = steps - b - c
    fits = (a >= b) & (b >= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, at_once: int = 16,
                               tolerance: float = 1e-2) -> np.ndarray:
    """``x >= 0`` that brings ``columns @ x`` closest to ``target``, by active sets.

    Up to ``at_once`` columns that would lower the error most join the active set per pass;
    columns whose share would turn negative leave it. It ends when a pass lowers the squared error by
    less than ``tolerance`` of it.
    """
    x = np.zeros(columns.shape[1])
    active = np.zeros(len(x), bool)
    error = np.inf
    for _ in range(3 * len(target)):
        residual = target - columns @ x
        if (now := float(residual @ residual)) >= error * (1 - tolerance):
            break
        error = now
        gain = np.where(active, 0, columns.T @ residual)
        best = np.argsort(-gain, kind="stable")[:at_once]
        best = best[gain[best] > 1e-6 * max(1.0, target.max())]
        if not len(best):
            break
        active[best] = True
        while active.any():
            own = columns[:, active]
            solved = np.linalg.solve(own.T @ own + 1e-8 * np.eye(own.shape[1]), own.T @ target)
            if solved.min() > 0:
                x[active] = solved
                break
            held = x[active]
            falling = solved <= 0
            share = np.min(held[falling] / np.maximum(held[falling] - solved[falling], 1e-300))
            x[active] = np.maximum(held + share * (solved - held), 0)
            leaves = np.flatnonzero(active)[falling & (x[active] <= 1e-12)]
            x[leaves] = 0
            active[leaves] = False
    return x


def repeat_counts(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of steps and how often to use each, never more than ``histogram`` holds."""
    steps = len(histogram) - 1
    combos = combinations(steps)
    left = histogram.astype(np.int64)
    left[0] = np.iinfo(np.int64).max // 2
    combos = combos[(left[combos] > 0).all(axis=1)]
    if not len(combos):
        return combos, np.zeros(0, np.int64)
    columns = np.zeros((steps + 1, len(combos)))
    np.add.at(columns, (combos.T, np.arange(len(combos))), 1)
    shares = non_negative_least_squares(columns[1:], histogram[1:].astype(float))
    counts = np.zeros(len(combos), np.int64)
    for i in np.argsort(-shares, kind="stable"):
        if shares[i] < 0.5:
            break
        lengths, uses = np.unique(combos[i], return_counts=True)
        counts[i] = min(int(np.rint(shares[i])), int((left[lengths] // uses).min()))
        left[lengths] -= counts[i] * uses
    return combos[counts > 0], counts[counts > 0]


class Pieces(NamedTuple):
    """Parallel arrays, one entry per piece, ordered by document and start."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_lengths(lengths: np.ndarray, window: int = 4096, steps: int = STEPS) -> Pieces:
    """Place documents of the given token counts in sequences of at most ``window`` tokens.

    The last, partly filled window of the end-to-end rest is cut at powers of two, lengths that
    need no padding.
    """
    lengths = np.asarray(lengths, np.int64)
    steps = min(steps, window)
    documents = np.arange(len(lengths))
    whole, rest = lengths // window, lengths % window
    cut = np.repeat(documents, whole)
    nth = np.arange(len(cut)) - np.repeat(np.cumsum(whole) - whole, whole)
    parts = [(cut, nth * window, np.full(len(cut), window), np.arange(len(cut)), np.zeros(len(cut), np.int64))]
    used = len(cut)

    size = -(-rest * steps // window)
    order = np.argsort(size, kind="stable")
    histogram = np.bincount(size, minlength=steps + 1)
    following = np.cumsum(histogram) - histogram
    following[0] = 0
    free = rest > 0
    for combo, count in zip(*repeat_counts(histogram)):
        offset = np.zeros(count, np.int64)
        for step in combo[combo > 0]:
            own = order[following[step] : following[step] + count]
            following[step] += count
            parts.append((own, whole[own] * window, rest[own], used + np.arange(count), offset.copy()))
            offset += rest[own]
            free[own] = False
        used += count

    own = np.flatnonzero(free)
    ends = np.cumsum(rest[own])
    total = int(ends[-1]) if len(own) else 0
    tail = total % window
    powers = [1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1]
    bounds = np.concatenate([np.arange(0, total - tail + 1, window), total - tail + np.cumsum(powers, dtype=np.int64)])
    cuts = np.unique(np.concatenate([bounds, ends, [0]]))
    starts, sizes = cuts[:-1], np.diff(cuts)
    place = np.searchsorted(ends, starts, side="right")
    sequence = np.searchsorted(bounds, starts, side="right") - 1
    parts.append((own[place], whole[own[place]] * window + starts - (ends - rest[own])[place], sizes,
                  used + sequence, starts - bounds[sequence]))

    joined = [np.concatenate(p).astype(np.int64) for p in zip(*parts)]
    by_place = np.lexsort((joined[1], joined[0]))
    return Pieces(*(p[by_place] for p in joined))


PACKED = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, its token ids, and its place in a sequence.

    A document is the ids of its text followed by ``end_id``; a null text is empty. ``ids`` holds
    little-endian unsigned 32-bit ids. ``sequence_id`` and ``offset`` place the piece; offsets in a
    sequence have no gaps. Every id lies in exactly one piece. Repeated rows and ids are documents
    of their own, extra columns are left out, and an empty table gives no sequence.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        used = TaskContext.get().partitionId() * TASK_SEQUENCES
        names, ids, lengths = [], [], []

        def shard() -> Iterator[pa.RecordBatch]:
            nonlocal used
            sizes = np.concatenate(lengths)
            placed = pack_lengths(sizes, window)
            starts = np.concatenate([[0], np.cumsum(placed.length)]).astype(np.int32) * 4
            data = pa.Array.from_buffers(
                pa.binary(), len(placed.length), [None, pa.py_buffer(starts), pa.py_buffer(np.concatenate(ids))]
            )
            columns = [
                pa.concat_arrays(names).take(pa.array(placed.document)),
                pa.array(placed.start), pa.array(placed.length), data,
                pa.array(sizes[placed.document]), pa.array(placed.sequence + used), pa.array(placed.offset),
            ]
            used += int(placed.sequence.max()) + 1
            packed = pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            )
            yield from (packed.slice(i, PIECES_AT_ONCE) for i in range(0, packed.num_rows, PIECES_AT_ONCE))

        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found, ends = tokenizer.encode(batch.column(1))
            names.append(batch.column(0))
            ids.append(np.insert(found, ends, end_id).astype("<u4"))
            lengths.append(np.diff(ends, prepend=0) + 1)
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield from shard()
                names, ids, lengths = [], [], []
        if names:
            yield from shard()

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(pack, f"doc_id {id_type}, {PACKED}")
