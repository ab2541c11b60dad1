"""Removing passages that an earlier text holds too, by compacting a graph of word sequences.

A window of ``window`` words is an edge between the sequences without its last and its first word.
Neighbouring windows mostly share their least k-mer (the one of ``SEED`` words with the least hash), so
each document is cut where that k-mer changes, and the windows of a cut share it wherever they occur.

One aggregation over all documents tells the k-mers that occur once, whose windows cannot repeat, from
those that repeat, and of these the ones always met in the same words with the same word before and after:
there the graph has no branch. Successive cuts without a branch are compacted to one path, which
occurs as a whole or not at all, and travels as one row. At branches every window has its own row.

Joining the rows with the first source of their path or window gives the repeated spans, each with its
place in the document and in that source.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.hashing import Stretches, WordHashes, bit_table, is_set, mixed
from larder.llm.tables import in_parts, stored

#: Words of the k-mers that windows are grouped by.
SEED = 10
#: Each of two tables of bits, for k-mers that repeat without and with a branch, has 2 ** 27 (16 MB).
#: Far more k-mers than that would let more rows travel; they never change the result.
TABLE_BITS = 27
#: Rows without an id are taken to come last.
LAST_ID = (1 << 63) - 1
KEY = ["key_1", "key_2"]
SECOND = np.uint64(0xD6E8FEB86659FD93)


class Cuts(NamedTuple):
    """A text's windows in stretches that share their least k-mer."""

    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least value of every ``size`` neighbours."""
    reach = 1
    while 2 * reach <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_windows(hashes: np.ndarray, window: int) -> Cuts:
    least = least_of(Stretches(hashes).all_of(min(SEED, window)), window - min(SEED, window) + 1)
    starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    return Cuts(starts, np.append(starts[1:], len(least)), least[starts])


def near_repeats(hashes: np.ndarray, window: int) -> np.ndarray:
    """K-mers met twice so close together that windows around them may repeat within one cut."""
    seeds = Stretches(hashes).all_of(min(SEED, window))
    same = [seeds[:-d][seeds[:-d] == seeds[d:]] for d in range(1, min(window - min(SEED, window) + 2, len(seeds)))]
    return np.unique(np.concatenate(same)) if same else seeds[:0]


def surroundings(hashes: np.ndarray, cuts: Cuts, window: int) -> np.ndarray:
    """A hash of each cut's words with the word before and after; a text's ends count as words."""
    padded = np.concatenate(([np.uint64(2)], hashes, [np.uint64(4)]))
    return Stretches(padded).between(cuts.starts, cuts.ends + window + 1)


def paths(cuts: Cuts, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one windows of the rows a text needs: whole paths, and single windows at branches."""
    places = cuts.seeds >> np.uint64(64 - TABLE_BITS)
    branching = is_set(table, places + np.uint64(1 << TABLE_BITS))
    plain = is_set(table, places) & ~branching
    edges = np.diff(np.concatenate(([0], plain.astype(np.int8), [0])))
    single = [np.arange(a, b) for a, b in zip(cuts.starts[branching], cuts.ends[branching])]
    alone = np.concatenate(single) if single else np.zeros(0, np.int64)
    starts = np.concatenate((cuts.starts[np.flatnonzero(edges == 1)], alone))
    ends = np.concatenate((cuts.ends[np.flatnonzero(edges == -1) - 1], alone + 1))
    return starts, ends


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def repeated_spans(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every stretch of words that a smaller place holds too, with that place.

    ``owner, text_hash`` name the document; ``start, size`` the stretch, in words from 0, and ``source``
    the first ``(owner, start)`` of the same words. Stretches of a document may overlap or touch.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.where(text.isNotNull()).select(
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
        text.cast("binary").alias("text"),
    )

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_parts(batches):
            found = [(np.zeros(0, np.uint64),) * 2]
            for value in batch.column(0):
                hashes = known.of(value.as_py().split())
                if len(hashes) >= window:
                    cuts = cut_windows(hashes, window)
                    found.append((cuts.seeds, surroundings(hashes, cuts, window)))
                    # Two rows that differ, so that these count as branches.
                    again = near_repeats(hashes, window)
                    found.extend((again, np.full_like(again, mark)) for mark in (0, 1) if len(again))
            yield pa.RecordBatch.from_arrays([signed(np.concatenate(c)) for c in zip(*found)], ["seed", "around"])

    around = rows.select("text").mapInArrow(seeds, "seed bigint, around bigint").groupBy("seed").agg(
        F.count(F.lit(1)).alias("n"), F.min("around").alias("least"), F.max("around").alias("most")
    )
    branch = (F.col("least") != F.col("most")).cast("bigint") * F.lit(1 << TABLE_BITS)
    place = F.shiftrightunsigned("seed", 64 - TABLE_BITS) + branch
    table = bit_table(around.where("n > 1"), place, 2 << TABLE_BITS)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in in_parts(batches):
            keys, others = [np.zeros((2, 0), np.uint64)], [np.zeros((3, 0), np.int64)]
            for number, value in enumerate(batch.column(2)):
                hashes = known.of(value.as_py().split())
                if len(hashes) < window:
                    continue
                starts, ends = paths(cut_windows(hashes, window), table)
                if len(starts):
                    stops = ends + window - 1
                    again = Stretches(mixed(hashes ^ SECOND))
                    keys.append(np.stack((Stretches(hashes).between(starts, stops), again.between(starts, stops))))
                    others.append(np.stack((np.full(len(starts), number), starts, stops - starts)))
            which, starts, sizes = np.concatenate(others, 1)
            yield pa.RecordBatch.from_arrays(
                [*map(signed, np.concatenate(keys, 1)), batch.column(0).take(pa.array(which)),
                 batch.column(1).take(pa.array(which)), pa.array(starts), pa.array(sizes)],
                [*KEY, "owner", "text_hash", "start", "size"],
            )

    found = stored(
        rows.mapInArrow(
            occurrences, "key_1 bigint, key_2 bigint, owner bigint, text_hash bigint, start bigint, size bigint"
        ),
        "paths",
    )
    sources = found.groupBy(*KEY).agg(F.min(F.struct("owner", "start")).alias("source"), F.count(F.lit(1)).alias("n"))
    # Read from files, so that the rows of a passage that very many documents hold can be split.
    sources = stored(sources.where("n > 1").drop("n"), "sources")
    return (
        found.join(sources, KEY)
        .where(F.struct("owner", "start") > F.col("source"))
        .select("owner", "text_hash", "start", "size", "source")
    )


def drop_repeated_spans(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its ``text`` that is left, ``n_words`` and ``n_removed``.

    A word goes if a window of ``window`` words around it also starts at a smaller place: in a document with
    a smaller id, or earlier in its own. Windows are judged on the texts as given. Words are what white
    space parts; those left are joined by one blank. A null or empty text has none. Rows without an id come last
    and, like other rows that share an id, hold the same places, so equal rows keep the same words. Ids are
    integers. Extra columns travel in ``doc`` whatever their names; an empty table gives an empty result.
    """
    spans = repeated_spans(docs, window, id_col, text_col).groupBy("owner", "text_hash").agg(
        F.collect_list(F.struct("start", "size")).alias("spans")
    )
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID)).alias("owner"),
        F.xxhash64(text).alias("text_hash"),
    ).join(spans, ["owner", "text_hash"], "left")
    rows = rows.select("doc", "spans.start", "spans.size")
    schema = T.StructType([rows.schema["doc"]]).add("text", "string")
    schema = schema.add("n_words", T.LongType()).add("n_removed", T.LongType())

    text_at = docs.columns.index(text_col)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts, counts = [], []
            given = batch.column(0).field(text_at).cast(pa.binary())
            for value, starts, sizes in zip(given, batch.column(1), batch.column(2)):
                words = (value.as_py() or b"").split()
                total = len(words)
                if starts.is_valid:
                    begins, lengths = (np.asarray(part.values) for part in (starts, sizes))
                    edges = np.zeros(total + 1, np.int64)
                    np.add.at(edges, begins, 1)
                    np.add.at(edges, begins + lengths, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                texts.append(b" ".join(words))
                counts.append((total, total - len(words)))
            numbers = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), *map(pa.array, numbers)], schema.names
            )

    return rows.mapInArrow(remove, schema)
