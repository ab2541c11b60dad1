"""Near-duplicate documents by SimHash, with candidates pruned along rings of segments.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the document's
word shingles. Two documents are linked if their fingerprints differ in at most ``max_distance``
bits, and linked documents form groups.

The bits are cut into ``max_distance + 1`` segments arranged in a ring. If two fingerprints are
within the distance, some segment starts a chain in which every prefix of ``n`` segments differs
in at most ``n * max_distance / segments`` bits: none in the first segment, at most one in the
first two, and so on around the ring. So the first segment is equal, and so is one half of the
second. Those two parts make the key under which fingerprints meet; the longer prefixes prune
what meets before the whole distance is counted, and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.tables import stored, utf8

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Fingerprints compared with each other in one piece of work; larger keys are cut into blocks.
BLOCK_ROWS = 8192
#: Keys with up to this many fingerprints are compared together, row against shifted row.
SMALL_KEY = 16


def fingerprint(text: bytes | None, words_per_shingle: int = 4) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no word."""
    words = (text or b"").lower().split()
    width = min(words_per_shingle, len(words))
    if not width:
        return 0
    total = len(words) - width + 1
    set_in = np.zeros(BITS, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 4, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` per row; a null or blank text has fingerprint zero."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"],
            )

    text = utf8(text_col)
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))
    return rows.mapInArrow(hash_texts, f"doc_id {id_type}, text_hash bigint, fingerprint bigint")


@cache
def _segments(max_distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment of the ring."""
    ends = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _mask(first: int, width: int) -> int:
    return ((1 << width) - 1) << first


@cache
def _chains(max_distance: int) -> np.ndarray:
    """``[start, n]``: mask of the ``n + 1`` consecutive segments from ``start`` around the ring."""
    parts = [_mask(*s) for s in _segments(max_distance)]
    chains = [np.bitwise_or.accumulate(np.array(parts[i:] + parts[:i], np.uint64)) for i in range(len(parts))]
    return np.stack(chains)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def meeting_keys(value: Column, max_distance: int) -> Column:
    """The keys under which a fingerprint meets all others within the distance.

    For every start on the ring: its segment with either half of the next one. With one segment
    (distance zero) the whole fingerprint is the key.
    """
    segments = _segments(max_distance)
    keys = []
    for i in range(len(segments)):
        first, width = segments[(i + 1) % len(segments)]
        halves = [(first, width // 2), (first + width // 2, width - width // 2)]
        for j, half in enumerate(halves if len(segments) > 1 else halves[:1]):
            shared = _mask(*segments[i]) | _mask(*half)
            keys.append(
                F.struct(
                    F.lit(i).alias("start"),
                    F.lit(j).alias("half"),
                    value.bitwiseAND(F.lit(_signed(shared))).alias("bits"),
                )
            )
    return F.array(*keys)


def _linked(start: np.ndarray | int, a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    """Positions of the pairs whose every chain from ``start`` stays within its share of the distance."""
    chains, differ = _chains(max_distance), a ^ b
    left = np.arange(len(differ))
    for n in range(chains.shape[1]):
        masks = chains[start[left], n] if isinstance(start, np.ndarray) else chains[start, n]
        budget = (n + 1) * max_distance // chains.shape[1]
        left = left[np.bitwise_count(differ[left] & masks) <= budget]
    return left


def _forest(start: int, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected in one large key: each value is reached once.

    Reached values leave the pool, so a dense group costs a few passes and gives no more links
    than it has members.
    """
    ends, pool = [(np.empty(0, np.uint64), np.empty(0, np.uint64))], values
    while len(pool) > 1:
        frontier, pool = [pool[0]], pool[1:]
        while frontier and len(pool):
            value = frontier.pop()
            near = _linked(start, pool, np.full(len(pool), value), max_distance)
            if len(near):
                ends.append((pool[near], np.full(len(near), value)))
                frontier.extend(pool[near])
                pool = np.delete(pool, near)
    return tuple(np.concatenate(e) for e in zip(*ends))


def _links(starts: np.ndarray, group: np.ndarray, values: np.ndarray, max_distance: int):
    """Links within each run of equal ``group`` numbers."""
    ends = [(np.empty(0, np.uint64), np.empty(0, np.uint64))]
    sizes = np.bincount(group)
    small = np.flatnonzero(sizes[group] <= SMALL_KEY)
    for shift in range(1, SMALL_KEY):
        a, b = small[:-shift], small[shift:]
        same = group[a] == group[b]
        if not same.any():
            break
        a, b = a[same], b[same]
        near = _linked(starts[a], values[a], values[b], max_distance)
        ends.append((values[a[near]], values[b[near]]))
    firsts = np.cumsum(sizes) - sizes
    for g in np.flatnonzero(sizes > SMALL_KEY):
        rows = slice(firsts[g], firsts[g] + sizes[g])
        ends.append(_forest(int(starts[firsts[g]]), np.unique(values[rows]), max_distance))
    return tuple(np.concatenate(e) for e in zip(*ends))


def near_pairs(values: DataFrame, max_distance: int = 4, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all of ``values(fingerprint)`` within the distance.

    Every two fingerprints within the distance end in one connected group of the links; a key
    shared by many gives links that connect its members, not all pairs. A key with more than
    ``block_rows`` fingerprints is dealt out as pairs of blocks, so no task holds it whole.
    """
    keyed = values.select(
        "fingerprint", F.explode(meeting_keys(F.col("fingerprint"), max_distance)).alias("key")
    )
    large = keyed.groupBy("key").count().where(F.col("count") > block_rows)
    large = large.select("key", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other),
        )
    )
    dealt = (
        keyed.join(large, "key", "left")
        .select("key.start", "key.half", "key.bits", F.explode(cells).alias("cell"), "fingerprint")
        .repartition("start", "half", "bits", "cell")
        .sortWithinPartitions("start", "half", "bits", "cell")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def linked(columns: list[np.ndarray], changes: np.ndarray) -> pa.RecordBatch:
            group = np.cumsum(changes) - 1
            a, b = _links(columns[0], group, columns[4].view(np.uint64), max_distance)
            return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (a, b)], ["a", "b"])

        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            held = [np.concatenate(pair) for pair in zip(held, new)] if held else new
            if not len(held[0]):
                continue
            changes = np.ones(len(held[0]), bool)
            changes[1:] = np.any([c[1:] != c[:-1] for c in held[:4]], axis=0)
            last = np.flatnonzero(changes)[-1]
            if last:
                yield linked([c[:last] for c in held], changes[:last])
                held = [c[last:] for c in held]
        if held and len(held[0]):
            changes = np.zeros(len(held[0]), bool)
            changes[0] = True
            yield linked(held, changes)

    return dealt.mapInArrow(compare, "a bigint, b bigint")


def _grouped(docs: DataFrame, words_per_shingle: int, max_distance: int, id_col: str, text_col: str) -> DataFrame:
    """Each row's id, text hash and fingerprint with its group: the root fingerprint and least id."""
    hashed = stored(fingerprints(docs, words_per_shingle, id_col, text_col), "fingerprints")
    groups = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(near_pairs(groups, max_distance))
    named = groups.join(roots, groups.fingerprint == roots.node, "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = stored(named, "group-roots")
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = stored(named.select("fingerprint", "root").join(least, "root"), "group-labels")
    return hashed.join(labels, "fingerprint")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the least id that can be reached over links between fingerprints, the
    row's own included. Equal texts share a fingerprint, so copies are compared once however many
    there are. Null and blank texts have fingerprint zero and link like any other. Rows with a
    null id take part; their group is named by its least non-null id, or null if it has none.
    Repeated ids and extra columns change nothing; an empty table gives an empty result.
    """
    groups = _grouped(docs, words_per_shingle, max_distance, id_col, text_col)
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 4, max_distance: int = 4,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the least id stays (a null id counts as greatest); among rows that share that id,
    the one with the least text hash. Rows that repeat both id and text are reduced to one.
    """
    rows = _grouped(docs, words_per_shingle, max_distance, id_col, text_col)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "count")
    first = rows.groupBy("root", "doc_id", "text_hash").count().groupBy("root").agg(F.min(order).alias("kept"))
    kept = stored(first.select("kept.*"), "kept-documents")
    text_hash = F.xxhash64(utf8(text_col))
    stays = docs.join(
        kept, docs[id_col].eqNullSafe(kept.doc_id) & (text_hash == kept.text_hash), "left_semi"
    )
    if kept.where("count > 1").isEmpty():
        return stays
    marked = stays.withColumn("__text_hash", text_hash)
    return marked.dropDuplicates([id_col, "__text_hash"]).drop("__text_hash")
