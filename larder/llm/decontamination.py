"""Finding benchmark items inside documents by SimHash windows.

Documents are read as words, in lower case and without punctuation, and hashed into five-word
shingles. A window as long as an item has a 64-bit SimHash, set from running sums of the shingles' bits. Items are
grouped by length, and each group looks through windows of its shortest item's length: an item is
represented by its parts of that length, one for each place where the windows' stride may meet it.
Items longer than the widest window have such parts all along, up to their end, so that a passage is
met wherever it is least edited.

The fingerprints are searched through four blocks of 16 bits. If two fingerprints differ in at
most ``max_distance`` bits, one of the blocks differs in at most a quarter of them, so looking up every block
among the items' blocks and their neighbours finds every fingerprint within the distance. What is
found is verified on the shingles themselves, by weighted Jaccard similarity.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORDS_PER_SHINGLE = 5
STRIDE = 4
#: Lengths of one group of items lie within this factor.
LENGTH_RATIO = 1.15
BLOCK_BITS = 16
BLOCKS = 4
SHINGLES_AT_ONCE = 1 << 15
TEXTS_AT_ONCE = 1000
#: Fingerprints of items that one pass over the documents searches for; their index takes about 100 MB.
FINGERPRINTS_PER_PASS = 8000
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

#: Eight numbers of eight bits in one: the lowest bit of each, and the factor that draws those together.
LOWEST = np.uint64(0x0101010101010101)
GATHER = np.uint64(0x0102040810204080)
#: Each byte with its bits spread over eight numbers.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view("<u8").ravel()
#: Widest window, in shingles, whose counts fit eight bits. Longer items are met by parts this long.
WIDEST = 250

#: A to Z in lower case and ASCII punctuation as blanks, byte by byte.
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    (string.ascii_lowercase + " " * len(string.punctuation)).encode(),
)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * MULTIPLIER
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of the five words from each place on."""
    size = max(len(words) - WORDS_PER_SHINGLE + 1, 0)
    total = np.zeros(size, np.uint64)
    for i in range(WORDS_PER_SHINGLE):
        total = total * MULTIPLIER + words[i : i + size]
    return mixed(total)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, end to end, and the text that each word is from."""
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    offsets, data = texts.buffers()[1:]
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(PLAIN))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), [None, offsets, plain]))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct))
    filled = np.fromiter(map(bool, distinct), bool, len(distinct))
    places = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    if not len(places):
        return np.empty(0, np.uint64), text
    return hashes[places][filled[places]], text[filled[places]]


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running counts of the 64 bits: eight rows, each of whose numbers holds eight counts of a byte.

    The counts run into each other, but the difference of two places is the sum between them, and
    that is right as long as none of its counts passes 255.
    """
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for row, octets in zip(sums, hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T):
        np.cumsum(SPREAD[octets], out=row[1:])
    return sums


def window_fingerprints(sums: np.ndarray, width: int, stride: int) -> np.ndarray:
    """SimHash of every ``width`` neighbouring shingles, starting at each multiple of ``stride``."""
    size = max(sums.shape[1] - width, 0)
    found = np.zeros(len(range(0, size, stride)), np.uint64)
    # A count over half the width reaches the top bit of its eight; these bits are then drawn together.
    lift = np.uint64(127 - width // 2) * LOWEST
    for row in sums:
        over = ((row[width::stride] - row[:size:stride] + lift) >> np.uint64(7)) & LOWEST
        found = (found << np.uint64(8)) | ((over * GATHER) >> np.uint64(56))
    return found


class Item(NamedTuple):
    item_id: object
    shingles: np.ndarray


class Group:
    """Items of similar length, indexed by the blocks of their fingerprints."""

    def __init__(self, items: list[Item], max_distance: int):
        self.items = items
        shortest = min(len(i.shingles) for i in items)
        # Windows are shorter than the items by what the stride may skip, at most an eighth.
        self.stride = min(STRIDE, 1 + shortest // 8)
        self.width = min(shortest - self.stride + 1, WIDEST)
        self.max_distance = max_distance
        reach = self.width + self.stride - 1
        parts = [
            (number, first, window_fingerprints(bit_sums(item.shingles[first : first + reach]), self.width, 1))
            for number, item in enumerate(items)
            for first in self.part_starts(len(item.shingles), reach)
        ]
        self.item = np.concatenate([np.full(len(p), number) for number, _, p in parts])
        self.offset = np.concatenate([first + np.arange(len(p)) for _, first, p in parts])
        self.values = np.concatenate([p for _, _, p in parts])
        near = [0] + [
            sum(1 << b for b in flips)
            for n in range(1, max_distance // BLOCKS + 1)
            for flips in combinations(range(BLOCK_BITS), n)
        ]
        self.tables = []
        for block in range(BLOCKS):
            keys = (self.block(self.values, block)[:, None] ^ np.array(near)).ravel()
            order = np.argsort(keys, kind="stable")
            starts = np.searchsorted(keys[order], np.arange((1 << BLOCK_BITS) + 1))
            self.tables.append((starts, (order // len(near)).astype(np.int32)))

    def part_starts(self, length: int, reach: int) -> list[int]:
        """Where the parts of an item start: side by side from its beginning to its end if it is long."""
        if self.width < WIDEST:
            return [0]
        return np.linspace(0, length - reach, -(-length // reach)).astype(int).tolist()

    @staticmethod
    def block(values: np.ndarray, number: int) -> np.ndarray:
        return (values >> np.uint64(BLOCK_BITS * number)).astype(np.int64) & ((1 << BLOCK_BITS) - 1)

    def meet(self, sums: np.ndarray) -> np.ndarray:
        """Items, the places where they would start and the middles of the windows that met them."""
        windows = window_fingerprints(sums, self.width, self.stride)
        found = []
        for number, (starts, entries) in enumerate(self.tables):
            keys = self.block(windows, number)
            first, size = starts[keys], starts[keys + 1] - starts[keys]
            window = np.repeat(np.arange(len(windows)), size)
            ends = np.cumsum(size)
            entry = entries[np.arange(len(window)) - np.repeat(ends - size - first, size)]
            near = np.bitwise_count(windows[window] ^ self.values[entry]) <= self.max_distance
            at = window[near] * self.stride
            found.append(np.stack([self.item[entry[near]], at - self.offset[entry[near]], at + self.width // 2]))
        return np.unique(np.concatenate(found, axis=1), axis=1)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles, repeats counted."""
    values, inverse = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = np.bincount(inverse[: len(a)], minlength=len(values)), np.bincount(inverse[len(a) :], minlength=len(values))
    return float(np.minimum(*counts).sum() / np.maximum(*counts).sum())


#: The groups of the last pass that this worker took part in.
HELD: dict[str, list[Group]] = {}


def held_groups(name: str, items: list[Item], max_distance: int) -> list[Group]:
    """The groups of the pass called ``name``, indexed once in every worker."""
    if name not in HELD:
        groups = group_items(items, max_distance)
        HELD.clear()
        HELD[name] = groups
    return HELD[name]


def short_texts(texts: pa.Array) -> dict[int, bytes]:
    """The words, as one key, of every text that has some but too few for a shingle."""
    words, text = word_hashes(texts)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < WORDS_PER_SHINGLE))
    return {int(i): words[bounds[i] : bounds[i + 1]].tobytes() for i in short}


def group_items(items: list[Item], max_distance: int) -> list[Group]:
    groups: list[list[Item]] = []
    for item in sorted(items, key=lambda i: len(i.shingles)):
        if not groups or len(item.shingles) > LENGTH_RATIO * len(groups[-1][0].shingles) + STRIDE:
            groups.append([])
        groups[-1].append(item)
    return [Group(g, max_distance) for g in groups]


def search(texts: pa.Array, groups: list[Group], min_similarity: float) -> dict[tuple[int, int, int], tuple[float, int]]:
    """Best similarity, and the word it starts at, of each (text, group, item) that is similar enough."""
    words, text = word_hashes(texts)
    hashes = shingles(words)
    first_word = np.searchsorted(text, np.arange(len(texts) + 1))
    longest = max(max(len(i.shingles) for i in g.items) for g in groups)
    best: dict[tuple[int, int, int], tuple[float, int]] = {}
    for start in range(0, len(hashes), SHINGLES_AT_ONCE):
        sums = bit_sums(hashes[start : start + SHINGLES_AT_ONCE + longest + STRIDE])
        for number, group in enumerate(groups):
            for item, place, middle in zip(*group.meet(sums)):
                wanted = group.items[item].shingles
                doc = int(text[min(start + int(middle) + WORDS_PER_SHINGLE // 2, len(text) - 1)])
                begin = max(start + int(place), int(first_word[doc]))
                end = min(start + int(place) + len(wanted), int(first_word[doc + 1]) - WORDS_PER_SHINGLE + 1)
                if end <= begin:
                    continue
                alike = similarity(wanted, hashes[begin:end])
                key = (doc, number, int(item))
                if alike >= min_similarity and alike > best.get(key, (0.0, 0))[0]:
                    best[key] = (alike, begin - int(first_word[doc]))
    return best


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, max_distance: int = 15,
                         text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the array ``found`` of the items that it holds.

    An element ``(item_id, similarity, start_word)`` stands for the most similar passage, of the
    item's length, whose shingles reach ``min_similarity``. The whole of every document is
    searched, for up to ``FINGERPRINTS_PER_PASS`` fingerprints per pass. The words of a text with fewer than five
    are one shingle, so such an item is found where it is the whole document. Items and documents without
    words hold nothing. Repeated rows are searched alike; extra columns travel in ``doc``. Without items every
    ``found`` is empty.
    """
    found = T.ArrayType(
        T.StructType()
        .add("item_id", benchmark.schema[item_col].dataType)
        .add("similarity", T.DoubleType())
        .add("start_word", T.LongType())
    )
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.array().cast(found).alias("found")
    )
    schema = T.StructType([rows.schema["doc"], T.StructField("found", found)])
    text_at = docs.columns.index(text_col)

    def one_pass(rows: DataFrame, items: list[Item], short: list[tuple[bytes, object]]) -> DataFrame:
        name = uuid.uuid4().hex

        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups = held_groups(name, items, max_distance)
            whole: dict[bytes, list[object]] = {}
            for words, item_id in short:
                whole.setdefault(words, []).append(item_id)
            for batch in batches:
                for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(first, TEXTS_AT_ONCE)
                    held = part.column(1).to_pylist()
                    texts = pc.struct_field(part.column(0), [text_at])
                    for doc, words in short_texts(texts).items() if whole else ():
                        held[doc] += [{"item_id": i, "similarity": 1.0, "start_word": 0} for i in whole.get(words, ())]
                    for (doc, group, item), (alike, start) in search(texts, groups, min_similarity).items() if groups else ():
                        item_id = groups[group].items[item].item_id
                        held[doc].append({"item_id": item_id, "similarity": alike, "start_word": start})
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(held, part.column(1).type)], ["doc", "found"])

        return rows.mapInArrow(look, schema)

    wanted = benchmark.select(F.col(f"`{item_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
    items: list[Item] = []
    short: list[tuple[bytes, object]] = []
    size = 0
    for row in wanted.where("text is not null").toLocalIterator():
        text = pa.array([row.text])
        hashed = shingles(word_hashes(text)[0])
        if len(hashed):
            items.append(Item(row.item_id, hashed))
            size += STRIDE * -(-len(hashed) // WIDEST)
        elif words := short_texts(text):
            short.append((words[0], row.item_id))
            size += 1
        if size >= FINGERPRINTS_PER_PASS:
            rows = one_pass(rows, items, short)
            items, short, size = [], [], 0
    return one_pass(rows, items, short) if size else rows


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(doc_id, item_id, similarity, start_word)``: one row per document and item that it holds."""
    marked = with_benchmark_items(docs.select(id_col, text_col), benchmark, min_similarity, text_col=text_col)
    return marked.select(F.col("doc").getField(id_col).alias("doc_id"), F.inline("found"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8,
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; all columns unchanged."""
    marked = with_benchmark_items(docs, benchmark, min_similarity, text_col=text_col)
    return marked.where(F.size("found") == 0).select("doc.*")
