"""Mining phrases whose words occur together far more than apart, from a dictionary of text chunks.

Texts are cut where the hash of three tokens says so, wherever these occur, into chunks that overlap by
those three. Copied text so gives the same chunks, and a dictionary holds each distinct chunk once, with
how often it occurs. Phrases are counted inside the distinct chunks, weighted by that number; one that
begins in an overlap counts in the later chunk only.

Phrases are counted by length. A phrase can only be frequent if the phrases one word shorter inside it
are, so a table of bits, of one size whatever the text, tells which are worth counting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.hashing import Stretches, WordHashes, bit_table, is_set
from larder.llm.tables import stored

#: A chunk ends, on average, after this many tokens; it shares its last ones with the next.
CHUNK_TOKENS = 32
OVERLAP = 3
#: Ends a piece of text; phrases do not go beyond it.
STOP = b"\n"
#: Stands between texts that are cut together; in folded texts it does not occur.
END = b"\v"
SPACE = ord(" ")
#: So many tokens are hashed or copied at a time, whatever the length of their text.
BLOCK = 1 << 15
UPPER = bytes(range(65, 91))
BREAKS = b".,;:!?\n\v\f\r"
FOLD = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + STOP * len(BREAKS) + b" ")
#: The table of bits that tells frequent phrases has 2 ** 27 (16 MB).
TABLE_BITS = 27


class Tokens:
    """The tokens of a text in which one space follows each: where they start and stop, and their hashes."""

    def __init__(self, text: np.ndarray):
        self.text = text
        self.stops = np.flatnonzero(text == SPACE)
        self.starts = np.append(0, self.stops + 1)[:-1]
        self.first = text[self.starts]

    def hashes(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` tokens."""
        starts, stops = self.starts[: len(self.starts) - size + 1], self.stops[size - 1 :]
        found = np.zeros(len(stops), np.uint64)
        for at in range(0, len(stops), BLOCK):
            part = slice(at, at + BLOCK)
            begin, end = starts[at], stops[part][-1]
            found[part] = Stretches(self.text[begin:end]).between(starts[part] - begin, stops[part] - begin)
        return found

    def stretches(self, begins: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        """The stretches of ``sizes`` tokens that begin at the given ones."""
        starts = self.starts[begins]
        lengths = self.stops[begins + sizes - 1] - starts
        offsets = np.append(0, np.cumsum(lengths))
        letters = np.zeros(offsets[-1], np.uint8)
        for at in range(0, len(lengths), BLOCK):
            part = slice(at, at + BLOCK)
            begin, end = offsets[at], offsets[at : at + BLOCK + 1][-1]
            letters[begin:end] = self.text[np.arange(begin, end) + np.repeat((starts - offsets[:-1])[part], lengths[part])]
        return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])


def chunks_of(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Chunks of texts, and the text of each: words in lower case (A to Z) and the stops between pieces.

    Each chunk ends with ``OVERLAP`` tokens that it does not own.
    """
    folded = b"".join(t.translate(FOLD) + OVERLAP * STOP + b" " + END + b" " for t in texts)
    letters = np.frombuffer(folded.replace(STOP, b" " + STOP + b" "), np.uint8)
    space = letters == SPACE
    tokens = Tokens(letters[~(space & np.append(True, space[:-1]))])
    ends = np.flatnonzero(tokens.first == ord(END))
    begins = np.append(0, ends + 1)[:-1]
    cut = np.zeros(len(tokens.stops), bool)
    cut[: 1 - OVERLAP] = (tokens.hashes(OVERLAP) >> np.uint64(40)) % np.uint64(CHUNK_TOKENS) == 0
    # A cut looks at words and stops of the text alone, not at those added after it.
    for back in range(OVERLAP * 2):
        cut[np.maximum(ends - back, begins)] = False
    cut[begins[ends - begins > OVERLAP]] = True
    starts = np.flatnonzero(cut)
    text = np.searchsorted(ends, starts)
    return text, tokens.stretches(starts, np.minimum(np.append(starts, len(cut))[1:] + OVERLAP, ends[text]) - starts)


def by_size(batches: Iterator[pa.RecordBatch], most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows, with about ``most`` bytes of the second column's text at a time, or one longer text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
        bounds = [0, *(np.flatnonzero(np.diff(sizes // most)) + 1).tolist(), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def chunk_dictionary(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, chunk, n)``: every distinct chunk of a language and how often it occurs."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            text, chunks = chunks_of(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), chunks.cast(pa.string())], ["lang", "chunk"])

    rows = docs.where(F.col(f"`{text_col}`").isNotNull()).select(
        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").cast("binary").alias("text")
    )
    return rows.mapInArrow(parse, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("n"))


def places(hashes: np.ndarray, langs: list[bytes]) -> np.ndarray:
    """Where phrases with the given hashes stand in the table of bits, for one language or one for each."""
    return (hashes ^ WordHashes().of(langs)) >> np.uint64(64 - TABLE_BITS)


def phrases_in(lang: bytes, chunks: pa.Array, weights: np.ndarray, size: int, table: np.ndarray | None) -> tuple[pa.Array, np.ndarray]:
    """Distinct phrases of ``size`` words that a language's chunks own, and their weighted counts."""
    tokens = Tokens(np.frombuffer(b" ".join([*chunks.to_pylist(), b""]), np.uint8))
    ends = np.searchsorted(tokens.stops, np.cumsum(pc.binary_length(chunks).to_numpy().astype(np.int64) + 1) - 1) + 1
    good = np.ones(len(tokens.stops), bool)
    for back in range(1, OVERLAP + 1):
        good[ends - back] = False
    good = good[: len(good) - size + 1]
    for i in range(size):
        good &= tokens.first[i : i + len(good)] != ord(STOP)
    if table is not None:
        frequent = is_set(table, places(tokens.hashes(size - 1), [lang]))
        good &= frequent[:-1] & frequent[1:]
    at = np.flatnonzero(good)
    coded = tokens.stretches(at, size).dictionary_encode()
    sums = np.zeros(len(coded.dictionary), np.int64)
    np.add.at(sums, coded.indices.to_numpy(), np.repeat(weights, np.diff(ends, prepend=0))[at])
    return coded.dictionary, sums


def count_phrases(chunks: DataFrame, size: int, table: np.ndarray | None) -> DataFrame:
    """``(lang, phrase, f)`` of the phrases of ``size`` words whose shorter parts are set in ``table``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            for lang in batch.column(0).unique():
                _, texts, weights = batch.filter(pc.equal(batch.column(0), lang)).columns
                phrases, sums = phrases_in(lang.as_py(), texts, weights.to_numpy(), size, table)
                langs = pa.repeat(lang, len(sums))
                yield pa.RecordBatch.from_arrays([langs.cast(pa.string()), phrases.cast(pa.string()), pa.array(sums)], ["lang", "phrase", "f"])

    rows = chunks.select(F.col("lang").cast("binary"), F.col("chunk").cast("binary"), "n")
    return rows.mapInArrow(count, "lang string, phrase string, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_table(phrases: DataFrame) -> np.ndarray:
    """The table of bits in which the given ``(lang, phrase)`` are set."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            langs, found = (column.to_pylist() for column in batch.columns)
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            hashes = Stretches(np.frombuffer(b"".join(found), np.uint8)).between(np.append(0, ends)[:-1], ends)
            yield pa.RecordBatch.from_arrays([pa.array(places(hashes, langs).astype(np.int64))], ["place"])

    rows = phrases.select(F.col("lang").cast("binary"), F.col("phrase").cast("binary"))
    return bit_table(rows.mapInArrow(place, "place bigint"), F.col("place"), 1 << TABLE_BITS)


def part_of(words: str, start: str, size: str) -> str:
    return f"array_join(slice({words}, {start}, {size}), ' ')"


def best_phrases(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Phrases have 2 to ``longest`` words (4 at most), none of ``.,;:!?`` or a line break between them, and
    occur ``a >= least`` times. Cut in two, a phrase has parts that occur ``l`` and ``r`` times; its score is
    2,000,000 a / (l + r), rounded down, at the cut where this is lowest, the first of equal ones. A phrase
    inside a longer one that occurs at least ``covered`` percent as often is left out. ``n`` counts the
    language's words. Order: score, then ``a``, both falling, then the phrase. A null language is ``und``;
    a null or empty text has no words; repeated rows count as often as they occur; extra columns are
    left out; an empty table gives an empty result.
    """
    if not 2 <= longest <= OVERLAP + 1:
        raise ValueError(f"phrases have 2 to {OVERLAP + 1} words, not {longest}")
    chunks = stored(chunk_dictionary(docs, lang_col, text_col), "chunks")
    words = stored(count_phrases(chunks, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = words.where(F.col("f") >= least)
    phrases = None
    level = frequent
    for size in range(2, longest + 1):
        counts = count_phrases(chunks, size, frequent_table(level))
        level = stored(counts.where(F.col("f") >= least), f"phrases-{size}")
        phrases = level if phrases is None else phrases.union(level)
    parts = frequent.union(phrases)

    split = phrases.select("lang", "phrase", F.col("f").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = split.select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr(part_of("w", "1", "k")).alias("head"),
        F.expr(part_of("w", "k + 1", "size(w) - k")).alias("rest"),
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = split.where("size(w) > 2").select(
        "lang", F.col("a").alias("longer"), "w", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("size")
    ).select("lang", "longer", "w", "size", F.explode(F.expr("sequence(1, size(w) - size + 1)")).alias("start"))
    inside = inner.groupBy("lang", F.expr(part_of("w", "start", "size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        F.expr(f"longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * {int(covered)}")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
