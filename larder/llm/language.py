"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. The vectors of three neighbouring
letters, shifted by their place, are multiplied into the vector of the trigram (binding), and the
trigrams of a text are added up (bundling). A language's prototype is the sum over its texts. A text gets
the language whose prototype has the greatest cosine with the text's own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
UNKNOWN = "und"
LETTERS_AT_ONCE = 1 << 20
#: Cells of the table of trigram counts that one product takes; bounds its memory.
CELLS_AT_ONCE = 1 << 22
#: Trigrams whose vectors are held at once.
TRIGRAMS_AT_ONCE = 1 << 13
LETTER_BITS = np.int64(21)


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    bits = np.random.Generator(np.random.Philox(key=code)).integers(0, 2, DIMENSIONS, np.int8)
    return bits * np.int8(2) - np.int8(1)


def trigram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter trigrams of a lower-cased text as numbers, and their counts.

    Everything between words counts as one blank. Both are empty if the text has no letter.
    """
    found: list[np.ndarray] = []
    text = text.lower()
    for start in range(0, len(text), LETTERS_AT_ONCE):
        part = text[max(0, start - 2) : start + LETTERS_AT_ONCE]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.int32).astype(np.int64)
        codes[~letter_table()[codes]] = 0
        if start == 0:
            codes = np.concatenate([[0], codes])
        if start + LETTERS_AT_ONCE >= len(text):
            codes = np.concatenate([codes, [0]])
        blank = codes == 0
        codes = codes[~(blank & np.concatenate([[False], blank[:-1]]))]
        if len(codes) > 2:
            found.append((codes[:-2] << 2 * LETTER_BITS) | (codes[1:-1] << LETTER_BITS) | codes[2:])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.unique(np.concatenate(found), return_counts=True)


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """One row per trigram: its letters' vectors, shifted by place and multiplied."""
    bound = np.ones((len(trigrams), DIMENSIONS), np.int8)
    for place in range(3):
        codes = trigrams >> (LETTER_BITS * (2 - place)) & ((1 << 21) - 1)
        letters, of = np.unique(codes, return_inverse=True)
        vectors = np.stack([np.roll(letter_vector(int(c)), 2 - place) for c in letters])
        bound *= vectors[of]
    return bound.astype(np.float32)


def text_vectors(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """The place of the first text and the bundled vectors, for runs of texts. No letter: all zero."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(trigram_counts(text))
        size += len(held[-1][0])
        if i + 1 == len(texts) or size * len(held) > CELLS_AT_ONCE:
            trigrams, column = np.unique(np.concatenate([t for t, _ in held]), return_inverse=True)
            if len(trigrams):
                table = np.zeros((len(held), len(trigrams)), np.float32)
                row = np.repeat(np.arange(len(held)), [len(t) for t, _ in held])
                table[row, column] = np.concatenate([c for _, c in held])
                total = np.zeros((len(held), DIMENSIONS), np.float32)
                for start in range(0, len(trigrams), TRIGRAMS_AT_ONCE):
                    part = slice(start, start + TRIGRAMS_AT_ONCE)
                    total += table[:, part] @ trigram_vectors(trigrams[part])
                yield first, total
            else:
                yield first, np.zeros((len(held), DIMENSIONS), np.float32)
            first, held, size = i + 1, [], 0


def learn_prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """Each language's prototype, summed over all its texts on the executors.

    One vector per language reaches the driver. Rows without a language or text teach nothing.
    Every text counts by its direction, not its length.
    """

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, vectors in text_vectors(batch.column(1).to_pylist()):
                lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
                units = np.rint(vectors / np.maximum(lengths, 1) * (1 << 20)).astype(np.int64)
                for lang, unit in zip(langs[first:], units):
                    sums[lang] = sums.get(lang, 0) + unit
        for lang, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(total)],
                ["lang", "dimension", "value"],
            )

    rows = docs.select(F.col(f"`{lang_col}`").alias("lang"), F.col(f"`{text_col}`").alias("text")).dropna()
    sums = rows.mapInArrow(bundle, "lang string, dimension int, value bigint")
    found: dict[str, np.ndarray] = {}
    for row in sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toLocalIterator():
        found.setdefault(row.lang, np.zeros(DIMENSIONS))[row.dimension] = row.value
    return {lang: found[lang] for lang in sorted(found) if found[lang].any()}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its whole text alone.

    ``score`` is the cosine with the chosen prototype, from 0 to 1. A null text, one without a
    letter, or an empty set of prototypes gives ``und`` with score 0; equal cosines give the
    language first in the alphabet. Repeated rows get the same answer; an empty table gives none.
    """
    names = list(prototypes)
    profile = np.array([p / np.linalg.norm(p) for p in prototypes.values()], np.float32)
    id_type = docs.schema[id_col].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for _, vectors in text_vectors([t or "" for t in batch.column(1).to_pylist()]):
                lengths = np.linalg.norm(vectors, axis=1)
                if not names:
                    lengths[:] = 0
                cosines = vectors @ profile.T / np.maximum(lengths, 1)[:, None] if names else np.zeros((len(vectors), 1))
                best = cosines.argmax(axis=1)
                langs += [names[b] if n else UNKNOWN for b, n in zip(best, lengths)]
                scores += [float(min(max(c[b], 0), 1)) if n else 0.0 for c, b, n in zip(cosines, best, lengths)]
            columns = [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(compare, f"doc_id {id_type}, lang_pred string, score double")


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(f"`{id_col}`").cast("string")) % 4 == 2, F.lit(False))
