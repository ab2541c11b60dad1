"""Quality rules: plain counts per text, and how much more a trusted text would say it.

Every text is cut into overlapping byte n-grams, lower-cased and hashed into buckets, and into
pairs of neighbouring words that are equal or not. Two multinomials are counted over these: one
over all documents and one over trusted documents. A text's score is its mean log-likelihood
ratio between the two, per n-gram and per pair, so length does not matter.

A few insults hardly move a mean over n-grams, so single words are hashed and weighed as well. Every
document counts once for each of its words, and only words whose share in trusted documents differs
by more than chance have a ratio. Insults also come with many endings, each of them rare: a word
without a ratio of its own takes that of its first bytes, if these have one. All others are neutral. Texts that fall under a fixed threshold in
either score are rejected: the same text always gets the same verdict.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRAM_BYTES = 5
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
#: Two more buckets, for neighbouring words that differ and that are equal.
PAIRS = 2
#: Buckets of single words, which follow those.
WORD_BITS = 18
WORDS = slice(BUCKETS + PAIRS, BUCKETS + PAIRS + (1 << WORD_BITS))
#: Buckets of the beginnings of longer words, so many bytes each.
BEGINNING = 7
BEGINNINGS = slice(WORDS.stop, WORDS.stop + (1 << WORD_BITS))
MARKS = b".,;:!?\"'()"
SCATTER = np.uint64(0x9E3779B97F4A7C15)
BYTES_AT_ONCE = 1 << 20

#: Occurrences added to what a bucket has in trusted documents and to what it would have by chance.
#: A bucket too rare to say anything about a small trusted sample so has a ratio near zero.
EVIDENCE = 3
#: The same for words, and by how many standard deviations a word's count has to differ from chance.
WORD_EVIDENCE = 0.5
DEVIATIONS = 2.5

#: Neutral words added to every text before the mean over its words is taken, so that one word that
#: looks like an insult by chance does not reject a short text.
NEUTRAL_WORDS = 100

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"


def gram_buckets(text: bytes) -> Iterator[np.ndarray]:
    """The bucket of every n-gram of a lower-cased text, in bounded parts."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(data) - GRAM_BYTES + 1, BYTES_AT_ONCE):
        part = data[start : start + BYTES_AT_ONCE + GRAM_BYTES - 1].astype(np.uint64)
        size = len(part) - GRAM_BYTES + 1
        gram = part[:size].copy()
        for i in range(1, GRAM_BYTES):
            gram <<= np.uint64(8)
            gram |= part[i : i + size]
        gram *= SCATTER
        yield (gram >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def word_buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of every word."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return ((hashes * SCATTER) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def bare(words: list[bytes]) -> list[bytes]:
    """The words without the punctuation around them."""
    return [w.strip(MARKS) for w in words]


def add_features(text: bytes, counts: list[np.ndarray]) -> None:
    """Add to each of ``counts`` how often a text has each n-gram and pair, and one for each word it has.

    A beginning counts once more each time that its occurrences in the text double.
    """
    lowered = text.lower()
    words = lowered.split()
    for buckets in gram_buckets(lowered):
        found = np.bincount(buckets, minlength=BUCKETS)
        for total in counts:
            total[:BUCKETS] += found
    plain = bare(words)
    pairs, held = word_pairs(words), np.unique(word_buckets(plain))
    begun, times = np.unique(word_buckets([w[:BEGINNING] for w in plain if len(w) > BEGINNING]), return_counts=True)
    for total in counts:
        total[BUCKETS : BUCKETS + PAIRS] += pairs
        total[WORDS][held] += 1
        total[BEGINNINGS][begun] += np.frexp(times)[1]


def word_ratios(words: list[bytes], ratios: np.ndarray) -> np.ndarray:
    """Each word's log ratio, or that of its beginning where it has none."""
    plain = bare(words)
    found = ratios[WORDS][word_buckets(plain)]
    rest = [i for i in np.flatnonzero(found == 0).tolist() if len(plain[i]) > BEGINNING]
    found[rest] = ratios[BEGINNINGS][word_buckets([plain[i][:BEGINNING] for i in rest])]
    return found


def word_pairs(words: list[bytes]) -> tuple[int, int]:
    """Neighbouring words that differ, and that are equal."""
    equal = sum(map(bytes.__eq__, words, words[1:]))
    return max(len(words) - 1, 0) - equal, equal


def repeated_words(words: list[bytes]) -> int:
    """Words inside ``REPEAT_WORDS``-word windows that occur at least twice, the first included."""
    size = len(words) - REPEAT_WORDS + 1
    if size < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    ids = (ids + np.uint64(1)) * SCATTER
    ids ^= ids >> np.uint64(29)
    windows = np.zeros(size, np.uint64)
    for i in range(REPEAT_WORDS):
        windows = windows * np.uint64(0xBF58476D1CE4E5B9) + ids[i : i + size]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    found = np.zeros(size, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(found)
    edges[starts] += 1
    edges[starts + REPEAT_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def plain_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    words = text.split()
    data = np.frombuffer(text, np.uint8)
    characters = int(np.count_nonzero((data & 0xC0) != 0x80))
    spaces = len(text) - len(text.translate(None, WHITE_SPACE))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(words), characters - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> np.ndarray | None:
    """Log ratio of each bucket's share in trusted documents to its share in all documents.

    Words whose counts may differ by chance have a ratio of zero.

    ``trusted`` is a bounded table of ids; it is sent to every executor. Counts cover every
    document and are summed on the executors; only one row per bucket reaches the driver. None if
    no trusted document has text.
    """
    ids = F.broadcast(trusted.select(F.col(id_col).alias("trusted_id")).distinct())
    marked = docs.join(ids, docs[id_col] == ids.trusted_id, "left").select(
        F.col(f"`{text_col}`").cast("binary").alias("text"), F.col("trusted_id").isNotNull().alias("trusted")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BEGINNINGS.stop), np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0), batch.column(1)):
                if text := text.as_py():
                    add_features(text, [*seen] if good.as_py() else [seen[0]])
        used = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(seen[0][used]), pa.array(seen[1][used])], ["bucket", "seen", "trusted"]
        )

    sums = (
        marked.mapInArrow(count, "bucket bigint, seen bigint, trusted bigint")
        .groupBy("bucket").agg(F.sum("seen"), F.sum("trusted")).toArrow()
    )
    counts = np.zeros((2, BEGINNINGS.stop))
    buckets = sums.column(0).to_numpy()
    counts[0, buckets], counts[1, buckets] = sums.column(1).to_numpy(), sums.column(2).to_numpy()
    return log_ratios(*counts) if counts[1].any() else None


def log_ratios(seen: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in ``trusted`` to its share in ``seen``."""
    ratios = np.zeros(len(seen))
    for part in (slice(0, BUCKETS), slice(BUCKETS, WORDS.start), WORDS, BEGINNINGS):
        of_words = part in (WORDS, BEGINNINGS)
        evidence = WORD_EVIDENCE if of_words else EVIDENCE
        good = trusted[part]
        expected = seen[part] * (good.sum() / max(seen[part].sum(), 1))
        ratios[part] = np.log((good + evidence) / (expected + evidence))
        if of_words:
            ratios[part][np.abs(good - expected) < DEVIATIONS * np.sqrt(expected + 1)] = 0
    return ratios


def scores(text: bytes, ratios: np.ndarray) -> tuple[float, float]:
    """Mean log-likelihood ratio per n-gram plus that per pair of words, and that per word."""
    lowered = text.lower()
    words = lowered.split()
    total = sum(float(ratios[b].sum()) for b in gram_buckets(lowered))
    pairs = np.array(word_pairs(words))
    by_gram = total / max(len(text) - GRAM_BYTES + 1, 1)
    by_pair = float(pairs @ ratios[BUCKETS : WORDS.start]) / max(int(pairs.sum()), 1)
    return by_gram + by_pair, float(word_ratios(words, ratios).sum()) / (len(words) + NEUTRAL_WORDS)


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, trusted: DataFrame, threshold: float, word_threshold: float, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its counts, ``base_failed``, both scores, ``kept``.

    ``base_failed`` marks texts with fewer than 20 words, or with over 30 % of their words in
    repeated 8-word windows. ``kept`` is false for those and for texts whose ``score`` is under
    ``threshold`` or whose ``word_score`` is under ``word_threshold``. A null or empty text has no words
    and fails. Without any trusted text there is no score, and the counts alone decide. Repeated rows are judged alike; extra columns travel in
    ``doc`` whatever their names; an empty table gives an empty result.
    """
    ratios = likelihood_ratios(docs, trusted, id_col, text_col)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    schema = T.StructType([rows.schema["doc"]])
    for name in MEASURES:
        schema = schema.add(name, T.LongType())
    schema = schema.add("base_failed", T.BooleanType()).add("score", T.DoubleType())
    schema = schema.add("word_score", T.DoubleType()).add("kept", T.BooleanType())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, rated = [], []
            for value in batch.column(1):
                text = value.as_py() or b""
                counts.append(plain_counts(text))
                rated.append((None, None) if ratios is None else scores(text, ratios))
            table = np.array(counts, np.int64).reshape(-1, len(MEASURES))
            failed = (table[:, 0] < MIN_WORDS) | (100 * table[:, 4] > MAX_REPEAT_PERCENT * table[:, 0])
            low = np.array([s is not None and (s < threshold or w < word_threshold) for s, w in rated], bool)
            columns = [batch.column(0), *(pa.array(c) for c in table.T), pa.array(failed),
                       *(pa.array([r[i] for r in rated], pa.float64()) for i in (0, 1)), pa.array(~failed & ~low)]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(measure, schema)


def trusted_sample(labels: DataFrame, most: int = 20_000, id_col: str = "doc_id") -> DataFrame:
    """Ids of at most ``most`` documents labelled good and not toxic, chosen by the hash of the id."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").where(F.col(id_col).isNotNull())
    return good.select(id_col).distinct().orderBy(F.xxhash64(id_col), id_col).limit(most)
