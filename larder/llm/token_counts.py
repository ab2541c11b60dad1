"""Counting the tokens of texts of any length with a byte-level tokenizer.

Long texts are encoded in overlapping chunks. Where two neighbouring chunks overlap, both must end
a token at the same place, between a word and the white space after it or between letters, digits and
other marks: no token reaches across such a place, whatever surrounds it. The counts are spliced there. If the overlap has no such
place it is widened, and a chunk without any is encoded together with what follows.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text into words before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_BYTES = 1 << 18
OVERLAP_BYTES = 1 << 10


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take the letters from U+0100 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE vocabulary file.

    Special tokens inside a text count as one token each, which is that library's default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.special = [token.encode() for token in special]
        self.sizes = np.zeros(max(*ranks.values(), *special.values()) + 1, np.int64)
        for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
            self.sizes[i] = len(token)

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all", disallowed_special=())

    def _token_ends(self, data: bytes, start: int, end: int) -> np.ndarray:
        return start + np.cumsum(self.sizes[self._encode(data[start:end].decode())])

    def count(self, data: bytes, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
        """The number of tokens in a UTF-8 text."""
        if len(data) <= chunk:
            return len(self._encode(data.decode()))
        total, begin, size = 0, 0, chunk
        end = letter_start(data, size)
        ends = self._token_ends(data, begin, end)
        while end < len(data):
            width, splice = overlap, None
            following_end = letter_start(data, end + chunk)
            while splice is None and width < 2 * (end - begin):
                start = letter_start(data, max(begin, end - width))
                following = self._token_ends(data, start, following_end)
                common = np.intersect1d(ends[ends < end], following, assume_unique=True)
                splice = last_stable(data, common, self.special)
                width *= 2
            if splice is None:
                size *= 2
                end = letter_start(data, begin + size)
                ends = self._token_ends(data, begin, end)
                continue
            total += int(np.searchsorted(ends, splice, side="right"))
            begin, end, size = splice, following_end, chunk
            ends = following[following > splice]
        return total + len(ends)


def letter_start(data: bytes, place: int) -> int:
    """``place``, or the start of the letter that it lies in; at most the end of the text."""
    if place >= len(data):
        return len(data)
    while data[place] & 0xC0 == 0x80:
        place -= 1
    return place


def last_stable(data: bytes, places: np.ndarray, special: list[bytes]) -> int | None:
    """The last of the places at which the word pattern ends a word whatever surrounds it.

    That is after a word and before white space, or where letters, digits and other marks meet. After an
    apostrophe a word may go on, and special tokens hold such places inside.
    """
    reach = max(map(len, special), default=0)
    for place in places[::-1].tolist():
        if data[place] & 0xC0 == 0x80:
            continue
        before = data[max(0, place - 4) : place].decode(errors="ignore")[-1:]
        if data[place : place + 1].isspace():
            if before and not before.isspace():
                return place
            continue
        kinds = [category(c)[0] for c in (before, data[place : place + 4].decode(errors="ignore")[:1]) if c]
        kinds = ["P" if kind == "S" else kind for kind in kinds]
        if len(kinds) == 2 and kinds[0] != kinds[1] and {*kinds} <= {"L", "N", "P"} and before != "'":
            around = data[max(0, place - reach) : place + reach]
            if not any(token in around for token in special):
                return place
    return None


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker process."""
    return ByteTokenizer(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row; a null or empty text has none of either.

    No text is cut short: one longer than ``CHUNK_BYTES`` is encoded piece by piece. Repeated rows
    are counted alike, extra columns are left out, and an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(1)]
            columns = [batch.column(0), pa.array(map(len, texts), pa.int64()),
                       pa.array(map(tokenizer.count, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    return rows.mapInArrow(count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
