"""Token ids of many texts at once, for tokenizers that never join words across white space.

Such a tokenizer gives a text the ids of its words, one after the other. So each batch is cut
into words by Arrow, and only words not met before are encoded.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words remembered before all but the most frequent are forgotten; each takes about 200 bytes.
WORDS_KEPT = 300_000
#: Bytes of text that are cut into words at once; what that makes of them is many times larger.
BYTES_AT_ONCE = 1 << 22

#: Lower-case pieces that the vocabulary's split pattern gives within ASCII and Latin letters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PLAIN_WORD = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")


class WordTokenizer:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, word by word.

    For lower-casing tokenizers with word-end pieces that drop white space. Words of ASCII and
    Latin letters are cut by ``PIECES`` and their pieces encoded by the tokenizer's model; every
    other word, and any that may hold a special token, goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        letters = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
        self.spelled = str.maketrans({c: self.whole.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})
        self.places: dict[str, int] = {}
        self.pieces: dict[str, list[int]] = {}
        self.uses = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Forget all but the most frequent words, whose earlier uses count half from then on."""
        kept = np.argsort(-self.uses, kind="stable")[: WORDS_KEPT // 2]
        words = list(self.places)
        self.ids, self.ends = self._ids_at(kept)
        self.places = {words[old]: new for new, old in enumerate(kept.tolist())}
        self.uses = self.uses[kept] // 2
        if len(self.pieces) > WORDS_KEPT:
            self.pieces = {}

    def word_ids(self, word: str) -> list[int]:
        if word.isascii() and word.isalpha():
            pieces = [word.lower()]
        elif PLAIN_WORD.fullmatch(word) and "<|" not in word:
            pieces = PIECES.findall(word.lower())
        else:
            return self.whole.encode(word, add_special_tokens=False).ids
        found: list[int] = []
        for piece in pieces:
            ids = self.pieces.get(piece)
            if ids is None:
                ids = [t.id for t in self.whole.model.tokenize(piece.translate(self.spelled))]
                self.pieces[piece] = ids
            found += ids
        return found

    def _places(self, words: list[str], uses: np.ndarray) -> np.ndarray:
        """Where each word's ids lie; new words are encoded and remembered."""
        if len(self.places) > WORDS_KEPT:
            self._forget()
        places, new, sizes = self.places, [], []
        found = np.empty(len(words), np.int64)
        for i, word in enumerate(words):
            place = places.get(word)
            if place is None:
                place = places[word] = len(places)
                ids = self.word_ids(word)
                new += ids
                sizes.append(len(ids))
            found[i] = place
        if sizes:
            self.ids = np.concatenate([self.ids, np.array(new, np.uint32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
            self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int64)])
        self.uses[found] += uses
        return found

    def _ids_at(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places, end to end, and where each word's begin and end."""
        starts, sizes = self.ends[places], self.ends[places + 1] - self.ends[places]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a few texts, and how many each text has."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = split.flatten().dictionary_encode()
        words, word = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        ids, ends = self._ids_at(self._places(words, np.bincount(word, minlength=len(words)))[word])
        offsets = split.offsets.to_numpy()
        return ids, np.diff(ends[offsets - offsets[0]])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids end. Null texts are empty."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        parts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // BYTES_AT_ONCE, prepend=-1))
        ids, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
        for start, end in zip(parts, [*parts[1:], len(texts)]):
            found, count = self._encode(texts.slice(start, end - start))
            ids.append(found)
            counts.append(count)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so its words stay known from task to task."""
    return WordTokenizer(path)
