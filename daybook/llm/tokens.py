"""Token ids of whole texts with a tokenizer file, remembering words already encoded."""

from __future__ import annotations

import functools
import re
import string
import struct

import numpy as np
from tokenizers import Tokenizer

#: White space as tokenizers see it.
SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{SPACE}]+")
BEFORE_WORD = re.compile(f"(?= [^{SPACE}])")
LONGEST, MOST = 40, 150_000
#: Words of letters that lower-casing and normalising treat one by one.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ſ]+")
#: How byte-level models write the bytes that are no visible signs in Latin-1.
HIDDEN = {b: 289 + i for i, b in enumerate([*range(127, 161), 173])}


class Remembered(dict):
    """Ids by word, filled on demand. When it holds MOST words they become the old ones, and the old ones not used since are forgotten.

    Both halves together take about 30 MB.
    """

    def __init__(self, encode):
        self.encode, self.old = encode, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= LONGEST:
            if len(self) >= MOST:
                self.old = self.copy()
                self.clear()
            self[word] = ids
        return ids


class TextEncoder:
    """Gives exactly the ids of the tokenizer for the whole text, as little-endian
    unsigned 32-bit integers.

    Neither kind of tokenizer supported here joins text across the start of a word: one
    drops white space, the other keeps a single space with the word that follows. So words
    are encoded once, by the tokenizer, and texts are put together from them.

    Added tokens such as an end mark are recognised in texts, as the tokenizer does by
    default. With ``plain``, special ones are ordinary text, so that nobody can write them.
    """

    def __init__(self, path: str, plain: bool = False):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.content and not (plain and t.special)]
        self.added, self.starts = re.compile("|".join(map(re.escape, added)) or "(?!)", re.IGNORECASE), {c for t in added for c in (t[0].lower(), t[0].upper())}
        self.model = self.tokenizer.model
        self.keeps_space = self.whole(" a") != self.whole("a")
        self.folds_case = self.whole("A") == self.whole("a")
        self.before = "Ġ" if self.keeps_space else ""  # how byte-level models write a space
        self.words = Remembered(self.word)
        self.firsts = Remembered(self.whole)
        self.marks = Remembered(self.whole)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of a word, with the space before it if the tokenizer keeps spaces."""
        letters = word.rstrip(string.punctuation)
        if LATIN.fullmatch(letters):
            if len(letters) < len(word):  # signs after a word are encoded by themselves
                return self.words[letters] + self.marks[word[len(letters):]]
            if self.folds_case and not word.islower():
                return self.words[word.lower()]
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(HIDDEN)
            ids = [t.id for t in self.model.tokenize(self.before + word)]
            return struct.pack(f"<{len(ids)}I", *ids)
        return self.whole(" " + word if self.keeps_space else word)

    def __call__(self, text: str) -> bytes:
        if any(c in text for c in self.starts) and self.added.search(text):
            return self.whole(text)
        if self.folds_case and text.isascii():
            text = text.lower()  # so that each word is remembered in one form only
        if not self.keeps_space:
            return b"".join(map(self.words.__getitem__, text.split() if text.isascii() and text.isprintable() else WORDS.findall(text)))
        if "  " in text:
            first, *rest = BEFORE_WORD.split(text)
            rest = [w[1:] for w in rest]
        else:
            first, *rest = text.split(" ")
        return self.firsts[first] + b"".join(map(self.words.__getitem__, rest))


@functools.lru_cache(1)
def encoder(path: str, plain: bool = False) -> TextEncoder:
    """The encoder that was last used in this Python process, shared by all tasks that run there."""
    return TextEncoder(path, plain)
