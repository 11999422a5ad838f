"""Encoding texts with scored pieces, and decoding them exactly.

A text is cut into the pieces whose log scores add up to the most (Viterbi's algorithm).
A double-array trie finds the pieces that begin at a place. Characters that no piece
covers are written as their bytes. Pieces write a space as a mark; here it stays a space,
so that the mark itself, where a text holds it, survives as bytes.
"""

from __future__ import annotations

import functools
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from daybook.llm.store import read_table
from daybook.llm.tokens import Remembered

MARK, UNKNOWN = "▁", 10.0
#: Spaces and the word after them; the only places where pieces may hold a space are before letters.
CHUNKS = re.compile(" +[^ ]*")


class Trie:
    """A double-array trie of byte strings: a child of state s by byte b is base[s] + b, if check says so."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        for word, value in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = value
        # States with several children go side by side at the end, single children into the gaps between.
        self.base, self.check, self.value = [0], [0], [-1]
        gap, todo = 257, [(0, 0)]
        for node, state in todo:
            self.value[state] = ends.get(node, -1)
            if not (below := children[node]):
                continue
            if len(below) == 1:
                while gap < len(self.check) and self.check[gap] >= 0:
                    gap += 1
                base = gap - min(below)
            else:
                base = max(257, len(self.check)) - min(below)
            missing = max(0, base + 256 - len(self.check)) if len(below) == 1 else base + max(below) + 1 - len(self.check)
            for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
                array.extend([empty] * missing)
            self.base[state] = base
            for byte, child in below.items():
                self.check[base + byte] = state
                todo.append((child, base + byte))
        for array, empty in ((self.base, 0), (self.check, -1), (self.value, -1)):
            array.extend([empty] * 256)


class Pieces:
    """Encodes and decodes with ``(piece, log score)`` rows, a piece's id being its place.

    Pieces like ``<0x0A>`` are bytes; those with a score of None are never produced.
    """

    def __init__(self, rows: list[tuple[str, float | None]]):
        byte = {f"<0x{b:02X}>": b for b in range(256)}
        self.bytes = {byte[p]: i for i, (p, _) in enumerate(rows) if p in byte}
        if len(self.bytes) != 256:
            raise ValueError("a piece for every byte is needed")
        self.text = [bytes([byte[p]]) if p in byte else b"" if s is None else p.replace(MARK, " ").encode() for p, s in rows]
        self.scores = [s for _, s in rows]
        used = {self.text[i]: i for i, (p, s) in enumerate(rows) if s is not None and p not in byte}
        self.unknown = min(s for s in self.scores if s is not None) - UNKNOWN
        self.whole_words = not any(re.search(b"[^ ] ", p) for p in used)
        self.trie = Trie(used)
        self.words = Remembered(lambda word: self.best(" " + word))

    def best(self, text: str) -> bytes:
        """The best cut of a text, as little-endian unsigned 32-bit ids; ties go to the cut found first."""
        data, base, check, value, scores = text.encode(), self.trie.base, self.trie.check, self.trie.value, self.scores
        score, came = [0.0] + [-math.inf] * len(data), [(0, -1)] * (len(data) + 1)
        for start, byte in enumerate(data):
            if (so_far := score[start]) == -math.inf:
                continue
            after = start + (1 if byte < 0x80 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4)
            single, state, end = False, 0, start
            # The trie is walked here, as a call for every piece would take longer than the walk.
            for byte in data[start:]:
                child = base[state] + byte
                if check[child] != state:
                    break
                state, end = child, end + 1
                if (piece := value[state]) >= 0:
                    if end == after:
                        single = True
                    if (total := so_far + scores[piece]) > score[end]:
                        score[end], came[end] = total, (start, piece)
            if not single and so_far + self.unknown > score[after]:
                score[after], came[after] = so_far + self.unknown, (start, -1)
        ids, end = [], len(data)
        while end:
            start, piece = came[end]
            ids += [piece] if piece >= 0 else [self.bytes[b] for b in reversed(data[start:end])]
            end = start
        return np.array(ids[::-1], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text, which gets a space in front as all words have one. An empty text has none."""
        if not text:
            return b""
        if not self.whole_words:
            return self.best(" " + text)
        words = (chunk[1:] for chunk in CHUNKS.findall(" " + text)) if text[0] == " " or "  " in text else text.split(" ")
        return b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")[1:]


@functools.cache
def read_pieces(path: str) -> Pieces:
    """The pieces of a model file.

    If its scores are ranks, as after merging pairs, they are turned into log scores by
    Zipf's law: the chance of a piece falls with its rank.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = [None if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else model.get_score(i) for i in ids]
    if min(s for s in scores if s is not None) < -1000:
        scores = [None if s is None else -math.log(2 - s) for s in scores]
    return Pieces([(model.id_to_piece(i), s) for i, s in zip(ids, scores)])


def document_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its number of pieces and of byte pieces, the
    ids' checksum, their log score, and whether decoding gave the text back. Null texts are empty."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = read_pieces(model)
        scores = np.array([pieces.unknown if s is None else s for s in pieces.scores])
        is_byte = np.isin(np.arange(len(scores)), list(pieces.bytes.values()))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = pieces.encode(text or "")
                at = np.frombuffer(ids, "<u4")
                rows.append((doc_id, len(at), int(is_byte[at].sum()), zlib.crc32(ids), float(scores[at].sum()), pieces.decode(ids) == (text or "")))
            yield pd.DataFrame(rows, columns=["doc_id", "n_pieces", "n_bytes", "ids_crc32", "log_score", "restored"]).astype({"doc_id": "Int64"})

    return read_table(spark, root, "documents").select("doc_id", "text").mapInPandas(
        run, "doc_id long, n_pieces long, n_bytes long, ids_crc32 long, log_score double, restored boolean")
