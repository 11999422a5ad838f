"""Packing documents into training sequences of a fixed number of tokens.

Groups of pieces are packed by best-fit decreasing. A lower bound from dual feasible
functions then certifies a group whose number of sequences can't be beaten. The other
groups give up their sequences with gaps, and the pieces in them are dealt to new groups
and packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table
from daybook.llm.tokens import encoder

LENGTH, GROUP = 4096, 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACES = f"{PIECES}, sequence_id long, offset long, final boolean"


def best_fit(lengths: np.ndarray, size: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, longest first into the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_gap: list[list[int]] = [[] for _ in range(size + 1)]  # bins by the room left in them
    rooms, count = 0, 0  # bit g of rooms: there are bins with g left
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        if fitting := rooms >> n:
            gap = n + (fitting & -fitting).bit_length() - 1
            chosen = with_gap[gap].pop()
            if not with_gap[gap]:
                rooms ^= 1 << gap
        else:
            gap, chosen, count = size, count, count + 1
        bins[i], offsets[i] = chosen, size - gap
        if gap > n:
            with_gap[gap - n].append(chosen)
            rooms |= 1 << (gap - n)
    return bins, offsets


def fewest(lengths: np.ndarray, size: int = LENGTH) -> int:
    """A number of bins that no packing can do with less.

    For every k up to half the size, pieces over size - k need a bin each, pieces under k
    count for nothing, and the rest count by length; the largest of these bounds holds.
    """
    counts = np.bincount(lengths, minlength=size + 1)
    tokens = np.cumsum(counts * np.arange(size + 1))
    pieces = np.cumsum(counts)
    k = np.arange(1, size // 2 + 1)
    large = pieces[-1] - pieces[size - k]
    return int(np.max(large + -(-(tokens[size - k] - tokens[k - 1]) // size), initial=0))


def _pack_group(group: pd.DataFrame) -> pd.DataFrame:
    bins, offsets = best_fit(group["length"].to_numpy())
    room = LENGTH - np.bincount(bins, group["length"].to_numpy())
    # A certified group only gives up its emptiest sequence, so that such rests can meet.
    again = room > 0 if len(room) > fewest(group["length"].to_numpy()) else np.arange(len(room)) == np.argmax(room)
    first = int(group["first"].iloc[0])
    return group.assign(sequence_id=first + bins, offset=offsets, final=~again[bins]).drop(columns=["group", "first"])


def pack(spark: SparkSession, pieces: DataFrame) -> DataFrame:
    """``pieces`` (columns PIECES, lengths from 1 to LENGTH) with ``sequence_id`` and ``offset``.

    A group holds about GROUP pieces, whatever their number, so no task grows with the
    input. Pieces are dealt by their columns' hash; equal rows are packed like any others.
    Rounds go on until one group holds all that is left, or a round saves no sequence.
    """
    done, left, open_ = [], pieces, None
    for turn in count():
        groups = -(-left.count() // GROUP) or 1
        dealt = left.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)))
        dealt = dealt.withColumn("first", (F.lit(turn << 24) + F.col("group")) * (1 << 24))
        packed = keep(spark, dealt.groupBy("group").applyInPandas(_pack_group, PLACES), "packed")
        if groups == 1 or open_ is not None and packed.where("offset = 0").count() >= open_:
            return reduce(DataFrame.unionByName, [*done, packed]).drop("final")
        done.append(packed.where("final"))
        left = packed.where("not final").select(*pieces.columns)
        open_ = packed.where("not final and offset = 0").count()


def cut(docs: DataFrame, tokenizer: str, end: int = 1) -> DataFrame:
    """Every document's token ids and an ``end`` id, cut into pieces of at most LENGTH tokens.

    A null or empty text is the end id alone.
    """
    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, step = encoder(tokenizer), 4 * LENGTH
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text or "") + np.uint32(end).tobytes()
                rows += [(doc_id, i // step, i // 4, len(part := ids[i : i + step]) // 4, zlib.crc32(part)) for i in range(0, len(ids), step)]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pieces, PIECES)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The place of every piece of ``docs`` in the training sequences.

    ``tokenizer`` is a tokenizer file, by default one for lower-case words in TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(spark, keep(spark, cut(docs, tokenizer), "pieces"))


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark, read_table(spark, root, "documents"))
