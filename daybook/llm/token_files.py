"""Token ids in compact binary files, written and read in parallel.

A file holds the documents of one range of ids. Its token ids are cut into blocks of 1024.
A block stores its smallest id, and the differences to it in as many bits as nine tenths
of them need; larger differences are exceptions, listed with their places. The file ends
with the starts of its blocks, the documents' ids and lengths, and the sizes of these lists.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.store import file_buffer, file_writer, keep, read_table
from daybook.llm.tokens import encoder
from daybook.session import run_dir

BLOCK, SHARE, BATCH = 1024, 0.9, 256
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
ODD = np.dtype([("at", "<u2"), ("value", "<u4")])


def pack_blocks(ids: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The bytes and the sizes of the blocks; the last block is filled up with its last id."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), "edge").reshape(-1, BLOCK).astype(np.uint32)
    least = blocks.min(1)
    rest = blocks - least[:, None]
    typical = np.partition(rest, int(SHARE * BLOCK), axis=1)[:, int(SHARE * BLOCK)]
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    over = rest >= (np.uint64(1) << widths.astype(np.uint64))[:, None]
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
        for row, body in zip(rows.tolist(), packed):
            at = np.flatnonzero(over[row])
            head = np.array([(least[row], width, len(at))], HEAD)
            odd = np.empty(len(at), ODD)
            odd["at"], odd["value"] = at, rest[row][at]
            out[row] = head.tobytes() + odd.tobytes() + body.tobytes()
    return out, np.array([len(b) for b in out])


def unpack_blocks(data: memoryview, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts``."""
    heads = [np.frombuffer(data, HEAD, 1, s)[0] for s in starts]
    out = np.empty((len(starts), BLOCK), np.uint32)
    widths = np.array([h["width"] for h in heads], np.int64)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        at = [starts[r] + HEAD.itemsize + int(heads[r]["exceptions"]) * ODD.itemsize for r in rows]
        body = np.stack([np.frombuffer(data, np.uint8, BLOCK * width // 8, a) for a in at])
        bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
        bits[:, :, :width] = np.unpackbits(body, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
        out[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for row, (start, head) in enumerate(zip(starts, heads)):
        odd = np.frombuffer(data, ODD, int(head["exceptions"]), start + HEAD.itemsize)
        out[row, odd["at"]] = odd["value"]
        out[row] += head["least"]
    return out.reshape(-1)


def write_file(folder: str, documents: Iterator[tuple[int, bytes]]) -> tuple[str, int, int] | None:
    """Write documents (an id, and token ids as little-endian 32-bit integers) to a new file.

    Returns its address, first document and number of tokens; None without documents.
    """
    sizes, doc_ids, lengths, waiting, held = [], [], [], [], 0
    out, address = None, ""
    for doc_id, ids in documents:
        if out is None:
            out, address = file_writer(folder, "ids")
        doc_ids.append(doc_id)
        lengths.append(len(ids) // 4)
        waiting.append(ids)
        held += len(ids)
        if held >= 4 * BLOCK * BATCH:
            ids = b"".join(waiting)
            whole = len(ids) // (4 * BLOCK) * 4 * BLOCK
            blocks, size = pack_blocks(np.frombuffer(ids[:whole], "<u4"))
            out.write(b"".join(blocks))
            sizes.append(size)
            waiting, held = [ids[whole:]], len(ids) - whole
    if out is None:
        return None
    if held:
        blocks, size = pack_blocks(np.frombuffer(b"".join(waiting), "<u4"))
        out.write(b"".join(blocks))
        sizes.append(size)
    starts = np.cumsum(np.r_[0, *sizes])[:-1].astype("<u8")
    out.write(starts.tobytes() + np.array(doc_ids, "<i8").tobytes() + np.array(lengths, "<u8").tobytes()
              + np.array([len(starts), len(doc_ids)], "<u8").tobytes())
    out.close()
    return address, doc_ids[0], int(sum(lengths))


def read_file(address: str) -> Iterator[tuple[int, int, int, Iterator[np.ndarray]]]:
    """``doc_id, start in the file, length, ids in parts`` of each document; take the parts before the next document."""
    data = memoryview(file_buffer(address))
    n_blocks, n_docs = np.frombuffer(data, "<u8", 2, len(data) - 16).astype(int)
    foot = len(data) - 16 - 16 * n_docs - 8 * n_blocks
    starts = np.frombuffer(data, "<u8", n_blocks, foot).astype(np.int64)
    doc_ids = np.frombuffer(data, "<i8", n_docs, foot + 8 * n_blocks)
    lengths = np.frombuffer(data, "<u8", n_docs, foot + 8 * n_blocks + 8 * n_docs).astype(np.int64)
    loaded, ids = -1, np.empty(0, np.uint32)

    def parts(start: int, length: int) -> Iterator[np.ndarray]:
        nonlocal loaded, ids
        while length:
            batch, at = divmod(start, BLOCK * BATCH)
            if batch != loaded:
                loaded, ids = batch, unpack_blocks(data, starts[batch * BATCH : (batch + 1) * BATCH])
            part = ids[at : at + length]
            yield part
            start, length = start + len(part), length - len(part)

    for doc_id, start, length in zip(doc_ids.tolist(), (np.cumsum(lengths) - lengths).tolist(), lengths.tolist()):
        yield doc_id, start, length, parts(start, length)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end: int = 2) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and write their ids, each document with an ``end`` id, in order of doc_id.

    Returns the files: ``address, first_id, n_tokens``. Null texts are empty; rows without an id are left out.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, last = encoder(tokenizer), np.uint32(end).tobytes()
        documents = ((i, encode(t or "") + last) for b in batches for i, t in zip(b["doc_id"], b["text"]))
        if written := write_file(folder, documents):
            yield pd.DataFrame([written], columns=["address", "first_id", "n_tokens"])

    ordered = docs.where("doc_id is not null").select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return keep(spark, ordered.mapInPandas(write, "address string, first_id long, n_tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files, in which ``start`` counts the ids of all earlier ones."""
    earlier = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("address", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, before in zip(batch["address"], batch["before"]):
                rows = []
                for doc_id, start, length, parts in read_file(address):
                    crc = 0
                    for part in parts:
                        crc = zlib.crc32(part.tobytes(), crc)
                    rows.append((doc_id, before + start, length, crc))
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.repartition(max(1, files.count()), "address").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents' token ids to files in the shared folder, and describe each from what is read back."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(spark, read_table(spark, root, "documents"), run_dir(spark, "ids"), tokenizer)
    return read_token_files(files)
