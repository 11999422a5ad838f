"""SimHash near-duplicates by a hierarchical index over fingerprints in Gray order.

Fingerprints that differ in few bits agree in some blocks of bits; the agreeing blocks
group them. Within a group they are sorted by Gray rank, which puts similar patterns side
by side, and every 16 neighbours form a node that keeps the bits they share. Comparing
two nodes' shared bits bounds the distance of everything below them, so most pairs of
nodes are dropped, and some linked, without looking at their fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import components
from daybook.llm.store import keep, read_table

FAN, SLICE = 16, 65_536
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: str | None, words: int = 4) -> int:
    """The 64-bit SimHash of the text's word shingles; 0 if it has no words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count again.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*[parts[i:] for i in range(words)])) if len(parts) >= words else iter([b" ".join(parts)])
    total = max(1, len(parts) - words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, total, SLICE):
        count = min(SLICE, total - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s, _ in zip(shingles, range(count))), ">u8", count)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each code in the order where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def _pairs(left: np.ndarray, right: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of children of the nodes ``left`` and ``right``; the children of node n are first[n] to last[n]."""
    a, b = last[left] - first[left], last[right] - first[right]
    at = np.repeat(np.arange(len(left)), a * b)
    k = np.arange(len(at)) - np.repeat(np.cumsum(a * b) - a * b, a * b)
    return first[left[at]] + k // b[at], first[right[at]] + k % b[at]


def _settle(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked fingerprints the smallest of their labels, through whole components."""
    while len(a):
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]
        open_ = labels[a] != labels[b]
        a, b = a[open_], b[open_]


def link_groups(group: np.ndarray, codes: np.ndarray, radius: int) -> np.ndarray:
    """For each code, the position of one that stands for its component within its group.

    Codes link when they share a group and differ in at most ``radius`` bits. All groups
    are worked on at once, from the lowest nodes up; nodes that are already in one
    component are not compared again, so a dense group costs little more than a sparse one.
    """
    order = np.lexsort((gray_rank(codes), group))
    group, codes = group[order], codes[order]
    labels = np.arange(len(codes))
    levels = [(group, np.full(len(codes), ALL), codes, None, None)]  # group, shared bits' mask, their values, children
    while len(levels) == 1 or (levels[-1][0][1:] == levels[-1][0][:-1]).any():
        of, mask, value, *_ = levels[-1]
        start = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        rank = np.arange(len(of)) - np.repeat(start, np.diff(np.r_[start, len(of)]))
        first = np.flatnonzero(rank % FAN == 0)
        last = np.r_[first[1:], len(of)]
        same = ~np.bitwise_or.reduceat(value ^ np.repeat(value[first], last - first), first)
        shared = np.bitwise_and.reduceat(mask, first) & same
        levels.append((of[first], shared, value[first] & shared, first, last))
    for top in range(1, len(levels)):
        nodes = np.flatnonzero(levels[top][4] - levels[top][3] > 1)
        for part in np.array_split(nodes, len(nodes) // 4096 + 1):
            a, b = _pairs(part, part, levels[top][3], levels[top][4])
            todo = [(top - 1, a[a < b], b[a < b])]
            while todo:
                level, a, b = todo.pop()
                if len(a) > SLICE:
                    todo += [(level, a[i : i + SLICE], b[i : i + SLICE]) for i in range(0, len(a), SLICE)]
                    continue
                _, mask, value, first, last = levels[level]
                near = np.bitwise_count((value[a] ^ value[b]) & mask[a] & mask[b]) <= radius
                a, b = a[near], b[near]
                if not level:
                    _settle(labels, a, b)
                    continue
                low, high = _extent(labels, levels, level)
                apart = ~((low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]))
                if apart.any():
                    todo.append((level - 1, *_pairs(a[apart], b[apart], first, last)))
    out = np.empty(len(codes), np.int64)
    out[order] = order[labels]
    return out


def _extent(labels: np.ndarray, levels: list, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and largest label below each node of a level."""
    low = high = labels
    for _, _, _, first, _ in levels[1 : level + 1]:
        low, high = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
    return low, high


def near_links(prints: DataFrame, radius: int = 4, blocks: int = 6, crowd: int = 50_000) -> DataFrame:
    """Links ``a, b`` that connect all ``id``s whose ``fingerprint``s (distinct, 64 bits) lie within ``radius`` bits.

    Of ``blocks`` blocks, ``blocks - radius`` agree; each choice of so many blocks is a
    table of groups. Groups of over ``crowd`` fingerprints are cut into slices, and each
    pair of slices is its own group, so that no task has to hold more than two slices.
    """
    edges = [i * 64 // blocks for i in range(blocks + 1)]
    masks = [((1 << (high - low)) - 1) << low for low, high in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    chosen = [signed(sum(m)) for m in combinations(masks, blocks - radius)]
    tables = ", ".join(f"xxhash64({i}, fingerprint & {m}L)" for i, m in enumerate(chosen))
    rows = prints.selectExpr("id", "fingerprint", f"explode(array({tables})) as block")
    # Each of these blocks holds over ``crowd`` rows, so there are few enough of them to send around.
    sizes = F.broadcast(keep(rows.sparkSession, rows.groupBy("block").agg(F.count("*").alias("size")).where(f"size > {crowd}"), "crowded-blocks"))
    slices = f"cast(ceil(size / {crowd}) as int)"
    crowded = (rows.join(sizes, "block").selectExpr("*", f"{slices} as n", f"pmod(hash(fingerprint), {slices}) as own")
               .selectExpr("id", "fingerprint", "block", "own", "explode(sequence(0, n - 1)) as other")
               .selectExpr("id", "fingerprint", "xxhash64(block, least(own, other), greatest(own, other)) as block").repartition("block"))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and len(table):
            ids, codes, block = (table[c].to_numpy() for c in ("id", "fingerprint", "block"))
            to = ids[link_groups(block, codes.astype(np.int64).view(np.uint64), radius)]
            yield from pa.table({"a": ids[ids != to], "b": to[ids != to]}).to_batches()

    others = rows.join(sizes, "block", "left_anti").select("id", "fingerprint", "block").repartition("block")
    return (others.mapInArrow(link, "a long, b long")
            .union(crowded.mapInArrow(link, "a long, b long")).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    The fingerprint is a signed 64-bit number. Documents link when their fingerprints
    differ in at most ``radius`` bits; the component is the smallest id that links lead to.
    Null and blank texts have fingerprint 0 and link like any other.
    """
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    prints = keep(spark, docs.select("doc_id", fingerprints("text").alias("fingerprint")), "simhash")
    distinct = prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    members = components(spark, near_links(distinct, radius))
    found = distinct.join(members, "id", "left").selectExpr("fingerprint", "coalesce(component, id) as component_id")
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and its fingerprint in hex digits."""
    found = near_duplicates(spark, read_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
