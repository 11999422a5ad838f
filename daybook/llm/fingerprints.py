"""Document fingerprints: weighted SimHash, and a search by permuted block tables.

Every pair of neighbouring words is a term, and so is the last word alone. Terms are weighted
by their length in bytes, so that common short words count little. A term's 128 hash bits vote: a fingerprint bit is set
when terms holding more than half of the text's weight have it set. Everything runs as
built-in Spark expressions.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.store import keep, read_table

BITS = 128
HALVES = ("hi", "lo")
PAIR = 0x0000000100000001
MAX_BUCKETS = 100_000


def fingerprint(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per distinct ``keys`` with the fingerprint of its text as ``hi`` and ``lo``.

    The text's case and white space don't matter. Null and blank texts get all zeros.
    Two votes are summed in one number, 32 bits apart, which is exact for texts under 4 GB.
    """
    words = df.select(*keys, F.split(F.lower(F.trim(F.coalesce(text, F.lit("")))), r"\s+").alias("_words"))
    terms = words.select(*keys, F.explode(F.arrays_zip(
        F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("b"))).alias("_t"))
    votes = terms.select(*keys, F.xxhash64("_t.a", "_t.b").alias("_hi"),
                         (F.octet_length("_t.a") + F.coalesce(F.octet_length("_t.b"), F.lit(0))).cast("long").alias("_w"))
    votes = votes.select("*", F.xxhash64("_hi").alias("_lo"))
    sums = [F.expr(f"sum((shiftrightunsigned(_{half}, {k}) & {PAIR}) * _w) as _{half}{k}") for half in HALVES for k in range(32)]
    summed = votes.groupBy(*keys).agg(F.sum("_w").alias("_all"), *sums)
    bits = [f"""aggregate(transform(array({", ".join(f"_{half}{k}" for k in range(32))}), (votes, k) ->
                    if(2 * (votes & {0xFFFFFFFF}) > _all, shiftleft(1L, k), 0L)
                  | if(2 * shiftrightunsigned(votes, 32) > _all, shiftleft(1L, k + 32), 0L)),
                0L, (bits, bit) -> bits | bit) as {half}""" for half in HALVES]
    return summed.selectExpr(*keys, *bits)


def distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprints, given the columns' prefixes."""
    return sum(F.bit_count(F.col(f"{a}{h}").bitwiseXOR(F.col(f"{b}{h}"))) for h in HALVES)


def likeness(bits: Column) -> Column:
    """The share of common terms that a bit distance stands for: 1 for equal, 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(bits * F.lit(3.141592653589793 / BITS)))


def hex_digits() -> Column:
    return F.lower(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in HALVES]))


def within(queries: DataFrame, prints: DataFrame, radius: int = 6) -> DataFrame:
    """All pairs of a query fingerprint and a fingerprint at most ``radius`` bits apart.

    Both inputs hold distinct ``hi, lo``. The 128 bits are cut into ``radius + 2`` blocks;
    fingerprints within the radius agree in at least two blocks, so for each pair of blocks
    there is a table keyed by them. Returns ``q_hi, q_lo, hi, lo, bits``, each pair once.
    """
    blocks = radius + 2
    edges = [i * BITS // blocks for i in range(blocks + 1)]

    def block(i: int) -> str:
        """The block's bits, of either half or both."""
        parts = []
        for half, base in zip(HALVES, (0, 64)):
            low, high = max(edges[i], base) - base, min(edges[i + 1], base + 64) - base
            if low < high:
                parts.append(f"shiftrightunsigned({half}, {low}) & {(1 << (high - low)) - 1}")
        return ", ".join(parts)

    keys = [f"xxhash64({i}, {j}, {block(i)}, {block(j)})" for i, j in combinations(range(blocks), 2)]
    tables = F.expr(f"explode(array({', '.join(keys)})) as _key")
    left = queries.select(F.col("hi").alias("q_hi"), F.col("lo").alias("q_lo"), tables)
    found = left.join(prints.select("hi", "lo", tables), "_key")
    found = found.withColumn("bits", distance("q_", "")).where(F.col("bits") <= radius)
    return found.select("q_hi", "q_lo", "hi", "lo", "bits").distinct()


def with_next(docs: DataFrame, order: str, text: str) -> DataFrame:
    """Each row's ``order`` and ``text``, and those of the next row by descending ``order``
    (of the first row, after the last) as ``next_id`` and ``next_text``.

    Rows are cut into ranges of ``order``. A range also gets a copy of the next range's
    first row, so one shuffle of the texts suffices. At most MAX_BUCKETS such rows exist,
    which bounds the broadcast.
    """
    docs = docs.select(F.col(order).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    low, high, rows = docs.agg(F.min("id"), F.max("id"), F.count("id")).first()
    buckets = min(MAX_BUCKETS, max(1, (rows or 0) // 1000))
    width = ((high or 0) - (low or 0)) // buckets + 1
    docs = docs.withColumn("range", F.floor((F.lit(high or 0) - F.col("id")) / width))
    firsts = docs.where("id is not null").groupBy("range").agg(F.max("id").alias("id"))
    before = F.lag("range").over(Window.orderBy("range"))
    last = F.max("range").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("id", F.coalesce(before, last).alias("range"))
    copies = docs.drop("range").join(F.broadcast(firsts), "id").select("id", "text", "range", F.lit(1).alias("copy"))
    each = Window.partitionBy("range").orderBy("copy", F.desc("id"), "text")
    rows = docs.select("id", "text", "range", F.lit(0).alias("copy")).unionByName(copies)
    rows = rows.select("*", F.row_number().over(each).alias("place"), F.lead("id").over(each).alias("next_id"),
                       F.coalesce(F.lead("text").over(each), F.lit("")).alias("next_text"))
    return rows.where("copy = 0").drop("copy")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and look for near copies.

    The edited copy has its second half replaced by the start of the next document. Every
    row is a document, also where rows repeat or share an id.
    ``near_documents`` counts, for documents whose id is divisible by 50, all other
    documents within 6 bits; it is null for the rest.
    """
    docs = read_table(spark, root, "documents")
    rows = with_next(docs, "doc_id", "text")
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    rows = rows.select("range", "place", "id", "next_id", size.cast("long").alias("n_chars"), "text",
                       F.concat(F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 2) as int))"),
                                F.substring(F.col("next_text"), F.lit(1), half)).alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256))
    keys = ["range", "place", "id", "next_id", "n_chars", "edited_sha256"]
    versions = rows.select(*keys, F.posexplode(F.array("text", "edited")).alias("version", "body"))
    prints = fingerprint(versions, [*keys, "version"], "body")
    pick = lambda h, v: F.max(F.when(F.col("version") == v, F.col(h)))
    both = prints.groupBy(*keys).agg(*[pick(h, 0).alias(h) for h in HALVES], *[pick(h, 1).alias(f"e_{h}") for h in HALVES])
    both = keep(spark, both.drop("range", "place"), "fingerprints")

    groups = both.groupBy("hi", "lo").agg(F.count("*").alias("documents"))
    asked = both.where("id % 50 = 0").select("hi", "lo").distinct()
    found = within(asked, groups).join(groups, ["hi", "lo"]).groupBy("q_hi", "q_lo").agg((F.sum("documents") - 1).alias("near_documents"))
    found = found.select(F.col("q_hi").alias("hi"), F.col("q_lo").alias("lo"), "near_documents", F.lit(0).alias("rest"))
    nexts = both.groupBy(F.col("id").alias("next_id")).agg(F.min(F.struct(*HALVES)).alias("n"))  # rows can share an id
    nexts = nexts.select("next_id", *[F.col(f"n.{h}").alias(f"n_{h}") for h in HALVES])
    out = both.withColumn("rest", F.pmod("id", F.lit(50))).join(nexts, "next_id", "left").join(found, ["hi", "lo", "rest"], "left")
    edited = F.lower(F.concat(*[F.lpad(F.hex(f"e_{h}"), 16, "0") for h in HALVES]))
    return out.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", hex_digits().alias("fingerprint"),
                      edited.alias("edited_fingerprint"), likeness(distance("", "e_")).alias("near_edited"),
                      likeness(distance("", "n_")).alias("near_next"), "near_documents")
