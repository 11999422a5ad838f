"""The next row in order within a group, without putting a whole group in one task.

``lead()`` over ``Window.partitionBy(key)`` sorts every row of a key in one task; one
hot key (a suspense account carrying a tenth of all changes) would then land in a
single task. :func:`with_successor` therefore splits each group of more than ``few`` rows into ordered
buckets; a smaller group is one bucket:

1. ``lead`` within ``(group, bucket)`` finds the successor of all rows but the last
   of each bucket;
2. a partial aggregation takes the first row of every bucket (``min`` of the order
   struct, combined map-side), and ``lead`` over those bucket heads, one small row per
   bucket, gives each bucket the head of the next non-empty bucket;
3. the last row of a bucket takes that head.

The bucket columns must be non-decreasing along the order (for instance the day and
the minute of the event time, or ``change_seq`` divided by a width). The join of step 3
and the window of step 1 share the ``(group, bucket)`` partitioning, so they need one
shuffle of the rows between them. Step 2 only sees the rows of large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows of a group that one task sorts without trouble.
FEW = 100_000


def in_buckets(df: DataFrame, group: list[str], buckets: list, few: int) -> tuple[DataFrame, list[str]]:
    """Add the bucket columns, null in groups of up to ``few`` rows, and return their names.

    The large groups are found by counting; there is at most one for every ``few`` rows, so
    their list is broadcast. With ``few`` = 0 every group is cut, without counting.
    """
    names = [f"_b{i}" for i in range(len(buckets))]
    if not few:
        return df.select("*", *[b.alias(n) for b, n in zip(buckets, names)]), names
    large = df.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") > few).select(*group, F.lit(True).alias("_large"))
    d = df.join(F.broadcast(large), group, "left")
    return d.select(*df.columns, *[F.when(F.col("_large"), b).alias(n) for b, n in zip(buckets, names)]), names


def with_successor(df: DataFrame, group: list[str], order: list[str], buckets: list,
                   carry: list[str], prefix: str = "next_", few: int = FEW) -> DataFrame:
    """Add ``<prefix><c>`` for every column of ``order + carry``: its value in the next
    row of the same group in ``order`` (null for the last row).

    ``buckets`` are column expressions; order columns must be non-null.
    """
    d, bcols = in_buckets(df, group, buckets, few)
    fields = order + carry
    row = F.struct(*[F.col(c) for c in fields])
    heads = d.where(F.col(bcols[0]).isNotNull()).groupBy(*group, *bcols).agg(F.min(row).alias("_head"))
    wb = Window.partitionBy(*group).orderBy(*bcols)
    heads = heads.select(*group, *bcols, F.lead("_head").over(wb).alias("_next_head"))
    j = d.join(heads, group + bcols, "left")
    w = Window.partitionBy(*group, *bcols).orderBy(*order)
    nxt = F.coalesce(F.lead(row).over(w), F.col("_next_head"))
    j = j.withColumn("_next", nxt)
    return j.select(*df.columns, *[F.col(f"_next.{c}").alias(f"{prefix}{c}") for c in fields])


def with_earlier_max(df: DataFrame, group: list[str], order: list[str], buckets: list, value: str, name: str,
                     few: int = FEW) -> DataFrame:
    """Add ``name``: the largest ``value`` of all rows before in the same group, null for the first.

    A hot group is cut into buckets as above; each starts from the largest value of those before it.
    """
    d, bcols = in_buckets(df, group, buckets, few)
    before = lambda keys, order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tops = d.where(F.col(bcols[0]).isNotNull()).groupBy(*group, *bcols).agg(F.max(value).alias("_top"))
    tops = tops.select(*group, *bcols, F.max("_top").over(before(group, bcols)).alias("_earlier"))
    found = F.greatest(F.max(value).over(before(group + bcols, order)), F.col("_earlier"))
    return d.join(tops, group + bcols, "left").withColumn(name, found).select(*df.columns, name)


def seq_width(df: DataFrame, seq_col: str, max_buckets: int = 1 << 20, min_width: int = 1 << 16) -> int:
    """Bucket width for a unique sequence column: at least ``min_width`` and wide enough
    that the sequence range yields at most ``max_buckets`` buckets.

    With unique values no bucket holds more than ``width`` rows. Runs one small
    aggregate (min and max) over the column.
    """
    r = df.agg(F.min(seq_col).alias("lo"), F.max(seq_col).alias("hi")).first()
    if r is None or r["lo"] is None:
        return min_width
    span = int(r["hi"]) - int(r["lo"]) + 1
    return max(min_width, -(-span // max_buckets))


def with_latest(rows: DataFrame, marks: DataFrame, group: list[str], order: list[str], buckets: list,
                inclusive: bool, few: int = FEW) -> DataFrame:
    """Add ``latest``: a struct of the last row of ``marks`` in the same group before each row, or null.

    Both inputs have the ``group`` and ``order`` columns; ``latest`` holds the other columns
    of ``marks``. ``inclusive`` also finds a mark that equals the row in ``order``. As above,
    a hot group is cut into buckets, and each takes the last mark of those before it.
    """
    mark = F.struct(*[c for c in marks.columns if c not in group + order])
    m = marks.select(*group, *order, mark.alias("_mark"), F.lit(not inclusive).alias("_turn"), F.lit(False).alias("_row"))
    both = rows.withColumns({"_turn": F.lit(inclusive), "_row": F.lit(True)}).unionByName(m, allowMissingColumns=True)
    both, bcols = in_buckets(both, group, buckets, few)
    place = F.when(~F.col("_row"), F.struct(*order))
    before = Window.partitionBy(*group).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    tails = both.where(F.col(bcols[0]).isNotNull()).groupBy(*group, *bcols).agg(F.max_by("_mark", place).alias("_tail"))
    tails = tails.select(*group, *bcols, F.last("_tail", ignorenulls=True).over(before).alias("_earlier"))
    inside = (Window.partitionBy(*group, *bcols).orderBy(*order, "_turn")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.coalesce(F.last("_mark", ignorenulls=True).over(inside), F.col("_earlier"))
    return (both.join(tails, group + bcols, "left").withColumn("latest", found)
            .where("_row").select(*rows.columns, "latest"))
