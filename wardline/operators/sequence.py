"""Ordered sequences per key without gathering a whole key into one task.

Several reports walk each patient's admissions (or each admission's changes)
in order: numbering them, looking at the row just before or after, or taking
a running maximum.  The textbook plan is one window partitioned by the key,
which sends every row of a key to one task; a patient with a large share of
all stays would then make one straggling task.

Here the ordered sequence is split into buckets (the first ordering column,
e.g. the admission date), and each quantity is assembled from two windows:

* a window partitioned by (key, bucket) for the part inside a bucket, and
* a window partitioned by key over one summary row per (key, bucket), whose
  size is the number of distinct bucket values of the key (bounded by the
  calendar, not by the data volume), carrying counts and neighbouring values
  across bucket boundaries.

The summary is read off the windowed rows (one row per bucket), and it is
joined back on (key, bucket), which reuses the rows' partitioning.  The
result is exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PREFIX = "_sq_"


def ordered_sequence(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence[str], *,
                     position: str | None = None,
                     previous: Mapping[str, str] | None = None,
                     following: Mapping[str, str] | None = None,
                     max_before: Mapping[str, Column] | None = None,
                     weight: str | None = None) -> DataFrame:
    """Add sequence columns to ``df`` for rows ordered within each ``key``.

    Rows of a key are ordered by ``bucket`` and then ``order``, each ascending
    with nulls last.  Rows with a null key or bucket are left out.

    position:   name of a 1-based row number column.
    previous:   {output: column} - the column's value on the row just before
                (null for the first row).
    following:  {output: column} - the value on the row just after
                (null for the last row).
    max_before: {output: expression} - the maximum of the expression over all
                earlier rows (null for the first row; nulls are ignored).
    weight:     optional column giving how many sequence positions a row
                stands for; ``position`` is then the row's first position.

    Plan: one exchange of the rows on (key, bucket); the per-bucket summary
    is read off the windowed rows (first row of each bucket), so the rows
    are neither scanned nor shuffled again; only the summary is exchanged
    on key and then on (key, bucket) for the join back.
    """
    key = list(key)
    previous = dict(previous or {})
    following = dict(following or {})
    max_before = dict(max_before or {})
    p = _PREFIX
    ordered = [F.col(c).asc_nulls_last() for c in order]
    in_bucket = Window.partitionBy(*key, bucket).orderBy(*ordered)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    # A row needs a key and a bucket (the join back would drop it anyway);
    # stating it here gives both branches below the same filter.
    present = F.col(bucket).isNotNull()
    for k in key:
        present = present & F.col(k).isNotNull()
    rows = df.where(present)
    for name, expr in max_before.items():
        rows = rows.withColumn(p + "mx_" + name, expr)
    cols = [F.col(c) for c in rows.columns]
    w = F.col(weight) if weight else F.lit(1).cast("long")
    cols.append(F.row_number().over(in_bucket).alias(p + "rank"))
    cols.append(F.count(F.lit(1)).over(whole).alias(p + "rows"))
    cols.append(F.sum(w).over(whole).alias(p + "n"))
    cols.append(F.coalesce(F.sum(w).over(before), F.lit(0)).alias(p + "cw"))
    for name, src in previous.items():
        cols.append(F.lag(F.col(src)).over(in_bucket).alias(p + "p_" + name))
        cols.append(F.last(F.col(src)).over(whole).alias(p + "last_" + name))
    for name, src in following.items():
        cols.append(F.lead(F.col(src)).over(in_bucket).alias(p + "f_" + name))
        cols.append(F.first(F.col(src)).over(whole).alias(p + "first_" + name))
    for name in max_before:
        cols.append(F.max(F.col(p + "mx_" + name)).over(before).alias(p + "m_" + name))
        cols.append(F.max(F.col(p + "mx_" + name)).over(whole).alias(p + "bmx_" + name))
    rows = rows.select(*cols)

    across = Window.partitionBy(*key).orderBy(F.col(bucket).asc_nulls_last())
    across_before = across.rowsBetween(Window.unboundedPreceding, -1)
    # Reading the bucket weight here keeps the summary branch's input the
    # same as the row branch's, so adaptive execution can reuse one exchange.
    summary = rows.where((F.col(p + "rank") == 1) & F.col(p + "n").isNotNull())
    carried = [*[F.col(k) for k in key], F.col(bucket),
               F.coalesce(F.sum(p + "n").over(across_before), F.lit(0)).alias(p + "offset")]
    for name in previous:
        carried.append(F.lag(p + "last_" + name).over(across).alias(p + "cp_" + name))
    for name in following:
        carried.append(F.lead(p + "first_" + name).over(across).alias(p + "cf_" + name))
    for name in max_before:
        carried.append(F.max(p + "bmx_" + name).over(across_before).alias(p + "cm_" + name))
    summary = summary.select(*carried)

    out = rows.join(summary, on=[*key, bucket], how="inner")
    rank = F.col(p + "rank")
    if position:
        out = out.withColumn(position, (F.col(p + "offset") + F.col(p + "cw") + F.lit(1)).cast("int"))
    for name in previous:
        out = out.withColumn(name, F.when(rank == 1, F.col(p + "cp_" + name))
                             .otherwise(F.col(p + "p_" + name)))
    for name in following:
        out = out.withColumn(name, F.when(rank == F.col(p + "rows"), F.col(p + "cf_" + name))
                             .otherwise(F.col(p + "f_" + name)))
    for name in max_before:
        out = out.withColumn(name, F.greatest(F.col(p + "m_" + name), F.col(p + "cm_" + name)))
    return out.drop(*[c for c in out.columns if c.startswith(p)])


# Copies of one row are expanded in chunks of at most this many.
_COPY_CHUNK = 10_000


def ordered_sequence_with_copies(df: DataFrame, key: Sequence[str], bucket: str, order: Sequence[str], *,
                                 position: str | None = None,
                                 previous: Mapping[str, str] | None = None,
                                 following: Mapping[str, str] | None = None,
                                 max_before: Mapping[str, Column] | None = None) -> DataFrame:
    """:func:`ordered_sequence` for tables with exact repeated rows, each repeat kept.

    Identical rows are first collapsed into one row with a copy count (an
    aggregate combined on the map side), so a row repeated a huge number of
    times is never shuffled as many rows.  The sequence runs over the
    distinct rows, and the copies are expanded again at the end by the task
    that holds the row, in chunks so that no array grows with the repeat
    count.  Copies of a row sit next to each other in the order, so a copy's
    previous (following) row is its twin, except for the first (last) copy.
    """
    previous = dict(previous or {})
    following = dict(following or {})
    max_before = dict(max_before or {})
    p = "_cp_"
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias(p + "copies"))
    own = {name: expr for name, expr in max_before.items()}
    for name, expr in own.items():
        counted = counted.withColumn(p + "own_" + name, expr)
    seq = ordered_sequence(counted, key, bucket, order,
                           position=p + "pos0" if position else None,
                           previous={p + "prev_" + n: c for n, c in previous.items()},
                           following={p + "next_" + n: c for n, c in following.items()},
                           max_before={p + "mb_" + n: F.col(p + "own_" + n) for n in own},
                           weight=p + "copies")
    copies = F.col(p + "copies")
    # Copies are expanded in chunks so no single array holds a huge repeat count.
    chunks = F.sequence(F.lit(0).cast("long"), ((copies - 1) / F.lit(_COPY_CHUNK)).cast("long"))
    spread = seq.select("*", F.explode(chunks).alias(p + "chunk"))
    first = F.col(p + "chunk") * F.lit(_COPY_CHUNK) + F.lit(1)
    last = F.least(copies, (F.col(p + "chunk") + F.lit(1)) * F.lit(_COPY_CHUNK))
    out = spread.select("*", F.explode(F.sequence(first, last)).alias(p + "copy")).drop(p + "chunk")
    copy = F.col(p + "copy")
    if position:
        out = out.withColumn(position, (F.col(p + "pos0") + copy - F.lit(1)).cast("int"))
    for name, src in previous.items():
        out = out.withColumn(name, F.when(copy == 1, F.col(p + "prev_" + name)).otherwise(F.col(src)))
    for name, src in following.items():
        out = out.withColumn(name, F.when(copy == copies, F.col(p + "next_" + name)).otherwise(F.col(src)))
    for name in own:
        out = out.withColumn(name, F.when(copy == 1, F.col(p + "mb_" + name))
                             .otherwise(F.greatest(F.col(p + "mb_" + name), F.col(p + "own_" + name))))
    return out.drop(*[c for c in out.columns if c.startswith(p)])
