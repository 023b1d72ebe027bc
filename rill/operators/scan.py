"""Ordered scans: running aggregates in arrival order with no single-task bottleneck.

Many streaming jobs emit a running value after every record: a per-sensor sum,
a global page-view counter, the largest event time seen so far.  The batch form
is a window ``partitionBy(key).orderBy(seq)`` over an unbounded-preceding frame,
which puts a whole key (or, without a key, the whole table) into one task.  One
hot key holding a third of all rows would then hold a third of the data set in
one task.

``ordered_scan`` avoids that.  It cuts each hot key (and a key-less scan as a
whole) into slices of consecutive order values, runs the window inside each
slice, summarises every slice with a plain aggregate, turns the summaries into
an exclusive prefix ("carry") over earlier slices, and combines carry and
in-slice value.  Keys below the slice size keep a single slice and get no carry.
The carry table has at most a fixed number of rows (``MAX_SLICES`` plus one per
hot key), so broadcasting it is safe at any data size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from rill.session import materialize, parallelism

SLICE = "_rill_slice"

# Bounds on slicing.  A slice holds between MIN_SLICE_ROWS and MAX_SLICE_ROWS
# rows; the whole scan never has more than MAX_SLICES slices, which bounds the
# broadcast carry table.
MIN_SLICE_ROWS = 100_000
# A key-less scan is cut even when small, so that it uses every core.
MIN_GLOBAL_SLICE_ROWS = 10_000
MAX_SLICE_ROWS = 2_000_000
MAX_SLICES = 200_000


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


@dataclass(frozen=True)
class Running:
    """A running aggregate described by its four parts.

    within:  the running value inside one slice, given the row frame.
    summary: the aggregate of a whole slice, given the order struct.
    carry:   the exclusive prefix of slice summaries, given the summary
             column and a frame over earlier slices.
    combine: the final value from (carry, within).
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    exclusive: bool = False
    framed: bool = True      # False: ``within`` gets the ordered window with no frame


def before(agg: Running) -> Running:
    """The same aggregate over earlier rows only, the current row excluded."""
    return replace(agg, exclusive=True)


def _plus(carry: Column, value: Column) -> Column:
    return (F.when(carry.isNull(), value)
            .when(value.isNull(), carry)
            .otherwise(carry + value))


def running_sum(expr: str | Column) -> Running:
    """Sum of non-null values so far; null while none has arrived."""
    e = _col(expr)
    return Running(
        within=lambda w: F.sum(e).over(w),
        summary=lambda order: F.sum(e),
        carry=lambda s, w: F.sum(s).over(w),
        combine=_plus,
    )


def running_count(condition: Column | None = None) -> Running:
    """Number of rows so far (matching ``condition`` when given); never null."""
    one = F.lit(1) if condition is None else F.when(condition, F.lit(1))
    return Running(
        within=lambda w: F.count(one).over(w),
        summary=lambda order: F.count(one),
        carry=lambda s, w: F.sum(s).over(w),
        combine=lambda c, v: F.coalesce(c, F.lit(0)).cast("bigint") + F.coalesce(v, F.lit(0)),
    )


def running_max(expr: str | Column) -> Running:
    """Largest non-null value so far (works for structs too)."""
    e = _col(expr)
    return Running(
        within=lambda w: F.max(e).over(w),
        summary=lambda order: F.max(e),
        carry=lambda s, w: F.max(s).over(w),
        combine=lambda c, v: F.greatest(c, v),
    )


def running_min(expr: str | Column) -> Running:
    """Smallest non-null value so far (works for structs too)."""
    e = _col(expr)
    return Running(
        within=lambda w: F.min(e).over(w),
        summary=lambda order: F.min(e),
        carry=lambda s, w: F.min(s).over(w),
        combine=lambda c, v: F.least(c, v),
    )


def running_first(expr: str | Column) -> Running:
    """Value of the first row in scan order, null values included."""
    e = _col(expr)
    boxed = F.struct(e.alias("v"))
    return Running(
        within=lambda w: F.first(e).over(w),
        summary=lambda order: F.min_by(boxed, order),
        carry=lambda s, w: F.first(s).over(w),
        combine=lambda c, v: F.when(c.isNotNull(), c["v"]).otherwise(v),
    )


def running_last(expr: str | Column) -> Running:
    """Last non-null value in scan order so far."""
    e = _col(expr)
    return Running(
        within=lambda w: F.last(e, ignorenulls=True).over(w),
        summary=lambda order: F.max_by(e, F.when(e.isNotNull(), order)),
        carry=lambda s, w: F.last(s, ignorenulls=True).over(w),
        combine=lambda c, v: F.coalesce(v, c),
    )


def previous_value(expr: str | Column) -> Running:
    """Value of the immediately preceding row (null values included); null for the first row."""
    e = _col(expr)
    boxed = F.struct(e.alias("v"))
    return Running(
        within=lambda w: F.lag(boxed).over(w),
        summary=lambda order: F.max_by(boxed, order),
        carry=lambda s, w: F.last(s).over(w),
        combine=lambda c, v: F.when(v.isNotNull(), v["v"]).otherwise(c["v"]),
        framed=False,
    )


def running_distinct(expr: str | Column) -> Running:
    """Ascending array of the distinct non-null values so far."""
    e = _col(expr)
    return Running(
        within=lambda w: F.collect_set(e).over(w),
        summary=lambda order: F.collect_set(e),
        carry=lambda s, w: F.array_distinct(F.flatten(F.collect_list(s).over(w))),
        combine=lambda c, v: F.when(c.isNull(), F.array_sort(v)).otherwise(F.array_sort(F.array_union(c, v))),
    )


@dataclass
class Slicing:
    """A data set with a slice number per row, plus what produced it."""

    df: DataFrame
    keys: list[str]
    sliced: bool          # False when no key (or the whole scan) needed cutting


def _slice_target(n: int, parallelism: int, slice_rows: int | None, keyed: bool = True) -> int:
    """Rows per slice for a scan over ``n`` rows."""
    if slice_rows:
        target = slice_rows
    else:
        floor = MIN_SLICE_ROWS if keyed else MIN_GLOBAL_SLICE_ROWS
        target = min(MAX_SLICE_ROWS, max(floor, math.ceil(n / max(1, 2 * parallelism))))
    # Never more than MAX_SLICES slices in total: this bounds the carry table.
    return max(target, math.ceil(n / MAX_SLICES), 1)


def _position(x: Column, lo: Column, hi: Column, slices: Column) -> Column:
    # Monotone in x: equal-width cut of [lo, hi] into `slices` parts, in double
    # arithmetic so that wide ranges cannot overflow.
    width = hi.cast("double") - lo.cast("double") + F.lit(1.0)
    raw = F.floor((x.cast("double") - lo.cast("double")) * slices.cast("double") / width)
    return F.least(F.greatest(raw, F.lit(0)), slices - 1).cast("long")


# Each hot key is first split at QUANTILES - 1 approximate
# quantiles of the order column, so clustered order values still give slices of
# similar size; buckets are then merged or cut further to the slice count.
QUANTILES = 16
_PROBS = [i / QUANTILES for i in range(1, QUANTILES)]
# Rank error 1/200 of a key's rows is plenty for bucket edges and keeps the
# per-key sketch small even when a task sees many hot keys.
QUANTILE_ACCURACY = 200


def _bucket(x: Column, bounds: Column) -> Column:
    """Number of cut points <= x, for ``bounds`` = [lo, cut_1 .. cut_Q-1, hi].

    A balanced tree of comparisons (depth log2 Q) that stays in generated code.
    """
    def node(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x >= F.element_at(bounds, mid + 1), node(mid, hi)).otherwise(node(lo, mid - 1))
    return node(0, QUANTILES - 1)


def _quantile_position(x: Column, bounds: Column, slices: Column) -> Column:
    """Slice of x when its key is cut into ``slices`` parts: quantile buckets are
    merged (fewer slices than buckets) or each cut into equal-width parts."""
    b = _bucket(x, bounds)
    per_bucket = F.ceil(slices / F.lit(QUANTILES)).cast("long")
    merged = F.floor(b * F.least(slices, F.lit(QUANTILES)) / F.lit(QUANTILES)).cast("long")
    lower = F.element_at(bounds, b + 1)
    upper = F.element_at(bounds, b + 2)
    return merged * per_bucket + _position(x, lower, upper, per_bucket)


def assign_slices(df: DataFrame, keys: Sequence[str], slice_by: str | Column,
                  slice_rows: int | None = None) -> Slicing:
    """Number consecutive ranges of ``slice_by`` within each hot key.

    Keys with more than the target slice size are cut into ranges of their own
    ``slice_by`` values at approximate quantiles, so each slice holds about the
    target number of rows even when a key's values cluster (bursts); all other
    keys get slice 0.  Without keys the whole data set is cut into equal-width
    ranges.  Slice numbers rise with ``slice_by`` within a key.

    One small job reads the row count first (per key, with the largest key's
    count, for keyed scans).  When no key is larger than a slice, nothing is
    cut and the scan is a plain window.
    Callers chaining scans stage intermediate results (``materialize``), so
    this job never re-runs earlier scans.
    """
    keys = list(keys)
    x = _col(slice_by)
    if keys:
        # Per-key counts (a partial aggregate) give the total and the largest key.
        stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                 .agg(F.sum("_n").alias("n"), F.max("_n").alias("top")).first())
        n = int(stats["n"] or 0)
        target = _slice_target(n, parallelism(df.sparkSession), slice_rows, True)
        if int(stats["top"] or 0) <= target:
            return Slicing(df.withColumn(SLICE, F.lit(0).cast("long")), keys, False)
    else:
        stats = df.agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
        n = int(stats["n"] or 0)
        target = _slice_target(n, parallelism(df.sparkSession), slice_rows, False)
        if n <= target or stats["lo"] is None:
            return Slicing(df.withColumn(SLICE, F.lit(0).cast("long")), keys, False)
        # A key-less scan orders a whole table by an arrival id or a time,
        # which spread evenly; equal-width cuts need no extra pass.
        pos = _position(x, F.lit(stats["lo"]), F.lit(stats["hi"]), F.lit(math.ceil(n / target)))
        return Slicing(df.withColumn(SLICE, pos), keys, True)
    # Hot keys: at most n / target of them, which MAX_SLICES bounds, so the
    # broadcast side has a fixed size limit.  Quantiles are computed over the
    # hot keys' rows only.
    counts = (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_rill_n"), F.min(x).alias("_rill_lo"), F.max(x).alias("_rill_hi"))
              .where(F.col("_rill_n") > target))
    hot_rows = df.join(F.broadcast(counts.select(*keys)), keys, "left_semi")
    cuts = hot_rows.groupBy(*keys).agg(F.percentile_approx(x, _PROBS, QUANTILE_ACCURACY).alias("_rill_cuts"))
    hot = (counts.join(cuts, keys)
           .select(*keys, F.ceil(F.col("_rill_n") / F.lit(target)).cast("long").alias("_rill_k"),
                   F.concat(F.array("_rill_lo"), F.col("_rill_cuts"), F.array("_rill_hi")).alias("_rill_b")))
    joined = df.join(F.broadcast(hot), keys, "left")
    pos = F.when(F.col("_rill_k").isNull(), F.lit(0).cast("long")).otherwise(
        _quantile_position(x, F.col("_rill_b"), F.col("_rill_k")))
    out = joined.withColumn(SLICE, pos).drop("_rill_k", "_rill_b")
    return Slicing(out, keys, True)


def attach_carry(slicing: Slicing, summaries: dict[str, Column],
                 carries: dict[str, Callable[[Column, WindowSpec], Column]],
                 rows: DataFrame | None = None) -> DataFrame:
    """Join, to every row, the exclusive prefix of its earlier slices' summaries.

    ``summaries`` are aggregates over a whole slice; ``carries`` turn the
    summary column into the prefix over earlier slices of the same key.  The
    result has a column ``_c_<name>`` per entry (null in a key's first slice).
    ``rows`` are the sliced rows with further columns, if the result needs them.
    """
    df, keys = slicing.df, slicing.keys
    rows = df if rows is None else rows
    if not slicing.sliced:
        # No earlier slices: a typed null carry (types come from analysis only).
        types = df.agg(*[e.alias(f"_s_{k}") for k, e in summaries.items()]).schema
        out = rows
        for name in summaries:
            out = out.withColumn(f"_c_{name}", F.lit(None).cast(types[f"_s_{name}"].dataType))
        return out
    summary = df.groupBy(*keys, SLICE).agg(*[e.alias(f"_s_{k}") for k, e in summaries.items()])
    cw = (Window.partitionBy(*keys) if keys else Window).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, SLICE, *[carries[k](F.col(f"_s_{k}"), cw).alias(f"_c_{k}") for k in summaries])
    # No broadcast hint: a carried value can be a whole set.  The scan's window needs this partitioning anyway.
    return rows.join(carry, [*keys, SLICE], "left")


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 aggs: dict[str, Running], inclusive: bool = True,
                 slice_by: str | Column | None = None, slice_rows: int | None = None,
                 stage: bool = False) -> DataFrame:
    """Add one column per running aggregate, evaluated in ``order`` within ``keys``.

    ``inclusive`` counts the current row; otherwise only rows before it.  The
    first order column (or ``slice_by``) must be numeric; it decides slices.
    With ``stage``, a sliced result is written out and read back (see
    ``rill.session.materialize``) so that a following scan does not repeat it;
    a plain-window result needs no staging.
    """
    keys = list(keys)
    order_cols = [_col(o) for o in order]
    slicing = assign_slices(df, keys, slice_by if slice_by is not None else order_cols[0], slice_rows)
    order_struct = F.struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    w = Window.partitionBy(*keys, SLICE).orderBy(*order_cols)
    within = {}
    for name, agg in aggs.items():
        frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive and not agg.exclusive else -1)
        within[f"_v_{name}"] = agg.within(frame if agg.framed else w)
    # The carry joins after the windows, so no sort has to hold a carried set with every row.
    out = attach_carry(
        slicing,
        {k: a.summary(order_struct) for k, a in aggs.items()},
        {k: a.carry for k, a in aggs.items()},
        slicing.df.withColumns(within),
    )
    for name, agg in aggs.items():
        out = out.withColumn(name, agg.combine(F.col(f"_c_{name}"), F.col(f"_v_{name}")))
    out = out.drop(SLICE, *[f"_{part}_{k}" for k in aggs for part in "cv"])
    return materialize(out) if stage and slicing.sliced else out


def with_seen(df: DataFrame, order: str = "seq", time: str = "ts", name: str = "seen",
              inclusive: bool = False, slice_rows: int | None = None) -> DataFrame:
    """The largest ``time`` among rows earlier in ``order``, across all keys.

    With ``inclusive`` the current row counts too.  This is the batch form of an
    event-time watermark that advances after every record.
    """
    return ordered_scan(df, [], [order], {name: running_max(time)}, inclusive=inclusive,
                        slice_rows=slice_rows)
