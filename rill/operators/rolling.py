"""Rolling per-key aggregates: one output row per input row, in arrival order.

"So far" means rows of the same key with order up to and including the
current one.  All operators run on ``ordered_scan``, so a hot key is cut into
slices and never held by one task.  Null values are ignored by the aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.operators.scan import (SLICE, assign_slices, attach_carry, ordered_scan, previous_value,
                                 running_count, running_distinct, running_first, running_max,
                                 running_min, running_sum)


def _col(expr: str | Column) -> Column:
    return F.col(expr) if isinstance(expr, str) else expr


def rolling_with_first(df: DataFrame, key: str, value: str, seq: str, how: str,
                       keep: Sequence[str] = ("ts",), slice_rows: int | None = None) -> DataFrame:
    """Rolling ``sum``, ``max`` or ``min`` of ``value`` per key, while the ``keep``
    fields carry the key's first row (smallest ``seq``)."""
    running = {"sum": running_sum, "max": running_max, "min": running_min}[how]
    aggs = {f"_first_{k}": running_first(k) for k in keep}
    aggs["_value"] = running(value)
    out = ordered_scan(df, [key], [seq], aggs, slice_rows=slice_rows)
    for k in keep:
        out = out.withColumn(k, F.col(f"_first_{k}")).drop(f"_first_{k}")
    result = F.col("_value").cast("bigint") if how == "sum" else F.col("_value")
    return out.withColumn(value, result).drop("_value")


def rolling_extreme_row(df: DataFrame, key: str, value: str, seq: str, fields: Sequence[str],
                        largest: bool, latest_tie: bool, slice_rows: int | None = None) -> DataFrame:
    """The whole row with the largest (or smallest) value so far per key.

    Ties go to the latest or the earliest row by ``seq``.  Adds ``best_<field>``
    columns; all are null while no non-null value has arrived.
    """
    tie = F.col(seq) if latest_tie == largest else -F.col(seq)
    packed = F.when(_col(value).isNotNull(),
                    F.struct(_col(value).alias("_v"), tie.alias("_t"),
                             *[F.col(f).alias(f) for f in fields]))
    agg = running_max(packed) if largest else running_min(packed)
    out = ordered_scan(df, [key], [seq], {"_best": agg}, slice_rows=slice_rows)
    for f in fields:
        out = out.withColumn(f"best_{f}", F.col("_best")[f])
    return out.drop("_best")


def keyed_running_sum(df: DataFrame, key: str, value: str, seq: str, name: str,
                      slice_rows: int | None = None) -> DataFrame:
    """Running sum per key, reported with the current row's other fields."""
    out = ordered_scan(df, [key], [seq], {name: running_sum(value)}, slice_rows=slice_rows)
    return out.withColumn(name, F.col(name).cast("bigint"))


def running_average(df: DataFrame, key: str, value: str, seq: str, name: str,
                    slice_rows: int | None = None) -> DataFrame:
    """Mean of non-null values so far per key, as a double."""
    out = ordered_scan(df, [key], [seq],
                       {"_s": running_sum(value), "_n": running_count(_col(value).isNotNull())},
                       slice_rows=slice_rows)
    return (out.withColumn(name, F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")))
            .drop("_s", "_n"))


def running_distinct_values(df: DataFrame, key: str, value: str, seq: str, name: str,
                            slice_rows: int | None = None) -> DataFrame:
    """Ascending distinct non-null values so far per key."""
    return ordered_scan(df, [key], [seq], {name: running_distinct(value)}, slice_rows=slice_rows)


def consecutive_above(df: DataFrame, key: str, value: str, seq: str, threshold: int,
                      slice_rows: int | None = None) -> DataFrame:
    """Rows whose own and previous value (same key, next smaller seq) both exceed
    ``threshold``; adds ``prev_<value>``."""
    prev = f"prev_{value}"
    out = ordered_scan(df, [key], [seq], {prev: previous_value(value)}, slice_rows=slice_rows)
    return out.where((F.col(prev) > threshold) & (F.col(value) > threshold))


def running_top_k3(df: DataFrame, key: str, value: str, seq: str, name: str,
                   slice_rows: int | None = None) -> DataFrame:
    """The three largest non-null values so far per key, largest first, repeats kept.

    Inside a slice the i-th largest value is a running maximum of
    ``least(v, (i-1)-th largest before this row)``, so three chained running
    maxima give the top three in linear time.  Across slices the top three of
    earlier slices are merged in as a carry.
    """
    v = _col(value)
    slicing = assign_slices(df, [key], seq, slice_rows)
    w = Window.partitionBy(key, SLICE).orderBy(seq)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    s = slicing.df.withColumn("_m1", F.max(v).over(run))
    s = s.withColumn("_p1", F.lag("_m1").over(w))
    s = s.withColumn("_m2", F.max(F.when(v.isNotNull() & F.col("_p1").isNotNull(),
                                         F.least(v, F.col("_p1")))).over(run))
    s = s.withColumn("_p2", F.lag("_m2").over(w))
    s = s.withColumn("_m3", F.max(F.when(v.isNotNull() & F.col("_p2").isNotNull(),
                                         F.least(v, F.col("_p2")))).over(run))
    local = F.array("_m1", "_m2", "_m3")
    slicing.df = s.withColumn("_local", local)
    with_carry = attach_carry(
        slicing,
        {"top": F.max_by(F.col("_local"), F.col(seq))},
        {"top": lambda c, cw: _top3(F.flatten(F.collect_list(c).over(cw)))},
    )
    merged = F.when(F.col("_c_top").isNull(), _top3(F.col("_local"))).otherwise(
        _top3(F.concat(F.col("_c_top"), F.col("_local"))))
    return (with_carry.withColumn(name, merged)
            .drop("_m1", "_p1", "_m2", "_p2", "_m3", "_local", "_c_top", SLICE))


def _top3(values: Column) -> Column:
    return F.slice(F.filter(F.sort_array(values, asc=False), lambda x: x.isNotNull()), 1, 3)


def number_rows(df: DataFrame, key: str, seq: str, name: str = "rn",
                slice_rows: int | None = None) -> DataFrame:
    """Per-key row number 1, 2, 3, ... in ``seq`` order."""
    out = ordered_scan(df, [key], [seq], {name: running_count()}, slice_rows=slice_rows)
    return out.withColumn(name, F.col(name).cast("bigint"))


def count_windows_tumbling(df: DataFrame, key: str, seq: str, size: int, fields: Sequence[str],
                           name: str = "win_no", slice_rows: int | None = None) -> DataFrame:
    """Consecutive groups of ``size`` rows per key; an incomplete last group is dropped.

    Adds ``<field>s`` arrays in ``seq`` order for every field, ``seq`` first.
    """
    numbered = number_rows(df, key, seq, "_rn", slice_rows)
    packed = F.struct(F.col(seq).alias("_o"), *[F.col(f).alias(f) for f in fields])
    groups = (numbered.groupBy(key, ((F.col("_rn") - 1) / size).cast("bigint").alias("_g"))
              .agg(F.array_sort(F.collect_list(packed)).alias("_rows"))
              .where(F.size("_rows") == size))
    return groups.select(key, (F.col("_g") + 1).alias(name),
                         *[F.col("_rows")[f].alias(f"{f}s") for f in fields])


def count_windows_sliding(df: DataFrame, key: str, seq: str, size: int, slide: int,
                          fields: Sequence[str], slice_rows: int | None = None) -> DataFrame:
    """On every ``slide``-th row of a key, the last up to ``size`` rows.

    Each row is copied to the (at most ``size``) firings whose window holds it,
    then grouped by firing; no window function over a whole key is needed.
    """
    numbered = number_rows(df, key, seq, "_rn", slice_rows)
    rn = F.col("_rn")
    firings = F.filter(F.sequence(rn, rn + F.lit(size - 1)), lambda n: F.pmod(n, F.lit(slide)) == 0)
    packed = F.struct(F.col(seq).alias("_o"), rn.alias("_n"), *[F.col(f).alias(f) for f in fields])
    exploded = numbered.select(key, packed.alias("_row"), F.explode(firings).alias("_fire"))
    groups = (exploded.groupBy(key, "_fire")
              .agg(F.array_sort(F.collect_list("_row")).alias("_rows"),
                   F.max(F.col("_row._n")).alias("_last")))
    fired = groups.where(F.col("_last") == F.col("_fire"))
    return fired.select(key, F.element_at(F.col("_rows"), -1)["_o"].alias(f"fire_{seq}"),
                        *[F.col("_rows")[f].alias(f"{f}s") for f in fields])


def rolling_reduce_with(df: DataFrame, key: str, seq: str, fields: Sequence[str], fn, schema: str,
                        slice_rows: int | None = None) -> DataFrame:
    """Rolling reduction per key with a user-supplied reducer ``fn(acc, row) -> acc``.

    ``acc`` and ``row`` are dicts of ``fields``; the first row of a key passes
    unchanged.  ``fn`` must be associative, which lets a hot key be reduced in
    slices: each slice is folded on its own (pandas, one call per slice), the
    slices' final values are folded into a carry per key, and the carry is
    applied to the rows of later slices.  ``schema`` is the DDL of the output:
    ``key``, ``seq`` and ``fields``.
    """
    import pandas as pd

    from rill.session import ship_package

    slicing = assign_slices(df.select(key, seq, *fields), [key], seq, slice_rows)
    sliced = slicing.df

    def fold_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(seq)
        acc, out = None, []
        for rec in pdf[list(fields)].to_dict(orient="records"):
            acc = rec if acc is None else fn(acc, rec)
            out.append(acc)
        res = pd.DataFrame(out, columns=list(fields))
        res.insert(0, seq, pdf[seq].to_numpy())
        res.insert(0, key, pdf[key].to_numpy())
        res[SLICE] = pdf[SLICE].to_numpy()
        return res

    local_schema = f"{schema}, {SLICE} long"
    ship_package(df.sparkSession)
    local = sliced.groupBy(key, SLICE).applyInPandas(fold_slice, local_schema)
    if not slicing.sliced:
        return local.drop(SLICE)
    last = local.groupBy(key, SLICE).agg(F.max_by(F.struct(*fields), F.col(seq)).alias("_last"))
    ends = last.select(key, SLICE, *[F.col(f"_last.{f}").alias(f) for f in fields])

    def carry_of(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(SLICE)
        acc, rows = None, []
        for slice_no, rec in zip(pdf[SLICE], pdf[list(fields)].to_dict(orient="records")):
            if acc is not None:
                rows.append({key: pdf[key].iloc[0], SLICE: slice_no, **acc})
            acc = rec if acc is None else fn(acc, rec)
        return pd.DataFrame(rows, columns=[key, SLICE, *fields])

    carries = ends.groupBy(key).applyInPandas(carry_of, f"{key} string, {SLICE} long, " + schema.split(",", 2)[2])
    carried = carries.select(key, SLICE, F.struct(*fields).alias("_carry"))
    joined = local.join(F.broadcast(carried), [key, SLICE], "left")

    def apply_carry(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[[key, seq, *fields]].copy()
        for i, c in enumerate(pdf["_carry"]):
            if c is not None and not (isinstance(c, float) and pd.isna(c)):
                acc = fn(dict(c), {f: pdf[f].iloc[i] for f in fields})
                for f in fields:
                    out.at[out.index[i], f] = acc[f]
        return out

    return joined.groupBy(key, SLICE).applyInPandas(apply_carry, schema)
