"""Exact, linearly interpolated quantiles computed without one big buffer.

Spark's ``percentile`` keeps every distinct value of a group in one buffer and
``percentile_approx`` is approximate.  Scalers and imputers need the exact
interpolated quantile (the mean of the two middle values for an even count), so
this module selects order statistics in two aggregation passes:

1. per group: the count ``n`` and an approximate bracket ``[a, b]`` around each
   requested quantile (``percentile_approx`` at ``p -/+ 3/accuracy``);
2. per group and quantile: values below ``a`` and above ``b`` collapse into one
   counted marker row each, values inside the bracket are counted per distinct
   value.  A window over that small table finds the exact order statistics.

Only the bracket (a rank window of about ``6 n / accuracy`` values) reaches a
single task.  Each bracket is verified against the exact counts; a bracket that
fails verification is widened to the whole group, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000
_BROADCAST_GROUP_LIMIT = 20_000
# Groups up to this many values use Spark's exact ``percentile`` in one pass;
# its buffer holds at most that many distinct values per group.
SINGLE_BUFFER_LIMIT = 1_000_000


def _bracket_table(stats: DataFrame, keys: list[str], probs: Sequence[float], wide: bool) -> DataFrame:
    """One row per (group, quantile) with the positions and bracket bounds."""
    rows = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        if wide:
            a = F.lit(None).cast("double")
            b = F.lit(None).cast("double")
        else:
            a = F.col("_approx")[2 * i]
            b = F.col("_approx")[2 * i + 1]
        rows.append(
            F.struct(
                F.lit(i).alias("_pidx"),
                F.lit(float(p)).alias("_p"),
                F.floor(pos).cast("long").alias("_lo"),
                F.ceil(pos).cast("long").alias("_hi"),
                (pos - F.floor(pos)).alias("_frac"),
                a.alias("_a"),
                b.alias("_b"),
            )
        )
    return stats.select(*keys, "_n", F.explode(F.array(*rows)).alias("_q")).select(*keys, "_n", "_q.*")


def _select(base: DataFrame, brackets: DataFrame, keys: list[str], value: str, small: bool) -> DataFrame:
    """Order statistics at ``_lo`` and ``_hi`` for every bracket row."""
    br = F.broadcast(brackets) if small else brackets
    j = base.join(br, on=keys, how="inner")
    v = F.col(value)
    below = F.col("_a").isNotNull() & (v < F.col("_a"))
    above = F.col("_b").isNotNull() & (v > F.col("_b"))
    # marker 0: below the bracket, 1: inside (keeps the value), 2: above
    j = j.select(
        *keys,
        "_pidx", "_p", "_n", "_lo", "_hi", "_frac",
        F.when(below, F.lit(0)).when(above, F.lit(2)).otherwise(F.lit(1)).alias("_m"),
        F.when(below | above, F.lit(None).cast("double")).otherwise(v.cast("double")).alias("_v"),
    )
    grp = keys + ["_pidx", "_p", "_n", "_lo", "_hi", "_frac"]
    counted = j.groupBy(*grp, "_m", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys, "_pidx").orderBy("_m", "_v")
    counted = counted.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    counted = counted.withColumn("_start", F.col("_cum") - F.col("_c"))
    lo_hit = (F.col("_start") <= F.col("_lo")) & (F.col("_lo") < F.col("_cum"))
    hi_hit = (F.col("_start") <= F.col("_hi")) & (F.col("_hi") < F.col("_cum"))
    res = counted.groupBy(*grp).agg(
        F.max(F.when(lo_hit, F.col("_m"))).alias("_mlo"),
        F.max(F.when(lo_hit, F.col("_v"))).alias("_xlo"),
        F.max(F.when(hi_hit, F.col("_m"))).alias("_mhi"),
        F.max(F.when(hi_hit, F.col("_v"))).alias("_xhi"),
    )
    ok = (F.col("_mlo") == 1) & (F.col("_mhi") == 1)
    return res.withColumn("_ok", ok)


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group and requested probability:
    ``keys..., quantile_index, prob, n, quantile``.  NULL values are ignored;
    a group with no values does not appear.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    drop_key = not keys
    if drop_key:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    base = df.select(*keys, F.col(value).cast("double").alias(value)).where(F.col(value).isNotNull())
    sizes = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    top = sizes.agg(F.max("_n").alias("m"), F.count(F.lit(1)).alias("g")).collect()[0]
    if top["m"] is None:
        return _empty_result(spark_df=df, keys=keys, drop_key=drop_key)
    if top["m"] <= SINGLE_BUFFER_LIMIT:
        exact = base.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile(value, F.array(*[F.lit(p) for p in probs])).alias("_q")
        )
        out = exact.select(
            *keys,
            F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("prob"), F.col("_q").alias("quantile"))),
            "n",
        ).select(*keys, F.col("pos").alias("quantile_index"), F.col("col.prob").alias("prob"), "n",
                 F.col("col.quantile").alias("quantile"))
        return out.drop("_all") if drop_key else out
    eps = 3.0 / accuracy
    approx_probs = []
    for p in probs:
        approx_probs += [max(0.0, p - eps), min(1.0, p + eps)]
    agg = [F.count(F.lit(1)).alias("_n"),
           F.percentile_approx(value, approx_probs, accuracy).alias("_approx")]
    stats = base.groupBy(*keys).agg(*agg)
    stats = stats.where(F.col("_n") > 0).cache()
    n_groups = stats.count()
    small = n_groups <= _BROADCAST_GROUP_LIMIT
    first = _select(base, _bracket_table(stats, keys, probs, wide=False), keys, value, small).cache()
    failed = first.where(~F.col("_ok")).select(*keys).distinct()
    n_failed = failed.count()
    result = first.where(F.col("_ok"))
    if n_failed:
        retry_stats = stats.join(F.broadcast(failed) if small else failed, on=keys, how="inner")
        retry = _select(base, _bracket_table(retry_stats, keys, probs, wide=True), keys, value, small)
        result = result.unionByName(retry)
    q = F.col("_xlo") + (F.col("_xhi") - F.col("_xlo")) * F.col("_frac")
    out = result.select(
        *keys,
        F.col("_pidx").alias("quantile_index"),
        F.col("_p").alias("prob"),
        F.col("_n").alias("n"),
        F.when(F.col("_frac") == 0, F.col("_xlo")).otherwise(q).alias("quantile"),
    )
    return out.drop("_all") if drop_key else out


def _empty_result(spark_df: DataFrame, keys: list[str], drop_key: bool) -> DataFrame:
    out = spark_df.select(*keys).limit(0).select(
        *keys,
        F.lit(0).alias("quantile_index"),
        F.lit(0.0).alias("prob"),
        F.lit(0).cast("long").alias("n"),
        F.lit(None).cast("double").alias("quantile"),
    )
    return out.drop("_all") if drop_key else out


def column_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of several columns, returned to the driver.

    Only ``len(cols) * len(probs)`` numbers are collected.  A column with no
    present value maps to a list of ``None``.
    """
    cols = list(cols)
    if not cols:
        return {}
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("_name"), F.col(c).cast("double").alias("_value")) for c in cols])
        ).alias("_kv")
    ).select("_kv._name", "_kv._value")
    res = grouped_quantiles(long, ["_name"], "_value", probs, accuracy).collect()
    out: dict[str, list[float | None]] = {c: [None] * len(probs) for c in cols}
    for r in res:
        out[r["_name"]][r["quantile_index"]] = r["quantile"]
    return out


def column_medians(df: DataFrame, cols: Sequence[str], accuracy: int = DEFAULT_ACCURACY) -> dict[str, float]:
    """Exact interpolated median per column; 0.0 for a column with no values."""
    q = column_quantiles(df, cols, [0.5], accuracy)
    return {c: (0.0 if v[0] is None or (isinstance(v[0], float) and math.isnan(v[0])) else float(v[0]))
            for c, v in q.items()}


def approx_column_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """One-pass approximate quantiles per column (rank error at most 1/accuracy).

    The large-table setting: a single aggregation with a bounded sketch per
    column.  Returns ``Feature, n, q_0, q_1, ...``.
    """
    cols = list(cols)
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("_value")) for c in cols])
        ).alias("_kv")
    ).select("_kv.Feature", "_kv._value").where(F.col("_value").isNotNull())
    agg = long.groupBy("Feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_value", [float(p) for p in probs], accuracy).alias("_q"),
    )
    return agg.select("Feature", "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])
