"""Statistics generic in their group and value columns: IQR fences, equal-width
histograms, Gaussian kernel densities, least-squares power laws, exact and
approximate medians.

Each works per group with plain aggregates. Per-group parameters (min, max,
count, bandwidth) are one row per group and join back by broadcast; their size
is bounded by the number of groups, which callers keep small (two cohorts,
five series). Grids of fixed length (50 bins, 200 points) are generated with
``sequence``/``explode`` rather than collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscan.operators.ordering import positions

_SQRT_2PI = math.sqrt(2.0 * math.pi)
# Grid points whose kernels are summed in one pass over a value; more make the generated code slow.
_BLOCK = 25


def iqr_bounds(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Per group: n, q1, q3 (linear interpolation at p(n-1)) and the 1.5 IQR fences."""
    q = F.percentile(value_col, F.array(F.lit(0.25), F.lit(0.75)))
    stats = values.groupBy(*group_cols).agg(F.count(value_col).alias("weeks"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return stats.select(*group_cols, "weeks", q1.alias("q1"), q3.alias("q3"),
                        (q1 - (q3 - q1) * 1.5).alias("lower"), (q3 + (q3 - q1) * 1.5).alias("upper"))


def iqr_filter(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rows whose value lies inside its group's fences, ends included."""
    bounds = iqr_bounds(values, group_cols, value_col).select(*group_cols, "lower", "upper")
    return (values.join(F.broadcast(bounds), group_cols)
            .where(F.col(value_col).between(F.col("lower"), F.col("upper")))
            .drop("lower", "upper"))


def trailing_mean(df: DataFrame, group_cols: list[str], order_col: str, value_col: str,
                  out_col: str, window: int = 52, min_periods: int = 2) -> DataFrame:
    """Mean of the current and up to ``window - 1`` preceding rows per group;
    NULL while fewer than ``min_periods`` rows are available."""
    w = Window.partitionBy(*group_cols).orderBy(order_col).rowsBetween(-(window - 1), 0)
    return df.withColumn(out_col, F.when(F.count(value_col).over(w) >= min_periods,
                                         F.avg(value_col).over(w)))


def histogram(values: DataFrame, group_cols: list[str], value_col: str, bins: int = 50,
              degenerate_half_width: float = 0.5) -> DataFrame:
    """Equal-width bins from each group's min to max; the max falls in the last bin.

    When min equals max the range is widened by ``degenerate_half_width`` on
    each side and every value is in the bin after the middle. Empty bins are emitted.
    Output: group columns, ``bin`` (1..bins), ``lo``/``hi`` edges, ``count``,
    ``n`` and ``width`` of the group.
    """
    v = F.col(value_col)
    stats = (values.where(v.isNotNull()).groupBy(*group_cols)
             .agg(F.min(v).alias("_min"), F.max(v).alias("_max"), F.count(v).alias("n")))
    flat = F.col("_max") == F.col("_min")
    stats = stats.select(
        *group_cols, "n", flat.alias("_flat"),
        F.when(flat, F.col("_min") - degenerate_half_width).otherwise(F.col("_min")).alias("_lo"),
        F.when(flat, F.col("_max") + degenerate_half_width).otherwise(F.col("_max")).alias("_hi"))
    stats = stats.withColumn("width", (F.col("_hi") - F.col("_lo")) / bins)
    # Rounding could put a single value on either side of the middle.
    idx = F.when(F.col("_flat"), F.lit(bins // 2 + 1)).otherwise(
        F.floor((v - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))) + 1)
    counted = (values.where(v.isNotNull())
               .join(F.broadcast(stats.select(*group_cols, "_lo", "_hi", "_flat")), group_cols)
               .groupBy(*group_cols, F.least(idx, F.lit(bins)).cast("int").alias("bin"))
               .agg(F.count(F.lit(1)).alias("count")))
    spine = stats.select(*group_cols, "n", "width", "_lo",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counted, [*group_cols, "bin"], "left")
            .select(*group_cols, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * F.col("width")).alias("lo"),
                    (F.col("_lo") + F.col("bin") * F.col("width")).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "n", "width"))


def gaussian_kde(values: DataFrame, group_cols: list[str], value_col: str,
                 points: int = 200) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth on ``points`` even grid points per group.

    ``h = stddev_samp * n^(-1/5)``; groups with n < 2 or zero spread give no
    rows. Equal values are counted first. Each task then adds up the kernels of its
    values at a block of grid points at once, so it passes on few rows per group.
    Output: group columns, ``grid_index``, ``g`` (grid value), ``density``, ``n``.
    """
    counted = (values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, F.col(value_col).cast("double").alias("_x"))
               .agg(F.count(F.lit(1)).alias("_times")))
    v = F.col(value_col).cast("double")
    stats = (values.where(F.col(value_col).isNotNull()).groupBy(*group_cols)
             .agg(F.count(v).alias("n"), F.stddev_samp(v).alias("_s"),
                  F.min(v).alias("_a"), F.max(v).alias("_b"))
             .where((F.col("_a") < F.col("_b")) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
             .withColumn("_step", (F.col("_b") - F.col("_a")) / (points - 1)))
    # Distance from the block's first grid point and between grid points, in bandwidths.
    blocks = F.explode(F.sequence(F.lit(0), F.lit(points - 1), F.lit(_BLOCK))).alias("_from")
    scaled = counted.join(F.broadcast(stats.select(*group_cols, "_a", "_h", "_step")), group_cols).select(
        *group_cols, "_x", "_times", "_a", "_h", "_step", blocks).select(
        *group_cols, "_from", "_times", ((F.col("_a") + F.col("_from") * F.col("_step") - F.col("_x")) / F.col("_h")).alias("_z"),
        (F.col("_step") / F.col("_h")).alias("_d"))
    z = [F.col("_z") + F.col("_d") * i for i in range(_BLOCK)]
    sums = scaled.groupBy(*group_cols, "_from").agg(F.array(*[F.sum(F.col("_times") * F.exp(x * x * -0.5)) for x in z]).alias("_k"))
    sums = sums.select(*group_cols, "_from", F.posexplode("_k").alias("_i", "_k")).select(
        *group_cols, (F.col("_from") + F.col("_i")).alias("grid_index"), "_k").where(F.col("grid_index") < points)
    return (sums.join(F.broadcast(stats), group_cols)
            .select(*group_cols, "grid_index",
                    (F.col("_a") + F.col("grid_index") * F.col("_step")).alias("g"),
                    (F.col("_k") / (F.col("n") * F.col("_h") * _SQRT_2PI)).alias("density"),
                    "n"))


def power_law_fit(points: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Least squares of ln(y) on ln(x) over rows with x, y > 0.

    One row: ``points_used``, ``slope``, ``intercept`` (NULL with fewer than two
    points or a single distinct x).
    """
    usable = points.where((F.col(x_col) > 0) & (F.col(y_col) > 0))
    lx, ly = F.ln(F.col(x_col).cast("double")), F.ln(F.col(y_col).cast("double"))
    fit = usable.agg(F.count(F.lit(1)).alias("points_used"),
                     F.regr_slope(ly, lx).alias("_slope"),
                     F.regr_intercept(ly, lx).alias("_intercept"),
                     F.var_pop(lx).alias("_vx"))
    ok = (F.col("points_used") >= 2) & (F.col("_vx") > 0)
    return fit.select(F.col("points_used").cast("bigint"),
                      F.when(ok, F.col("_slope")).alias("slope"),
                      F.when(ok, F.col("_intercept")).alias("intercept"))


def exact_quantiles(values: DataFrame, group_cols: list[str], value_col: str,
                    probs: list[float]) -> DataFrame:
    """Exact quantiles with linear interpolation at p(n-1), per group.

    Values are first reduced to ``(value, frequency)`` pairs, then ordered
    across the cluster with running frequencies (:func:`positions`), so no
    task ever holds more than its own partition of distinct values. The
    order-statistic ranks of each quantile are located by a range test
    against the running frequencies. Output: group columns, ``p``, ``quantile``.
    """
    freq = (values.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_f")))
    ordered = positions(freq, [F.col(value_col)], group_cols=group_cols, weight_col="_f")
    totals = freq.groupBy(*group_cols).agg(F.sum("_f").alias("_n"))
    targets = totals.select(
        *group_cols, "_n",
        F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
    pos = F.col("p") * (F.col("_n") - 1)
    targets = targets.select(*group_cols, "p", F.floor(pos).cast("bigint").alias("_lo_rank"),
                             F.ceil(pos).cast("bigint").alias("_hi_rank"),
                             (pos - F.floor(pos)).alias("_frac"))
    # Row covering 0-based rank r: cumulative - _f <= r < cumulative.
    start = F.col("cumulative") - F.col("_f")

    def cover(rank_col: str) -> Column:
        return (start <= F.col(rank_col)) & (F.col(rank_col) < F.col("cumulative"))

    lo = (ordered.join(F.broadcast(targets), group_cols).where(cover("_lo_rank"))
          .select(*group_cols, "p", "_frac", F.col(value_col).cast("double").alias("_vlo")))
    hi = (ordered.join(F.broadcast(targets), group_cols).where(cover("_hi_rank"))
          .select(*group_cols, "p", F.col(value_col).cast("double").alias("_vhi")))
    return (lo.join(hi, [*group_cols, "p"])
            .select(*group_cols, "p",
                    (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac"))
                    .alias("quantile")))
