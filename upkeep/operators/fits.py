"""Maximum-likelihood Weibull fit of up-interval lengths per platform.

The shape k solves  sum(x^k ln x)/sum(x^k) - 1/k - mean(ln x) = 0.  Lengths are
scaled by their geometric mean g (y = x/g, mean ln y = 0), which leaves the
equation unchanged and keeps y^k in range.  Newton's method runs on the
driver over per-platform sums: every iteration is one partially aggregated
pass over the cached lengths that returns three numbers per platform.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .events import up_intervals

MAX_ITER = 60
TOL = 1e-11


def _sums(ly: DataFrame, ks: dict) -> dict:
    k = F.create_map(*[x for p, v in ks.items() for x in (F.lit(p), F.lit(float(v)))])
    w = F.exp(k[F.col("platform_id")] * F.col("ly"))
    rows = (
        ly.where(F.col("platform_id").isin(list(ks)))
        .groupBy("platform_id")
        .agg(
            F.sum(w).alias("b"),
            F.sum(w * F.col("ly")).alias("a"),
            F.sum(w * F.col("ly") * F.col("ly")).alias("c"),
        )
        .collect()
    )
    return {r["platform_id"]: (r["b"], r["a"], r["c"]) for r in rows}


def weibull_fit_uptime(events: DataFrame) -> DataFrame:
    """Per platform with two or more distinct positive lengths: n, shape, scale, mean log-likelihood."""
    spark = events.sparkSession
    x = up_intervals(events).select("platform_id", (F.col("end_s") - F.col("start_s")).alias("x"))
    x = x.where(F.col("x") > 0)
    stats = (
        x.groupBy("platform_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.log("x")).alias("mlx"),
            F.stddev_pop(F.log("x")).alias("slx"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
        )
        .where(F.col("lo") < F.col("hi"))
    )
    st = {r["platform_id"]: r for r in stats.collect()}
    schema = "platform_id int, intervals bigint, shape double, scale double, mean_log_likelihood double"
    if not st:
        return spark.createDataFrame([], schema)
    mlx_map = F.create_map(*[v for p, r in st.items() for v in (F.lit(p), F.lit(r["mlx"]))])
    ly = x.select("platform_id", (F.log("x") - mlx_map[F.col("platform_id")]).alias("ly"))
    ly = ly.where(F.col("ly").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        k = {p: (1.2825 / r["slx"] if r["slx"] > 0 else 1.0) for p, r in st.items()}
        lo = {p: 0.0 for p in st}
        hi = {p: math.inf for p in st}
        active = dict(k)
        final = {}
        for _ in range(MAX_ITER):
            if not active:
                break
            sums = _sums(ly, active)
            nxt = {}
            for p, kp in active.items():
                b, a, c = sums[p]
                g = a / b - 1.0 / kp
                dg = c / b - (a / b) ** 2 + 1.0 / (kp * kp)
                if g > 0:
                    hi[p] = min(hi[p], kp)
                else:
                    lo[p] = max(lo[p], kp)
                step = kp - g / dg if dg > 0 else math.nan
                if not (lo[p] < step < hi[p]) or math.isnan(step):
                    step = (lo[p] + hi[p]) / 2 if math.isfinite(hi[p]) else kp * 2
                final[p] = (kp, b)
                if abs(step - kp) <= TOL * kp:
                    final[p] = (step, None)
                else:
                    nxt[p] = step
            active = nxt
        if active:
            raise RuntimeError(f"no converged fit after {MAX_ITER} steps for platforms {sorted(active)}")
        pending = {p: kp for p, (kp, b) in final.items() if b is None}
        sums = _sums(ly, pending) if pending else {}
        rows = []
        for p, r in st.items():
            kp = final[p][0]
            b = sums[p][0] if p in sums else final[p][1]
            n = r["n"]
            log_scale = r["mlx"] + math.log(b / n) / kp
            mll = math.log(kp) - log_scale + (kp - 1) * (r["mlx"] - log_scale) - 1.0
            rows.append((int(p), int(n), float(kp), float(math.exp(log_scale)), float(mll)))
    finally:
        ly.unpersist()
    return spark.createDataFrame(rows, schema)
