"""Platform-level rollups, rankings, histograms and calendar profiles of uptime.

Per-platform orderings over machines never use a window over a whole
platform: top-k runs in two phases over salted sub-groups, and ranks and exact
quantiles are chunked running counts (:mod:`upkeep.operators.scan`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import SECONDS_PER_DAY, epoch_seconds, month_of, utc_day
from ..functions.tokens import strip_ws
from .events import event_dedup, up_intervals
from .intervals import availability_ratio, day_pieces, merged_intervals
from .profile import MIN_AVG_S, MIN_DAYS, machine_profile, qualifies
from .scan import Running, running

TOP_SALT = 64


def duration() -> Column:
    return F.col("end_s") - F.col("start_s")


def uptime_by_platform(events: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per platform: machines with uptime, up intervals and total uptime, zeros included."""
    up = up_intervals(events)
    agg = up.groupBy("platform_id").agg(
        F.count_distinct("node_id").alias("machines"),
        F.count(F.lit(1)).alias("up_intervals"),
        F.sum(duration()).alias("total_uptime_s"),
    )
    ids = platforms.select("platform_id").unionByName(events.select("platform_id")).distinct()
    names = platforms.select("platform_id", "platform_name")
    out = ids.join(names, "platform_id", "left").join(agg, "platform_id", "left")
    return out.select(
        "platform_id",
        "platform_name",
        F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
        F.coalesce("up_intervals", F.lit(0)).cast("long").alias("up_intervals"),
        F.coalesce("total_uptime_s", F.lit(0.0)).alias("total_uptime_s"),
    )


def uptime_survival_curve(events: DataFrame, platforms: DataFrame) -> DataFrame:
    """Per platform and length, the chance that an up interval lasts longer (Kaplan-Meier estimate).

    Intervals still open count as at risk up to the end of their platform's
    trace; open intervals that start later, or whose platform is unknown, are
    left out.  One row per length in whole seconds at which an interval ended.
    """
    ended = up_intervals(events).select("platform_id", duration().cast("long").alias("length_s"), F.lit(1).alias("ended"))
    ends = platforms.select("platform_id", epoch_seconds("trace_ended_at").alias("_end"))
    still_up = event_dedup(events.where((F.col("event_type") == 1) & F.col("end_s").isNull())).join(F.broadcast(ends), "platform_id")
    still_up = still_up.where(F.col("start_s") <= F.col("_end")).select(
        "platform_id", (F.col("_end") - F.col("start_s")).cast("long").alias("length_s"), F.lit(0).alias("ended")
    )
    lengths = ended.unionByName(still_up).groupBy("platform_id", "length_s")
    lengths = lengths.agg(F.sum("ended").alias("ended"), F.count(F.lit(1)).alias("_all"))
    lengths = lengths.withColumn("_chunk", F.floor(F.col("length_s") / SECONDS_PER_DAY))

    upto = running(lengths, ["platform_id"], "_chunk", ["length_s"], [Running("_upto", "sum", "_all")])
    totals = lengths.groupBy("platform_id").agg(F.sum("_all").alias("_total"))
    risk = upto.where("ended > 0").join(totals, "platform_id")
    risk = risk.withColumn("at_risk", F.col("_total") - F.col("_upto") + F.col("_all"))
    # The product over lengths is a running sum of logarithms; it is 0 once no interval is left.
    risk = risk.withColumn("_log", F.coalesce(F.log1p(-F.col("ended") / F.col("at_risk")), F.lit(0.0)))
    found = running(risk, ["platform_id"], "_chunk", ["length_s"], [Running("_logs", "sum", "_log")])
    survival = F.when(F.col("ended") == F.col("at_risk"), 0.0).otherwise(F.exp("_logs"))
    return found.select("platform_id", "length_s", "ended", "at_risk", survival.alias("survival"))


def normalized_os(os: Column) -> Column:
    o = F.lower(strip_ws(os))
    return F.when(o != "", o)


def uptime_rollup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Uptime rolled up over (platform, os, month) with subtotals and a grand total."""
    up = up_intervals(events).select("node_id", "platform_id", "start_s", "end_s")
    os = catalog.select("node_id", normalized_os(F.col("os")).alias("os"))
    df = up.join(os, "node_id", "left").withColumn("month", month_of("start_s"))
    agg = df.rollup("platform_id", "os", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("intervals"),
        F.sum(duration()).alias("total_uptime_s"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return agg.select(
        level.cast("int").alias("level"), "platform_id", "os", "month", "intervals", "total_uptime_s"
    )


def uptime_per_platform_node(events: DataFrame) -> DataFrame:
    return (
        up_intervals(events)
        .groupBy("platform_id", "node_id")
        .agg(F.sum(duration()).alias("total_uptime_s"))
    )


def top_machines_by_uptime(events: DataFrame, k: int = 10) -> DataFrame:
    """Per platform, the ``k`` machines with the most uptime (ties to the lower node_id).

    Phase one keeps the top ``k`` of each (platform, salt) sub-group, phase two
    ranks at most ``TOP_SALT * k`` candidates per platform.
    """
    totals = uptime_per_platform_node(events)
    order = [F.col("total_uptime_s").desc(), F.col("node_id").asc()]
    salted = totals.withColumn("_salt", F.pmod(F.xxhash64("node_id"), F.lit(TOP_SALT)))
    w1 = Window.partitionBy("platform_id", "_salt").orderBy(*order)
    cand = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy("platform_id").orderBy(*order)
    top = cand.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= k)
    return top.select("platform_id", F.col("rank").cast("int"), "node_id", "total_uptime_s")


def _desc_chunk(x: Column) -> Column:
    """A bucket that does not decrease as ``x`` (>= 0) decreases."""
    return -F.floor(F.log2(F.lit(1.0) + F.greatest(x, F.lit(0.0))) * 8)


def uptime_rank_within_platform(events: DataFrame) -> DataFrame:
    """Every machine's uptime rank (ties share, gaps follow) and percent rank in its platform."""
    totals = uptime_per_platform_node(events)
    ties = totals.groupBy("platform_id", "total_uptime_s").agg(F.count(F.lit(1)).alias("_c"))
    ties = ties.withColumn("_chunk", _desc_chunk(F.col("total_uptime_s"))).withColumn(
        "_neg", -F.col("total_uptime_s")
    )
    ranked = running(
        ties, ["platform_id"], "_chunk", ["_neg"], [Running("_larger", "sum", "_c", exclusive=True)]
    )
    ranked = ranked.select(
        "platform_id",
        "total_uptime_s",
        (F.coalesce("_larger", F.lit(0)) + 1).cast("int").alias("uptime_rank"),
    )
    n = totals.groupBy("platform_id").agg(F.count(F.lit(1)).alias("_n"))
    out = totals.join(ranked, ["platform_id", "total_uptime_s"]).join(n, "platform_id")
    pr = F.when(F.col("_n") > 1, (F.col("uptime_rank") - 1) / (F.col("_n") - 1)).otherwise(0.0)
    return out.select(
        "platform_id", "node_id", "total_uptime_s", "uptime_rank", pr.cast("double").alias("percent_rank")
    )


def power_of_two_bin(d: Column) -> Column:
    """floor(log2(d)) for d >= 1, exact at powers of two; 0 below 1."""
    guess = F.floor(F.log2(d)).cast("int")
    fixed = (
        F.when(F.pow(F.lit(2.0), guess + 1) <= d, guess + 1)
        .when(F.pow(F.lit(2.0), guess) > d, guess - 1)
        .otherwise(guess)
    )
    return F.when(d >= 1, fixed).otherwise(F.lit(0)).cast("int")


def closed_intervals(events: DataFrame) -> DataFrame:
    """Deduplicated events with type, start and end present and end >= start."""
    ev = event_dedup(events)
    return ev.where(
        F.col("event_type").isNotNull()
        & F.col("end_s").isNotNull()
        & (F.col("end_s") >= F.col("start_s"))
    )


def interval_length_histogram(events: DataFrame) -> DataFrame:
    """Up and down interval lengths per platform in powers-of-two bins."""
    ev = closed_intervals(events).withColumn("d", duration())
    return ev.groupBy("platform_id", "event_type", power_of_two_bin(F.col("d")).alias("bin")).agg(
        F.count(F.lit(1)).alias("intervals"), F.sum("d").alias("total_s")
    )


def monthly_active_machines(events: DataFrame) -> DataFrame:
    """Distinct machines (exact) and up intervals per platform and start month."""
    up = up_intervals(events).withColumn("month", month_of("start_s"))
    return up.groupBy("platform_id", "month").agg(
        F.count_distinct("node_id").alias("machines"), F.count(F.lit(1)).alias("intervals")
    )


def end_reason_summary(events: DataFrame) -> DataFrame:
    """Why up intervals ended, per platform, reasons normalized for case and padding."""
    r = F.lower(strip_ws(F.col("end_reason")))
    up = up_intervals(events).withColumn("reason", F.when(r != "", r))
    return up.groupBy("platform_id", "reason").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum(duration()).alias("total_uptime_s")
    )


def correlated_failure_bursts(events: DataFrame, min_machines: int = 3, window_s: int = 300) -> DataFrame:
    """Windows of ``window_s`` seconds in which at least ``min_machines`` machines of a platform failed."""
    up = up_intervals(events)
    k = F.floor(F.col("end_s") / window_s).cast("long")
    agg = up.groupBy("platform_id", (k * window_s).alias("window_start_s")).agg(
        F.count_distinct("node_id").alias("machines"), F.count(F.lit(1)).alias("failures")
    )
    return agg.where(F.col("machines") >= min_machines)


def qualified_machines_by_platform(events: DataFrame, min_days=MIN_DAYS, min_avg_s=MIN_AVG_S) -> DataFrame:
    """The availability thresholds over typed events: per platform, machines that qualify."""
    ev = event_dedup(
        events.where((F.col("event_type") == 1) & F.col("start_s").isNotNull() & F.col("end_s").isNotNull())
    )
    prof = machine_profile(ev.select("platform_id", "node_id", "start_s", "end_s"), ["platform_id", "node_id"])
    ok = qualifies(min_days, min_avg_s)
    return prof.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("machines"),
        F.count_if(ok).alias("qualified"),
        F.count_if(~ok).alias("rejected"),
    )


def platform_merged(events: DataFrame) -> DataFrame:
    """Merged up intervals per (platform_id, node_id)."""
    up = up_intervals(events, dedup=False)
    return merged_intervals(up, keys=("platform_id", "node_id"))


QUANTILES = ((1, 10, "p10"), (5, 10, "p50"), (9, 10, "p90"))


def platform_availability_quantiles(events: DataFrame) -> DataFrame:
    """Exact 10th, 50th and 90th percentiles of machine availability per platform.

    The q-quantile is the ceil(q * n)-th smallest value.  Positions come from a
    chunked running count over availability buckets, never from one sort of a
    whole platform.
    """
    ratio = availability_ratio(platform_merged(events), keys=("platform_id", "node_id"))
    vals = ratio.where(F.col("availability").isNotNull()).select(
        "platform_id", "node_id", "availability"
    )
    vals = vals.withColumn("_chunk", F.floor(F.col("availability") * 1024)).withColumn("_one", F.lit(1))
    pos = running(
        vals, ["platform_id"], "_chunk", ["availability", "node_id"], [Running("pos", "sum", "_one")]
    )
    n = vals.groupBy("platform_id").agg(F.count(F.lit(1)).alias("machines"))
    wanted = {
        name: F.greatest(((F.col("machines") * num + den - 1) / den).cast("long"), F.lit(1)) for num, den, name in QUANTILES
    }
    picked = pos.join(n, "platform_id").where(F.col("pos").isin(*wanted.values()))
    return picked.groupBy("platform_id", "machines").agg(
        *[F.max(F.when(F.col("pos") == at, F.col("availability"))).alias(name) for name, at in wanted.items()]
    )


def capacity_availability(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per platform and day: machines up, core-seconds available and uptime of unknown size."""
    per_node_day = day_pieces(platform_merged(events), keys=("platform_id", "node_id"))
    per_node_day = per_node_day.groupBy("platform_id", "node_id", "day").agg(
        F.sum(F.col("piece_end_s") - F.col("piece_start_s")).alias("uptime_s")
    )
    cores = catalog.select("node_id", "cores")
    j = per_node_day.join(cores, "node_id", "left")
    known = F.col("cores").isNotNull()
    return j.groupBy("platform_id", "day").agg(
        F.count(F.lit(1)).alias("machines"),
        F.coalesce(F.sum(F.when(known, F.col("uptime_s") * F.col("cores"))), F.lit(0.0)).alias(
            "core_seconds"
        ),
        F.coalesce(F.sum(F.when(~known, F.col("uptime_s"))), F.lit(0.0)).alias("unknown_uptime_s"),
    )


def _week_index(seconds: Column) -> Column:
    """Monday-based week number: 1970-01-05 (a Monday) starts week 1."""
    return F.floor((F.floor(seconds / SECONDS_PER_DAY) + 3) / 7).cast("long")


def weekly_availability_trend(events: DataFrame) -> DataFrame:
    """Per platform and Monday-based UTC week: merged uptime, machines up, change from last week."""
    merged = platform_merged(events)
    weeks = F.sequence(_week_index(F.col("merged_start_s")), _week_index(F.col("merged_end_s")))
    df = merged.select("platform_id", "node_id", "merged_start_s", "merged_end_s", F.explode(weeks).alias("wk"))
    w0 = (F.col("wk") * 7 - 3).cast("double") * SECONDS_PER_DAY
    ps = F.greatest(F.col("merged_start_s"), w0)
    pe = F.least(F.col("merged_end_s"), w0 + 7 * SECONDS_PER_DAY)
    df = df.select("platform_id", "node_id", "wk", (pe - ps).alias("len")).where(F.col("len") > 0)
    agg = df.groupBy("platform_id", "wk").agg(
        F.sum("len").alias("uptime_s"), F.count_distinct("node_id").alias("machines")
    )
    span = agg.groupBy("platform_id").agg(F.min("wk").alias("lo"), F.max("wk").alias("hi"))
    all_weeks = span.select("platform_id", F.explode(F.sequence("lo", "hi")).alias("wk"))
    full = all_weeks.join(agg, ["platform_id", "wk"], "left").select(
        "platform_id",
        "wk",
        F.coalesce("uptime_s", F.lit(0.0)).alias("uptime_s"),
        F.coalesce("machines", F.lit(0)).cast("long").alias("machines"),
    )
    w = Window.partitionBy("platform_id").orderBy("wk")
    return full.select(
        "platform_id",
        F.date_from_unix_date((F.col("wk") * 7 - 3).cast("int")).alias("week_start"),
        "uptime_s",
        "machines",
        (F.col("uptime_s") - F.lag("uptime_s").over(w)).alias("change_s"),
    )


def _ntz(seconds: Column) -> Column:
    """Epoch seconds (whole) as a TIMESTAMP_NTZ wall clock in UTC, independent of the session zone."""
    s = F.floor(seconds).cast("long")
    day = F.floor(s / SECONDS_PER_DAY)
    sod = s - day * SECONDS_PER_DAY
    date = F.date_from_unix_date(day.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date),
        F.month(date),
        F.dayofmonth(date),
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("decimal(8,6)"),
    )


def utc_offset_s(seconds: Column, tz: Column) -> Column:
    """The zone's UTC offset at an instant, modulo one day, in seconds."""
    local = F.convert_timezone(F.lit("UTC"), tz, _ntz(seconds))
    local_sod = F.hour(local) * 3600 + F.minute(local) * 60 + F.second(local)
    s = F.floor(seconds).cast("long")
    utc_sod = s - F.floor(s / SECONDS_PER_DAY) * SECONDS_PER_DAY
    return F.pmod(local_sod - utc_sod, F.lit(SECONDS_PER_DAY))


def _hour_clock(x: Column, h: int) -> Column:
    """Seconds of local clock hour ``h`` in [0, x) for a local-time value x."""
    days = F.floor(x / SECONDS_PER_DAY)
    rem = x - days * SECONDS_PER_DAY
    return days * 3600 + F.least(F.greatest(rem - h * 3600, F.lit(0.0)), F.lit(3600.0))


def hourly_availability_profile(events: DataFrame, platforms: DataFrame) -> DataFrame:
    """Share of each platform's merged uptime in each of the 24 local clock hours.

    Merged intervals are cut at UTC midnights; a piece whose zone offset is the
    same at both ends is spread over the 24 hours in closed form (24 sums, no
    explode).  Pieces crossing a daylight-saving change are cut again at UTC
    hours first.  Platforms not in ``platforms`` use UTC.
    """
    pieces = day_pieces(platform_merged(events), keys=("platform_id", "node_id"))
    zones = platforms.select("platform_id", "time_zone")
    p = pieces.join(F.broadcast(zones), "platform_id", "left").withColumn(
        "tz", F.coalesce("time_zone", F.lit("UTC"))
    )
    a, b = F.col("piece_start_s"), F.col("piece_end_s")
    p = p.withColumn("_oa", utc_offset_s(a, F.col("tz"))).withColumn(
        "_ob", utc_offset_s(F.ceil(b) - 1, F.col("tz"))
    )
    steady = p.where(F.col("_oa") == F.col("_ob")).select(
        "platform_id", a.alias("a"), b.alias("b"), F.col("_oa").alias("o")
    )
    changing = p.where(F.col("_oa") != F.col("_ob"))
    hours = F.sequence(F.floor(a / 3600).cast("long"), (F.ceil(b / 3600) - 1).cast("long"))
    split = changing.select("platform_id", "tz", "piece_start_s", "piece_end_s", F.explode(hours).alias("hr"))
    sa = F.greatest(F.col("piece_start_s"), F.col("hr") * 3600.0)
    sb = F.least(F.col("piece_end_s"), (F.col("hr") + 1) * 3600.0)
    split = split.select("platform_id", sa.alias("a"), sb.alias("b"), F.col("tz")).where(F.col("b") > F.col("a"))
    split = split.select("platform_id", "a", "b", utc_offset_s(F.col("a"), F.col("tz")).alias("o"))
    allp = steady.unionByName(split)
    la = F.col("a") + F.col("o")
    lb = F.col("b") + F.col("o")
    sums = allp.groupBy("platform_id").agg(
        *[F.sum(_hour_clock(lb, h) - _hour_clock(la, h)).alias(f"h{h}") for h in range(24)]
    )
    stack = "stack(24, " + ", ".join(f"{h}, h{h}" for h in range(24)) + ") as (local_hour, uptime_s)"
    long = sums.selectExpr("platform_id", stack)
    total = F.sum("uptime_s").over(Window.partitionBy("platform_id"))
    return long.select(
        "platform_id",
        F.col("local_hour").cast("int").alias("local_hour"),
        F.col("uptime_s").cast("double").alias("uptime_s"),
        (F.col("uptime_s") / total).alias("share"),
    )
