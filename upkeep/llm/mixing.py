"""Sampling documents so that their tokens match target shares of several margins at once.

Iterative proportional fitting scales the token weight of every combination of
source, language and topic until each margin has its target share.  The scale of a
combination is the number of copies that each of its documents has in the sample
on average, so a rare combination repeats its documents and thins out no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from upkeep.sources.scratch import Scratch

TOLERANCE = 1e-4
MAX_SWEEPS = 100
#: Sweeps that one Spark job runs before the error is looked at.
JOB_SWEEPS = 5
NONE = "(none)"

#: Surface cues, tried in order; a text without any is prose.
TOPIC_CUES = {"legal": r"(?i)licen[sc]e|copyright|rights reserved", "table": r" \| ", "contact": r"@|\(\d{3}\)|\d{3}-\d{4}"}


def surface_topic(text: str = "text") -> Column:
    """A coarse topic read off a text's surface."""
    topic = None
    for name, cue in TOPIC_CUES.items():
        topic = F.when(F.col(text).rlike(cue), name) if topic is None else topic.when(F.col(text).rlike(cue), name)
    return topic.otherwise("prose")


def tempered_shares(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares in proportion to the margin's tokens to a power: 1 keeps the mix, 0 evens it out."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("target").alias("_all")))).select(margin, (F.col("target") / F.col("_all")).alias("target"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], scratch: Scratch) -> tuple[DataFrame, dict[str, float]]:
    """``cells`` with a ``weight`` whose sums over each margin have the shares in ``targets``, and each margin's gap.

    ``cells`` has the margins and positive ``tokens``; each target table has the
    margin and ``target``.  Target values without cells are ignored and the rest
    keeps its proportions; cells without a target get weight 0.

    Where empty combinations make the targets contradict each other, full scaling
    goes round in circles.  Once a few sweeps no longer halve the error, all margins
    are scaled at once, each by its root: that approaches the weights with the
    least summed Kullback-Leibler divergence from the targets, which are the
    targets themselves if they can be met.  A margin's gap is the share of its
    target that the weights miss.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    state = cells.withColumn("weight", F.col("tokens").cast("double"))
    for m, target in targets.items():
        state = state.join(target.select(m, F.col("target").alias(f"_t{m}")), m, "left")
    state = scratch.save(state.fillna(0.0, [f"_t{m}" for m in targets]), "cells")
    for m in targets:
        mass = state.groupBy(m).agg(F.first(f"_t{m}").alias("t")).agg(F.sum("t")).first()[0] or 1.0
        state = state.withColumn(f"_t{m}", F.col(f"_t{m}") / mass * total)

    def sweep(df: DataFrame, together: bool) -> DataFrame:
        """Scale the weights once per margin; ``_s`` and ``_p`` columns keep this and the last sweep's scales."""
        for m in targets:
            df = df.withColumn(f"_sum{m}", F.sum("weight").over(Window.partitionBy(m)))
            scale = F.when(F.col(f"_sum{m}") > 0, F.col(f"_t{m}") / F.col(f"_sum{m}")).otherwise(1.0)
            df = df.withColumns({f"_p{m}": F.col(f"_s{m}"), f"_s{m}": scale}).drop(f"_sum{m}")
            if not together:
                df = df.withColumn("weight", F.col("weight") * F.col(f"_s{m}"))
        if together:
            root = F.lit(1 / len(targets))
            df = df.withColumn("weight", reduce(lambda w, m: w * F.pow(f"_s{m}", root), targets, F.col("weight")))
        return df

    state = state.withColumns({f"_s{m}": F.lit(1.0) for m in targets})
    together, last = False, float("inf")
    for _ in range(MAX_SWEEPS // JOB_SWEEPS):
        for _ in range(JOB_SWEEPS):
            state = sweep(state, together)
        state = scratch.save(state, "weights")
        # A value without a target has scale 0 from the first sweep on, and is no error.
        wanted = [F.when(F.col(f"_t{m}") > 0, F.abs(F.col(f"_s{m}") - 1)) for m in targets]
        change = [F.when(F.col(f"_t{m}") > 0, F.abs(F.try_divide(f"_s{m}", f"_p{m}") - 1)) for m in targets]
        found = state.where("weight > 0").agg(*map(F.max, wanted + change)).first()
        error, moved = (max((x or 0.0 for x in part), default=0.0) for part in (found[: len(targets)], found[len(targets) :]))
        if error < TOLERANCE or together and moved < TOLERANCE:
            break
        together, last = together or error > last / 2, error

    reached, gaps = state.agg(F.sum("weight")).first()[0] or 1.0, {}
    for m in targets:
        sums = state.groupBy(m).agg(F.sum("weight").alias("w"), F.first(f"_t{m}").alias("t"))
        gaps[m] = sums.agg(F.sum(F.greatest(F.col("t") / total - F.col("w") / reached, F.lit(0.0)))).first()[0] or 0.0
    return state.select(*cells.columns, "weight"), gaps


def mix(
    docs: DataFrame,
    margins: dict[str, Column],
    powers: dict[str, float] | None = None,
    targets: dict[str, DataFrame] | None = None,
    seed: int = 1,
    tokens: int | None = None,
) -> DataFrame:
    """All columns of ``docs`` with ``mix_tokens``, ``mix_copy``, ``mix_probability``, ``mix_sampled`` and ``mix_gaps``.

    ``margins`` names the margins and their expressions.  Each has a target table
    in ``targets`` (columns: the margin's name, ``target``) or a power in
    ``powers`` that tempers its present shares.  Tokens are words.  The sample has
    ``tokens`` of them on average, by default as many as ``docs``.

    A document that is due 2.3 times gives three rows, numbered by ``mix_copy``:
    two with probability 1 and one with 0.3.  Every document gives at least one
    row.  A row is sampled when a number drawn from its ``doc_id`` lies below its
    probability, so reruns choose alike and documents with one id go together.
    Null margin values form a group of their own.  Texts without words have
    probability 0.  Where the targets contradict each other, the sample comes as
    close as it can; ``mix_gaps`` has the share of each margin's target that it
    misses, the same in every row.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    named = [F.coalesce(e.cast("string"), F.lit(NONE)).alias(f"_m_{m}") for m, e in margins.items()]
    keys = [f"_m_{m}" for m in margins]
    added = ("mix_tokens", "mix_copy", "mix_probability", "mix_sampled", "mix_gaps")
    docs = docs.drop(*added)
    marked = docs.select("*", *named, F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("mix_tokens"))
    cells = scratch.save(marked.where("mix_tokens > 0").groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens")), "cells")
    goals = {}
    for margin, key in zip(margins, keys):
        given = (targets or {}).get(margin)
        if given is None:
            goals[key] = tempered_shares(cells, key, (powers or {}).get(margin, 1.0))
        else:
            goals[key] = given.select(F.coalesce(F.col(margin).cast("string"), F.lit(NONE)).alias(key), F.col("target").cast("double").alias("target"))
    weights, gaps = rake(cells, goals, scratch)
    reached = weights.agg(F.sum("weight")).first()[0] or 1.0
    size = cells.agg(F.sum("tokens")).first()[0] if tokens is None else tokens
    # Rounding keeps a scale of 1 from giving a second row with a probability of next to nothing.
    weights = weights.select(*keys, F.round(F.col("weight") / F.col("tokens") * (float(size or 0) / reached), 12).alias("_due"))
    due = F.when(F.col("mix_tokens") > 0, F.coalesce("_due", F.lit(0.0))).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    found = marked.join(weights, keys, "left").withColumn("_due", due)
    found = found.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil("_due"), F.lit(1)).cast("int"))))
    found = found.withColumn("mix_probability", F.least(F.col("_due") - F.col("mix_copy") + 1, F.lit(1.0)))
    missed = F.create_map(*[F.lit(x) for m, key in zip(margins, keys) for x in (m, float(gaps[key]))]).alias("mix_gaps")
    sampled = (draw < F.col("mix_probability")).alias("mix_sampled")
    return found.select(*docs.columns, "mix_tokens", "mix_copy", "mix_probability", sampled, missed)
