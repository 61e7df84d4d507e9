"""Document fingerprints by winnowing.

Every run of ``GRAM`` words has a hash.  Of each ``WINDOW`` neighbouring hashes
the smallest is a fingerprint, the rightmost one among equals, and its position
is kept.  Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore
share a fingerprint, wherever the passage stands.

All steps are array functions on one text, so texts need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from upkeep.sources.scratch import Scratch

GRAM = 4
WINDOW = 8
PLACE_BITS = 20
PLACES = 1 << PLACE_BITS


def _least_with(step: int):
    """A function for ``transform``: the smaller of an element of ``_g`` and the one ``step`` places on."""
    return lambda g, i: F.least(g, F.get("_g", i + step))


def with_fingerprints(docs: DataFrame, text: str = "text", to: str = "prints") -> DataFrame:
    """Add the packed fingerprints of a text column, in text order: a 40-bit hash above a 20-bit place code.

    Case and kind of white space do not matter.  A text with fewer words than a
    window takes its smallest hash; fewer than ``GRAM`` words count as one gram.
    Null, empty and blank texts have none.
    """
    words = F.split(F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+")
    docs = docs.withColumn("_h", F.transform(F.when(F.btrim(text, F.lit(" \t\n\x0b\f\r")) != "", words), lambda x: F.xxhash64(x)))
    def gram(h: Column, i: Column) -> Column:
        # Later places have smaller codes, so the minimum prefers the rightmost of equal hashes.
        code = F.lit(PLACES - 1) - i.bitwiseAND(F.lit(PLACES - 1))
        return F.shiftleft(F.shiftrightunsigned(F.xxhash64(h, *[F.get("_h", i + k) for k in range(1, GRAM)]), 24), PLACE_BITS).bitwiseOR(code.cast("long"))

    grams = F.slice(F.transform("_h", gram), F.lit(1), F.greatest(F.size("_h") - (GRAM - 1), F.lit(1)))
    docs = docs.withColumn("_g", grams)
    reach = 1
    while reach < WINDOW:
        step = min(reach, WINDOW - reach)
        docs = docs.withColumn("_g", F.transform("_g", _least_with(step)))
        reach += step
    windows = F.slice("_g", F.lit(1), F.greatest(F.size("_g") - (WINDOW - 1), F.lit(1)))
    prints = F.coalesce(F.array_distinct(windows), F.array().cast("array<bigint>"))
    return docs.withColumn(to, prints).drop("_h", "_g")


def hashes(prints: str) -> Column:
    return F.transform(prints, lambda p: F.shiftright(p, PLACE_BITS))


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared hashes over the hashes of both sets; two empty sets are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)


def fingerprints(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, and ``hashes`` and ``positions`` of each whole text's fingerprints, in text order.

    A position is the number of the gram's first word, modulo ``PLACES``.
    """
    found = with_fingerprints(docs.select(*keep, "text"))
    place = F.transform("prints", lambda p: (F.lit(PLACES - 1) - p.bitwiseAND(F.lit(PLACES - 1))).cast("int"))
    return found.select(*keep, hashes("prints").alias("hashes"), place.alias("positions"))


def _next_documents(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc_id, of_doc, need``: each document, the one before it in id order, and a quarter of that one's length.

    The first document follows the last.  Ids are range-partitioned; only one
    row per partition is ordered globally.
    """
    ids = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("n"))
    ids = scratch.save(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "ids")
    inside = W.partitionBy("part").orderBy("doc_id")
    ends = ids.groupBy("part").agg(F.max_by(F.struct("doc_id", "n"), "doc_id").alias("end"))
    parts = W.orderBy("part")
    last = F.last("end").over(parts.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    ends = ends.select("part", F.coalesce(F.lag("end").over(parts), last).alias("end"))
    before = F.lag(F.struct("doc_id", "n")).over(inside)
    linked = ids.withColumn("before", before).join(ends, "part").withColumn("before", F.coalesce("before", "end"))
    return linked.select("doc_id", F.col("before.doc_id").alias("of_doc"), F.floor(F.col("before.n") / 4).cast("int").alias("need"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, to measure how they bear changes.

    The edited copy replaces the last quarter of the text's characters by as many
    from the start of the next document in id order.  ``near_edited`` and
    ``near_next`` compare the document with that copy and with the next document.
    A null text reads as the empty text.  Rows with a null doc_id are left out;
    where a doc_id repeats, its least text is the neighbour of the one before.
    """
    scratch = Scratch(docs.sparkSession, "fingerprints")
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    follows = docs.join(_next_documents(docs, scratch), "doc_id")
    follows = with_fingerprints(follows).select(
        F.col("of_doc").alias("doc_id"), F.struct(F.expr("substring(text, 1, need)").alias("head"), F.array_distinct(hashes("prints")).alias("set")).alias("next")
    )
    follows = follows.groupBy("doc_id").agg(F.min("next").alias("next"))
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), (n - F.floor(n / 4)).cast("int")), F.substring("next.head", F.lit(1), F.floor(n / 4).cast("int")))
    found = docs.join(follows, "doc_id").select("doc_id", "text", edited.alias("edited"), F.col("next.set").alias("next_set"))
    found = with_fingerprints(with_fingerprints(found), "edited", "edited_prints")
    found = found.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "next_set",
        hashes("prints").alias("own"), hashes("edited_prints").alias("other"),
    )

    def text_form(a: str) -> Column:
        return F.array_join(F.transform(a, lambda h: F.hex(h)), " ")

    own, other = F.array_distinct("own"), F.array_distinct("other")
    return found.select(
        "doc_id", "n_chars", "edited_sha256", text_form("own").alias("fingerprint"), text_form("other").alias("edited_fingerprint"),
        likeness(own, other).alias("near_edited"), likeness(own, F.col("next_set")).alias("near_next"),
    )
