"""Removal of repeated runs of lines.

Every document is a sequence of line ids, and every line starts a suffix of its
document.  Prefix doubling gives each suffix the class of its first 1, 2, 4, ...
lines from the classes of the level before, one pass over the document's arrays
per level.  Those classes combine into the class of the shortest prefix with at
least ``min_words`` words.  Suffixes of one class form an interval of common
prefixes at least that long; classes are spread over the cluster by hash.

A maximal repeated run is the union of such prefixes, together with the like
suffix-ends found on the reversed sequences.  The earliest copy (lowest document
id, then lowest line) stays and later copies are deleted.  Blank lines carry no
id and go with the run around them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from upkeep.sources.scratch import Scratch

#: Each line of a sequence has a word, so fewer than ``min_words`` lines reach any prefix.
MIN_WORDS = 50


def _at(array: str, index: Column) -> Column:
    return F.get(F.col(array), index)


def _document() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc_id")


def _prefix_classes(docs: DataFrame, ids: str, sizes: str, min_words: int) -> DataFrame:
    """Add ``found``: for each line the class and length of the shortest prefix with ``min_words`` words."""
    # An outer explode follows: an inner one would copy the nested arrays into a filter.
    levels = max(1, (min_words - 1).bit_length())
    docs = docs.withColumn("_c0", F.col(ids)).withColumn("_w0", F.col(sizes))
    for k in range(1, levels):
        step = 1 << (k - 1)
        docs = docs.select(
            "*",
            F.transform(f"_c{k - 1}", lambda c, i: F.xxhash64(c, _at(f"_c{k - 1}", i + step))).alias(f"_c{k}"),
            F.transform(f"_w{k - 1}", lambda w, i: w + _at(f"_w{k - 1}", i + step)).alias(f"_w{k}"),
        )
    none = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("h"), F.lit(0).alias("w"))
    docs = docs.withColumn("found", F.transform("_c0", lambda c: none))
    for k in reversed(range(levels)):

        def grow(x: Column, i: Column) -> Column:
            words = x["w"] + _at(f"_w{k}", i + x["n"])
            longer = F.struct(
                (x["n"] + (1 << k)).alias("n"), F.xxhash64(x["h"], _at(f"_c{k}", i + x["n"])).alias("h"), words.alias("w")
            )
            return F.when(words < min_words, longer).otherwise(x)

        docs = docs.withColumn("found", F.transform("found", grow))

    def close(x: Column, i: Column) -> Column:
        last = _at("_c0", i + x["n"])
        return F.struct(i.alias("start"), (x["n"] + 1).alias("n"), F.when(last.isNotNull(), F.xxhash64(x["h"], last)).alias("h"))

    return docs.withColumn("found", F.transform("found", close))


def repeated_runs(docs: DataFrame, scratch: Scratch, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, runs``: the later copies of repeated line runs in each document, as disjoint 0-based line ranges.

    ``doc_id`` holds an id and the hash of its text, so texts that share an id are documents of their own.
    """
    lines = F.transform(
        F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.xxhash64(x).alias("id"), F.regexp_count(x, F.lit(r"\S+")).alias("w"))
    )
    full = docs.where("text IS NOT NULL AND doc_id IS NOT NULL").select(_document(), F.filter(lines, lambda x: x["w"] > 0).alias("l"))
    full = full.select("doc_id", F.col("l.at").alias("at"), F.col("l.id").alias("ids"), F.col("l.w").alias("sizes"))
    full = scratch.save(full, "lines")
    forward = _prefix_classes(full, "ids", "sizes", min_words)
    forward = forward.select("doc_id", "at", F.lit(1).alias("way"), F.explode_outer("found").alias("f")).where("f.h IS NOT NULL")
    forward = forward.select("doc_id", "way", "f.h", _at("at", F.col("f.start")).alias("a"), _at("at", F.col("f.start") + F.col("f.n") - 1).alias("b"))
    turned = full.select("doc_id", F.reverse("at").alias("at"), F.reverse("ids").alias("ids"), F.reverse("sizes").alias("sizes"))
    backward = _prefix_classes(turned, "ids", "sizes", min_words)
    backward = backward.select("doc_id", "at", F.lit(-1).alias("way"), F.explode_outer("found").alias("f")).where("f.h IS NOT NULL")
    backward = backward.select("doc_id", "way", "f.h", _at("at", F.col("f.start") + F.col("f.n") - 1).alias("a"), _at("at", F.col("f.start")).alias("b"))
    prefixes = scratch.save(forward.union(backward), "prefixes")

    here = F.struct("doc_id", "a", "b")
    shared = prefixes.groupBy("way", "h").agg(F.min(here).alias("first"), F.max(here).alias("last"))
    shared = shared.where("first != last").select("way", "h", "first")
    later = prefixes.join(shared, ["way", "h"]).where(F.struct("doc_id", "a", "b") != F.col("first"))
    own = F.col("first.doc_id") == F.col("doc_id")
    later = later.select("doc_id", F.when(own, F.greatest("a", F.col("first.b") + 1)).otherwise(F.col("a")).alias("a"), "b").where("a <= b")

    ordered = W.partitionBy("doc_id").orderBy("a", "b")
    reach = F.max("b").over(ordered.rowsBetween(W.unboundedPreceding, -1))
    merged = later.distinct().withColumn("opens", F.coalesce(F.col("a") > reach + 1, F.lit(True)).cast("int"))
    merged = merged.withColumn("run", F.sum("opens").over(ordered.rowsBetween(W.unboundedPreceding, 0)))
    merged = merged.groupBy("doc_id", "run").agg(F.min("a").alias("first_line"), F.max("b").alias("last_line"))
    return merged.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with ``text`` cleaned, and ``removed_runs`` and ``removed_lines``.

    A run of lines with ``min_words`` or more words that occurs earlier, in any
    document or the same one, is deleted.  ``removed_runs`` lists its 0-based
    first and last lines in the original text; it is empty for untouched texts,
    which keep every character.  Null texts stay null.  Rows that repeat a
    ``doc_id`` with the same text count as one document and are cleaned alike;
    different texts under one ``doc_id`` are different documents.
    A column of ``docs`` that has the name of an added one is replaced.
    """
    scratch = Scratch(docs.sparkSession, "line-runs")
    runs = repeated_runs(docs.select("doc_id", "text"), scratch, min_words).select(F.col("doc_id").alias("_document"), F.col("runs").alias("_runs"))
    docs = docs.drop("removed_runs", "removed_lines")
    found = docs.withColumn("_document", _document()).join(runs, "_document", "left")

    def stays(line: Column, i: Column) -> Column:
        return ~F.exists("_runs", lambda r: i.between(r["first_line"], r["last_line"]))

    cleaned = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(F.array_join(F.filter(F.split("text", "\n"), stays), "\n"))
    none = F.array().cast("array<struct<first_line:int,last_line:int>>")
    removed = F.coalesce("_runs", none)
    count = F.aggregate(removed, F.lit(0), lambda a, r: a + r["last_line"] - r["first_line"] + 1)
    return found.select(
        *[cleaned.alias(c) if c == "text" else F.col(c) for c in docs.columns], removed.alias("removed_runs"), count.alias("removed_lines")
    )
