"""Language identification by the nearest of several centroids per language.

A text is a vector of hashed character n-grams, weighted by TF-IDF and
normalized.  The vectors of each language are clustered, and a text gets the
language of the centroid with the highest cosine.  A text further from its
centroid than nearly all training texts of that cluster is rejected.

Document frequencies cover all training documents.  The centroids are fitted on
at most about ``SAMPLE_TEXTS`` training documents per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.llm.ngrams import character_ngrams
from upkeep.llm.words import ASCII_NON_LETTERS, words

SIZES = (2, 3, 4)
BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
CENTROIDS = 4
SAMPLE_TEXTS = 600
ROWS = 128
SLACK = 1.5  # rejection radius over the distance that 99 in 100 training texts keep


def _counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """N-gram counts, one row per text, for ``ROWS`` texts at a time."""
    for w in words(pc.utf8_lower(texts), between=ASCII_NON_LETTERS):
        buckets, owners = character_ngrams(w, SIZES, BUCKET_BITS) if len(w.hash) else ([], [])
        owners = [w.text[o] for o in owners]
        for a in range(0, w.n_texts, ROWS):
            n = min(ROWS, w.n_texts - a)
            out = np.zeros(n * BUCKETS, np.float32)
            for b, o in zip(buckets, owners):
                i, j = np.searchsorted(o, [a, a + n])
                out += np.bincount((o[i:j] - a) * BUCKETS + b[i:j], minlength=n * BUCKETS).astype(np.float32)
            yield w.first_text + a, out.reshape(n, BUCKETS)


def _vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Normalized TF-IDF rows; all zeros for a text without words."""
    for first, x in _counts(texts):
        np.log1p(x, out=x)
        x *= idf
        x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-12)[:, None]
        yield first, x


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per n-gram bucket in one task; bucket -1 counts all documents."""
    seen, n = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        n += batch.num_rows
        for _, x in _counts(batch.column(0)):
            seen += np.count_nonzero(x, axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(n, seen))], ["bucket", "docs"])


def cluster(x: np.ndarray, k: int, rounds: int = 20, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and each row's cluster. Starts from rows far apart; empty clusters are dropped."""
    rng = np.random.default_rng(seed)
    centres = x[[rng.integers(len(x))]]
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(rounds):
        own = np.argmax(x @ centres.T, axis=1)
        new = np.stack([x[own == c].sum(axis=0) for c in np.unique(own)])
        new /= np.maximum(np.linalg.norm(new, axis=1, keepdims=True), 1e-12)
        if new.shape == centres.shape and np.allclose(new, centres):
            break
        centres = new
    return centres, np.argmax(x @ centres.T, axis=1)


def _fit_language(table: pa.Table, idf: np.ndarray) -> pa.Table:
    x = np.concatenate([v for _, v in _vectors(table["text"].combine_chunks(), idf)])
    x = x[np.abs(x).sum(axis=1) > 0]
    if not len(x):
        return pa.table({"lang": pa.array([], pa.string()), "centroid": pa.array([], pa.binary()), "radius": pa.array([], pa.float64())})
    centres, own = cluster(x, CENTROIDS)
    distance = 1 - np.einsum("ij,ij->i", x, centres[own])
    radius = [min(1.0, SLACK * float(np.quantile(distance[own == c], 0.99))) if (own == c).any() else 0.0 for c in range(len(centres))]
    rows = [c.astype(np.float32).tobytes() for c in centres]
    return pa.table({"lang": table["lang"].combine_chunks().slice(0, 1).take(pa.array([0] * len(rows))), "centroid": rows, "radius": radius})


def _predict(batches: Iterator[pa.RecordBatch], idf, centroids, langs: list[str], radius) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = batch.num_rows
        best, cosine = np.zeros(n, np.int64), np.zeros(n)
        if len(langs):
            for first, x in _vectors(batch.column(batch.num_columns - 1), idf):
                near = x @ centroids.T
                best[first : first + len(x)] = near.argmax(axis=1)
                cosine[first : first + len(x)] = near.max(axis=1)
        names = pa.array(langs, pa.string()).take(pa.array(best)) if langs else pa.nulls(n, pa.string())
        near_enough = pa.array(1 - cosine <= radius[best]) if langs else pa.array(np.zeros(n, bool))
        columns = [*batch.columns[:-1], names, pa.array(cosine.clip(0, 1)), near_enough]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "nearest_lang", "similarity", "accepted"])


def identify_language(docs: DataFrame, training: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep``, ``lang``, ``nearest_lang``, ``similarity`` and ``accepted`` for every row of ``docs``.

    ``training`` has ``doc_id``, ``text`` and ``lang``; rows with a null text or
    language teach nothing.  ``nearest_lang`` is the language of the nearest
    centroid, ``similarity`` its cosine from 0 to 1, and ``accepted`` tells
    whether the text lies within the centroid's radius.  ``lang`` repeats the
    nearest language, or ``und`` where the text is rejected or has no letter.
    Without usable training rows every text is ``und``.
    """
    training = training.where("text IS NOT NULL AND lang IS NOT NULL")
    frequencies = training.select("text").mapInArrow(_frequencies, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs")).collect()
    seen = np.zeros(BUCKETS + 1)
    for bucket, docs_with in frequencies:
        seen[bucket] = docs_with  # bucket -1 is the last place
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])).astype(np.float32) + 1

    sizes = training.groupBy("lang").count().withColumn("share", F.least(F.lit(1.0), SAMPLE_TEXTS / F.col("count")))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    sample = training.join(F.broadcast(sizes), "lang").where(chance < F.col("share")).select("lang", "text")

    def fit_language(table: pa.Table) -> pa.Table:
        return _fit_language(table, idf)

    fitted = sample.groupBy("lang").applyInArrow(fit_language, "lang string, centroid binary, radius double")
    fitted = sorted(fitted.collect(), key=lambda r: (r["lang"], r["centroid"]))

    centroids = np.array([np.frombuffer(r["centroid"], np.float32) for r in fitted]).reshape(len(fitted), BUCKETS)
    model = dict(idf=idf, centroids=centroids, langs=[r["lang"] for r in fitted], radius=np.array([r["radius"] for r in fitted]))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letters")
    kept = docs.select(*keep)
    fields = [*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "_letters boolean"]
    schema = ", ".join([*fields, "nearest_lang string", "similarity double", "accepted boolean"])
    found = docs.select(*keep, letters, "text").mapInArrow(partial(_predict, **model), schema)
    nearest = F.when(F.col("_letters"), F.coalesce("nearest_lang", F.lit("und"))).otherwise("und")
    return found.select(
        *keep,
        F.when(F.col("accepted"), nearest).otherwise("und").alias("lang"),
        nearest.alias("nearest_lang"),
        F.when(F.col("_letters"), F.col("similarity")).otherwise(0.0).alias("similarity"),
        (F.col("accepted") & F.col("_letters")).alias("accepted"),
    )
