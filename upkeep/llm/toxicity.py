"""Toxicity scores from subword embeddings.

Every character n-gram of a word, its ends included, hashes to an embedding.
A passage is the average of its n-grams' embeddings, and a linear softmax turns
it into a probability; embeddings and softmax are trained jointly.  Misspelt or
inflected insults share n-grams with the forms seen in training.

A text is scored passage by passage and takes its worst passage, so a remark
counts the same in a long text as in a short one.  Training does likewise: only
the worst passage of a toxic text is taken to be toxic.

Averaging and softmax are both linear, so for scoring each n-gram's embedding
folds into one number: the fitted model is one array of ``BUCKETS`` weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.llm.ngrams import character_ngrams
from upkeep.llm.words import Words, words

SIZES = (3, 4, 5, 6)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
PASSAGE_WORDS = 3
DIMENSIONS = 8
CALIBRATION = 5  # one labelled text in so many only sets the text-level probability
MAX_TOXIC, MAX_CLEAN = 2000, 3500
MAX_CHARS = 6_000_000  # of each label's texts together; no single text is left out for its length
SLICE_BYTES = 1 << 18  # of texts whose n-grams are handled at once


def passages(w: Words) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """N-gram buckets and their passages, one array per n-gram size, and each passage's text."""
    counts = np.bincount(w.text, minlength=w.n_texts)
    number = np.arange(len(w.text)) - (np.cumsum(counts) - counts)[w.text]
    opens = number % PASSAGE_WORDS == 0
    passage = np.cumsum(opens) - 1
    grams, owners = character_ngrams(w, SIZES, BUCKET_BITS)
    return grams, [passage[o] for o in owners], w.text[opens]


def passage_means(weights: np.ndarray, grams: list, owners: list, n: int) -> np.ndarray:
    """Mean weight of the n-grams of each of ``n`` passages."""
    total, count = np.zeros(n), np.zeros(n)
    for g, o in zip(grams, owners):
        total += np.bincount(o, weights[g], n)
        count += np.bincount(o, minlength=n)
    return total / np.maximum(count, 1)


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 12, rate: float = 0.5, seed: int = 3) -> np.ndarray:
    """One scoring weight per bucket, then offset and slope of the text-level probability.

    With texts of one class only, every text gets that class's share as its score.
    """
    rng = np.random.default_rng(seed)
    # Room for every n-gram there can be; memory is taken only as it fills.
    grams, used = np.empty(2 * len(SIZES) * (texts.nbytes + 1), np.int32), 0
    sizes, docs = [], []
    for w in words(texts, SLICE_BYTES):
        if len(w.hash):
            g, o, d = passages(w)
            g, o = np.concatenate(g), np.concatenate(o)
            grams[used : used + len(g)] = g[np.argsort(o, kind="stable")]
            used += len(g)
            sizes.append(np.bincount(o, minlength=len(d)))
            docs.append(d + w.first_text)
    if not used or not 0 < labels.sum() < len(labels):
        share = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        return np.concatenate([np.zeros(BUCKETS), [share, 0]]).astype(np.float32)
    grams, sizes, docs = grams[:used], np.concatenate(sizes), np.concatenate(docs)
    n, starts = len(docs), np.cumsum(sizes) - sizes
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    spans_of_docs = np.diff(np.append(first, n))
    truth = labels[docs].astype(float)
    fitted = docs % CALIBRATION != 0

    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, DIMENSIONS).astype(np.float32)
    offset, seen, seen_softmax = 0.0, np.full(BUCKETS, 1e-6, np.float32), 1e-6

    def logits() -> np.ndarray:
        weights, sums = embeddings @ softmax, []
        for part in np.array_split(np.arange(n), n // 20_000 + 1):
            a, b = starts[part[0]], starts[part[-1]] + sizes[part[-1]]
            sums.append(np.add.reduceat(weights[grams[a:b]], starts[part] - a))
        return np.concatenate(sums) / sizes + offset

    for epoch in range(epochs):
        now = logits()
        worst = now >= np.repeat(np.maximum.reduceat(now, first), spans_of_docs)
        hard = (now > -3) | (rng.random(n) < 0.1)
        use = np.flatnonzero(fitted & (np.where(truth == 0, hard, worst) | (epoch == 0)))
        share = truth[use].mean()
        balance = np.where(truth == 1, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9))
        rng.shuffle(use)
        for part in np.array_split(use, max(1, len(use) // 4000)):
            part.sort()
            spans = sizes[part]
            at = np.arange(spans.sum()) + np.repeat(starts[part] - np.cumsum(spans) + spans, spans)
            g, o = grams[at], np.repeat(np.arange(len(part)), spans)
            z = np.bincount(o, (embeddings @ softmax)[g], len(part)) / spans + offset
            error = (1 / (1 + np.exp(-z)) - truth[part]) * balance[part] / max(len(part), 1)
            pull = np.bincount(g, (error / spans)[o], BUCKETS).astype(np.float32)
            to_softmax = pull @ embeddings
            seen += pull**2
            seen_softmax += float(to_softmax @ to_softmax)
            embeddings -= rate * np.outer(pull / np.sqrt(seen), softmax)
            softmax -= np.float32(0.05 / np.sqrt(seen_softmax)) * to_softmax
            offset -= rate * error.sum()
    worst, truth, apart = np.maximum.reduceat(logits(), first), truth[first], ~fitted[first]
    if len(np.unique(truth[apart])) < 2:
        apart[:] = True
    scale, shift = _calibrate(worst[apart], truth[apart])
    return np.concatenate([embeddings @ softmax, [offset * scale + shift, scale]]).astype(np.float32)


def _calibrate(z: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn a text's worst logit into a probability (logistic regression, Newton steps)."""
    x = np.stack([z, np.ones_like(z)], 1)
    goal = np.where(truth == 1, 1 - 1 / (truth.sum() + 2), 1 / (len(truth) - truth.sum() + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - goal))
        beta -= np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def text_scores(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """Probability that each text is toxic; 0 for texts without words."""
    worst = np.full(len(texts), -np.inf)
    for w in words(texts, SLICE_BYTES):
        if len(w.hash):
            grams, owners, docs = passages(w)
            means = passage_means(model[:BUCKETS], grams, owners, len(docs))
            np.maximum.at(worst, docs + w.first_text, means * float(model[-1]) + float(model[-2]))
    return 1 / (1 + np.exp(-np.clip(worst, -700, 700))) * (worst > -np.inf)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``rank, text, toxic``: labelled texts in a random order of their ids, at most about ``1.5 * MAX_TOXIC`` and ``1.5 * MAX_CLEAN``."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, most in ((1, MAX_TOXIC), (0, MAX_CLEAN)):
        share = F.when(F.col("toxic") == label, 1.5 * most / max(counts.get(label, 0), 1)).otherwise(share)
    rank = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).alias("rank")
    chosen = labels.select("doc_id", "toxic", rank).where(F.col("rank") < share * (1 << 40))
    texts = docs.select("doc_id", "text").where("text != ''")
    # The labels chosen are about as few as the bounds say, so only their texts travel.
    return texts.join(F.broadcast(chosen), "doc_id").select("rank", "text", "toxic")


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The model of the sample that arrives in order, as one row of bytes."""
    texts, labels, left = [], [], {1: [MAX_TOXIC, MAX_CHARS], 0: [MAX_CLEAN, MAX_CHARS]}
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            if min(left[toxic]) > 0:
                left[toxic][0] -= 1
                left[toxic][1] -= len(text.as_py())
                texts.append(text.as_py())
                labels.append(toxic)
    mixed = np.random.default_rng(1).permutation(len(texts))
    model = fit(pa.array([texts[i] for i in mixed], pa.large_string()), np.array(labels, int)[mixed])
    yield pa.RecordBatch.from_arrays([pa.array([model.tobytes()], pa.binary())], names=["model"])


def fitted_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the scoring weights in one task, on a sample whose rows and characters are bounded."""
    sample = labelled_sample(docs, labels).repartition(1).sortWithinPartitions("rank", "text")
    return np.frombuffer(sample.mapInArrow(_fit_sample, "model binary").first().model, np.float32)


def _scores(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = text_scores(batch.column(batch.num_columns - 1), model)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], [*batch.schema.names[:-1], "score"])


def toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score``, the probability that the whole ``text`` is toxic.

    ``labels`` (doc_id, toxic 0 or 1) marks the texts to learn from; labels that
    are null or match no text are ignored, and a doc_id labelled twice counts as
    toxic if either label says so.  Only the text enters a score.  Null, empty
    and blank texts score 0.  Every row of ``docs`` is returned once.  The model
    learns from at most ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` clean texts, and stops
    adding texts of a label once they hold ``MAX_CHARS`` characters.
    """
    model = fitted_model(docs, labels)
    kept = docs.select(*keep)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "score double"])
    return docs.select(*keep, "text").mapInArrow(partial(_scores, model=model), schema)
