"""Document likelihood from word counts and a subword lattice.

The model gives every word a probability from two sources.  Words seen in the
training documents have their counts.  The rest of the mass, as large as the
number of distinct words, goes to spelling: the vocabulary's pieces weight every
way to segment the word, and a forward recursion in log space sums them all.
With ``c`` the word's training count, ``N`` all counts, ``V`` the distinct words
and ``L`` the lattice's sum, a word has ``(c + (V+1) L) / (N + V + 1)``.

Documents are read once and packed into blocks that hold each distinct word
once.  Only those words are shuffled, so a frequent word costs one row per block
instead of one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from upkeep.llm.piece_codec import NORMAL, SPACE, model_bytes
from upkeep.sources.scratch import Scratch
from upkeep.llm.words import mix, powers, word_strings, words

BLOCK_WORDS = 1_200_000
ZIPF_OFFSET = 20
_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_BASE, -1, 1 << 64)
END = ""  # the end of a text counts as a token; no word is empty

BLOCKS = "block long, words array<string>, counts array<long>, docs array<long>, held array<boolean>, bounds array<long>, tokens binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents packed into blocks: the distinct words with training counts, and each text as word numbers."""
    from pyspark import TaskContext

    base, serial = TaskContext.get().partitionId() << 32, 0
    parts, size = [], 0
    for batch in batches:
        ids, held = batch.column(0), np.asarray(batch.column(1).fill_null(False), bool)
        for w in words(batch.column(2)):
            some, first, number = np.unique(w.hash, return_index=True, return_inverse=True)
            counts = np.bincount(number[~held[w.first_text + w.text]], minlength=len(some))
            lengths = np.bincount(w.text, minlength=w.n_texts)
            at = slice(w.first_text, w.first_text + w.n_texts)
            parts.append((some, word_strings(w, first), counts, number, lengths, ids.slice(w.first_text, w.n_texts), held[at]))
            size += len(number)
            if size >= BLOCK_WORDS:
                yield _block(base + serial, parts)
                parts, size, serial = [], 0, serial + 1
    if parts:
        yield _block(base + serial, parts)


def _block(number: int, parts: list) -> pa.RecordBatch:
    hashes = np.concatenate([p[0] for p in parts])
    strings = pa.chunked_array([p[1] for p in parts], pa.large_string()).combine_chunks()
    _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.bincount(place, np.concatenate([p[2] for p in parts]), len(first)).astype(np.int64)
    starts = np.cumsum([0] + [len(p[0]) for p in parts])
    tokens = np.concatenate([place[a + p[3]] for a, p in zip(starts, parts)]).astype(np.uint32)
    bounds = np.cumsum(np.concatenate([[0], *(p[4] for p in parts)]))
    held = np.concatenate([p[6] for p in parts])
    rows = [
        pa.concat_arrays([strings.take(pa.array(first)).cast(pa.string()), pa.array([END])]),
        pa.array(np.append(counts, np.count_nonzero(~held))),
        pa.chunked_array([p[5] for p in parts], pa.int64()).combine_chunks(),
        pa.array(held),
        pa.array(bounds.astype(np.int64)),
    ]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(r)], pa.int32()), r) for r in rows]
    packed = pa.compress(tokens.tobytes(), "zstd", asbytes=True)
    return pa.RecordBatch.from_arrays([pa.array([number]), *lists, pa.array([packed])], ["block", "words", "counts", "docs", "held", "bounds", "tokens"])


class Lattice:
    """Sums over all segmentations of a word into the pieces of one vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        pieces = sorted((p for p in spec.pieces if p.type == NORMAL and p.piece.strip(SPACE)), key=lambda p: -p.score)
        # A merge-type score only ranks the pieces; frequencies fall about as one over the rank.
        weights = 1 / (np.arange(len(pieces)) + ZIPF_OFFSET)
        logs = np.log(weights / weights.sum())
        texts = [p.piece for p in pieces]
        self.longest = max(map(len, texts))
        self.byte = logs[-1]
        hashes = np.array([self._hash(np.array([list(map(ord, t))], np.uint64), 0, len(t))[0] for t in texts], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.logs = hashes[order], logs[order]

    @staticmethod
    def _prefix(codes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        np.cumsum(mix(codes + np.uint64(1)) * powers(_BASE, codes.shape[1]), axis=1, out=sums[:, 1:])
        return sums

    def _hash(self, codes: np.ndarray, a: int, b: int) -> np.ndarray:
        return self._between(self._prefix(codes), a, b)

    @staticmethod
    def _between(sums: np.ndarray, a: int, b: int) -> np.ndarray:
        return (sums[:, b] - sums[:, a]) * powers(_INVERSE, a + 1)[a]

    def log_sums(self, texts: list[str]) -> np.ndarray:
        """Natural logarithm of the summed weight of all segmentations of each word."""
        out = np.zeros(len(texts))
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(lengths, kind="stable")
        cuts = np.flatnonzero(np.diff(lengths[order])) + 1
        for group in np.split(order, cuts) if len(texts) else []:
            n = int(lengths[group[0]]) + 1
            data = "".join([SPACE + texts[i] for i in group]).encode("utf-32-le", "surrogatepass")
            out[group] = self._forward(np.frombuffer(data, np.uint32).reshape(len(group), n).astype(np.uint64))
        return out

    def _forward(self, codes: np.ndarray) -> np.ndarray:
        sums, n = self._prefix(codes), codes.shape[1]
        reach = np.full((n + 1, len(codes)), -np.inf)
        reach[0] = 0
        for j in range(1, n + 1):
            c = codes[:, j - 1]
            size = 1 + (c > 0x7F) + (c > 0x7FF) + (c > 0xFFFF)
            total = reach[j - 1] + np.where(c == ord(SPACE), 3, size) * self.byte  # the character as byte pieces
            for i in range(max(0, j - self.longest), j):
                h = self._between(sums, i, j)
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                hit = np.flatnonzero(self.hashes[at] == h)
                if len(hit):
                    total[hit] = np.logaddexp(total[hit], reach[i, hit] + self.logs[at[hit]])
            reach[j] = total
        return reach[n]


@lru_cache(maxsize=2)
def load_lattice(model: bytes) -> Lattice:
    return Lattice(model)


def _spell(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    lattice = load_lattice(model)
    for batch in batches:
        texts = batch.column(0).to_pylist()
        logs = lattice.log_sums(texts)
        logs[np.array([t == END for t in texts], bool)] = lattice.byte
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs)], ["word", "count", "spelling"])


def _score(block: pa.Table, known: pa.Table, total: int, distinct: int) -> pa.Table:
    """Scores of one block's documents from the counts and spellings of its words."""
    n = known.num_rows
    counts, spelling = np.zeros(n), np.zeros(n)
    place = known["place"].to_numpy()
    counts[place], spelling[place] = known["count"].to_numpy(), known["spelling"].to_numpy()
    base = np.log10((counts + 1) / (total + distinct + 1))
    model = np.log10((counts + (distinct + 1) * np.exp(spelling)).clip(1e-300) / (total + distinct + 1))
    rare = (counts == 0) & (spelling < -600)  # too small for a double outside log space
    model[rare] = (spelling[rare] + np.log((distinct + 1) / (total + distinct + 1))) / np.log(10)
    out = []
    for row in block.to_batches():
        for k in range(row.num_rows):
            bounds = np.asarray(row["bounds"][k].values)
            packed = row["tokens"][k].as_py()
            tokens = np.frombuffer(pa.decompress(packed, 4 * int(bounds[-1]), "zstd", asbytes=True), np.uint32)
            lengths = np.diff(bounds)

            def sums(values):
                running = np.zeros(len(tokens) + 1, values.dtype)
                np.cumsum(values[tokens], out=running[1:])
                return running[bounds[1:]] - running[bounds[:-1]] + values[n - 1]

            out.append(
                pa.table(
                    {
                        "doc_id": row["docs"][k].values,
                        "held_out": row["held"][k].values,
                        "n_tokens": pa.array(lengths + 1, pa.int64()),
                        "n_known": pa.array(sums((counts > 0).astype(np.int64))),
                        "train_tokens": pa.array(np.full(len(lengths), total, np.int64)),
                        "base_score": pa.array(sums(base)),
                        "score": pa.array(sums(model)),
                    }
                )
            )
    return pa.concat_tables(out)


def document_likelihood(docs: DataFrame, held_out, model_file: str) -> DataFrame:
    """Log10 probability of every whole text under word counts with spelling back-off.

    ``docs`` needs ``doc_id`` and ``text``; ``held_out`` is a boolean column
    expression marking rows that the counts must not learn from (null: learn).
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  Words are lower-cased in ``A-Z``; the end of the text is one more
    token, so null and empty texts have one token.  ``base_score`` is the
    add-one unigram baseline.  Repeated rows count and are scored each; without
    any training row all mass goes to spelling.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "likelihood")
    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held"), "text").mapInArrow(_blocks, BLOCKS)
    blocks = scratch.save(blocks, "blocks")

    uses = blocks.select("block", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w"))
    uses = uses.select("block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count"))
    vocabulary = uses.groupBy("word").agg(F.sum("count").alias("count"))
    vocabulary = vocabulary.mapInArrow(partial(_spell, model=model_bytes(model_file)), "word string, count long, spelling double")
    vocabulary = scratch.save(vocabulary, "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()

    known = uses.select("block", "place", "word").join(vocabulary, "word")
    known = known.select(F.col("block").alias("of"), "place", "count", "spelling")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        return _score(block, known, int(total), int(distinct))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    rows = blocks.select("block", "docs", "held", "bounds", "tokens")
    return rows.groupBy("block").cogroup(known.groupBy("of")).applyInArrow(score, schema)
