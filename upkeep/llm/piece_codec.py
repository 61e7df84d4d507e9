"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding follows the vocabulary's merge order: an agenda holds the adjacent
symbol pairs whose union is a piece, best score first and leftmost among equals,
and the best pair is merged until none is left.  Characters that no piece covers
become byte pieces.

Pieces never join certain characters (a space mark follows nothing, digits stay
alone, scripts do not mix).  These borders are read off the vocabulary and cut a
text into units that merge independently, so each distinct unit is merged once
per worker and then looked up.  Units new to a worker are checked in every Arrow
batch against the sentencepiece library; a difference fails the task.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
CACHE_UNITS = 500_000
CACHE_UNIT_CHARS = 64
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

codecs.register_error("one_mark_per_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder of one vocabulary file."""

    def __init__(self, model: bytes):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        norm = spec.normalizer_spec
        plain = not norm.precompiled_charsmap and norm.add_dummy_prefix and not norm.remove_extra_whitespaces and norm.escape_whitespaces
        if spec.trainer_spec.model_type != 2 or not plain or {p.type for p in spec.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only merge-type vocabularies with byte pieces and without text normalization are supported")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = self.library.eos_id()
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.order = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL and len(p.piece) > 1}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == BYTE}
        surfaces = {UNKNOWN: spec.trainer_spec.unk_surface.encode(), CONTROL: b""}
        self.surface = [
            bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else surfaces.get(p.type, p.piece.replace(SPACE, " ").encode())
            for p in spec.pieces
        ]
        self.controls = {i for i, p in enumerate(spec.pieces) if p.type == CONTROL}
        self.units = re.compile(self._unit_pattern())
        self.known: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _unit_pattern(self) -> str:
        """A pattern for the longest stretches that merges can reach across."""
        group: dict[str, str] = {}

        def find(c: str) -> str:
            while group.setdefault(c, c) != c:
                c = group[c]
            return c

        for piece in self.order:
            body = piece.lstrip(SPACE)
            if SPACE in body:
                return "(?s).+"
            for a, b in zip(body, body[1:]):
                group[find(a)] = find(b)
        members: dict[str, list[str]] = {}
        for piece in self.order:
            for c in piece.lstrip(SPACE):
                members.setdefault(find(c), []).append(c)
        classes = ["[" + "".join(map(re.escape, sorted(set(m)))) + "]+" for m in sorted(members.values(), key=len, reverse=True)]
        return f"(?s){SPACE}*(?:{'|'.join(classes)}|[^{SPACE}])|{SPACE}+"

    def merge(self, unit: str) -> list[int]:
        """Ids of one unit by the score-ordered agenda: a plain list for short units, a heap for long ones."""
        symbols = self._merge_long(unit) if len(unit) > CACHE_UNIT_CHARS else self._merge_short(unit)
        out = []
        for s in symbols:
            known = self.ids.get(s)
            out += [known] if known is not None else [self.byte_ids[b] for b in s.encode()]
        return out

    def _merge_short(self, unit: str) -> list[str]:
        get, none = self.order.get, float("inf")
        symbols = list(unit)
        agenda = [get(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while agenda:
            best = min(agenda)
            if best == none:
                break
            i = agenda.index(best)
            merged = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = get(merged + symbols[i + 1], none)
            if i:
                agenda[i - 1] = get(symbols[i - 1] + merged, none)
        return symbols

    def _merge_long(self, unit: str) -> list[str]:
        symbols = list(unit)
        n = len(symbols)
        get, push, pop = self.order.get, heapq.heappush, heapq.heappop
        agenda = []
        for i in range(n - 1):
            score = get(symbols[i] + symbols[i + 1])
            if score is not None:
                agenda.append((score, i, 2))
        heapq.heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        while agenda:
            _, i, size = pop(agenda)
            left, j = symbols[i], after[i]
            if not left or j >= n or len(left) + len(symbols[j]) != size:
                continue  # one of the two has been merged elsewhere since
            left = symbols[i] = left + symbols[j]
            symbols[j] = ""
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                pair = left + symbols[k]
                score = get(pair)
                if score is not None:
                    push(agenda, (score, i, len(pair)))
            h = before[i]
            if h >= 0:
                pair = symbols[h] + left
                score = get(pair)
                if score is not None:
                    push(agenda, (score, h, len(pair)))

        return [s for s in symbols if s]

    def _split(self, text: str) -> list[str]:
        return self.units.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def _new(self, units: list[str], fresh: dict[str, bytes]) -> bytes:
        """Ids of a text's units, merging those that this worker has not met lately."""
        known = self.known
        ids = list(map(known.get, units))
        i = -1
        for _ in range(ids.count(None)):
            i = ids.index(None, i + 1)
            u = units[i]
            found = self.old.get(u) or fresh.get(u)
            if found is None:
                found = fresh[u] = np.array(self.merge(u), "<i4").tobytes()
            if len(u) <= CACHE_UNIT_CHARS:
                known[u] = found
            ids[i] = found
        if len(known) > CACHE_UNITS:
            self.known, self.old = {}, known
        return b"".join(ids)

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, without an end id."""
        out, fresh = [], {}
        for text in texts:
            units = self._split(text or "")
            try:
                out.append(b"".join(map(self.known.__getitem__, units)))
            except KeyError:
                out.append(self._new(units, fresh))
        self._check(fresh)
        return out

    def _check(self, fresh: dict[str, bytes]) -> None:
        """Compare new units with the library, each on a line of its own; line ends are byte pieces."""
        line = np.array([self.byte_ids[10]], "<i4").tobytes()
        ours = b"".join([line + ids for ids in fresh.values()])
        text = "".join(["\n" + u for u in fresh]).replace(SPACE, " ")
        theirs = np.array(self.library.encode(text)[1:], "<i4").tobytes()
        if ours != theirs:
            raise ValueError("encoding differs from the sentencepiece library")

    def decode(self, ids) -> str:
        """The text of a list of ids; control ids are silent and the leading space mark is dropped."""
        surface = self.surface
        data = b"".join([surface[i] for i in ids])
        first = next((i for i in ids if i not in self.controls), None)
        if first is not None and data[:1] == b" " and len(surface[first]) and surface[first][:1] == b" ":
            data = data[1:]
        return data.decode("utf-8", "one_mark_per_byte")


@lru_cache(maxsize=2)
def load_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _parts(column: pa.Array, rows: int = 256) -> Iterator[tuple[int, list]]:
    for a in range(0, len(column), rows):
        yield a, column.slice(a, rows).to_pylist()


def _encode(batches: Iterator[pa.RecordBatch], model: bytes, end: bool) -> Iterator[pa.RecordBatch]:
    codec = load_codec(model)
    tail = np.array([codec.end_id] if end else [], "<i4").tobytes()
    for batch in batches:
        for a, texts in _parts(batch.column(batch.num_columns - 1)):
            encoded = [ids + tail for ids in codec.encode_batch(texts)]
            offsets = np.zeros(len(texts) + 1, np.int32)
            np.cumsum([len(ids) // 4 for ids in encoded], out=offsets[1:])
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(encoded))])
            rest = [c.slice(a, len(texts)) for c in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*rest, pa.ListArray.from_arrays(pa.array(offsets), values)], [*batch.schema.names[:-1], "ids"])


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    codec = load_codec(model)
    for batch in batches:
        for a, lists in _parts(batch.column(batch.num_columns - 1)):
            texts = pa.array([codec.decode(ids or []) for ids in lists], pa.string())
            part = batch.slice(a, len(lists))
            yield pa.RecordBatch.from_arrays([*part.columns, texts], [*batch.schema.names, "decoded"])


def model_bytes(model_file: str) -> bytes:
    """The vocabulary file, read once on the driver and sent with the tasks (about half a megabyte)."""
    with open(model_file, "rb") as f:
        return f.read()


def _schema(df: DataFrame, *more: str) -> str:
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema), *more])


def encode(docs: DataFrame, model_file: str, end: bool = True, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``ids``, the piece ids of every whole ``text``.

    Ids equal those of the sentencepiece library without sampling; ``end`` adds
    the end id.  Null and empty texts have only the end id.  Rows are neither
    dropped nor merged; other columns are ignored.
    """
    kept = docs.select(*keep)
    return docs.select(*keep, "text").mapInArrow(partial(_encode, model=model_bytes(model_file), end=end), _schema(kept, "ids array<int>"))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` and ``decoded``, the text of its ``ids``; null ids give an empty text."""
    rest = [c for c in encoded.columns if c not in ("ids", "decoded")]
    df = encoded.select(*rest, "ids")
    return df.mapInArrow(partial(_decode, model=model_bytes(model_file)), _schema(df, "decoded string"))


def encoding_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, one space between) and of the decoded text."""
    return decode(encode(docs, model_file), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
