"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and rebuilt: its normaliser, the marker that stands
for a blank, its unigram scores or ranked merges, and the fallback to bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storey.llm.chunks import ChunkEncoder
from storey.llm.tables import packed, slices

MARK = "▁"
_NORMAL, _CONTROL, _BYTE = 1, 3, 6


class PieceModel:
    """A SentencePiece model of either kind (unigram or merges)."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        from tokenizers import Tokenizer, models, normalizers

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        pieces, self.rules = proto.pieces, proto.normalizer_spec
        kind = {1: "unigram", 2: "merges"}.get(proto.trainer_spec.model_type)
        inner = [p.piece for p in pieces if MARK in p.piece.lstrip(MARK)]
        if kind is None or inner or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only unigram and merge models whose blanks lead a piece are supported")
        fallback = proto.trainer_spec.byte_fallback
        unknown = next(i for i, p in enumerate(pieces) if p.type == 2)
        if kind == "unigram":
            self.model = Tokenizer(models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback))
        else:
            plain = {p.piece: i for i, p in enumerate(pieces) if p.type == _NORMAL}
            merges = []
            for piece in sorted(plain, key=lambda p: -pieces[plain[p]].score):
                halves = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
                merges += sorted((h for h in halves if h[0] in plain and h[1] in plain), key=lambda h: (plain[h[0]], plain[h[1]]))
            vocabulary = {p.piece: i for i, p in enumerate(pieces)}
            self.model = Tokenizer(models.BPE(vocabulary, merges, unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback))
        charsmap = self.rules.precompiled_charsmap
        self.normalizer = normalizers.Precompiled(charsmap) if charsmap else None
        self.bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL else " ⁇ ".encode() if p.type == 2 else p.piece.replace(MARK, " ").encode()
            for p in pieces
        ]
        self.chunks = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        texts = [c.replace(" ", MARK) for c in chunks]
        return [e.ids for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def normalise(self, texts: pa.Array) -> pa.Array:
        """Texts as the model sees them, with blanks still blanks."""
        texts = texts.fill_null("")
        if self.normalizer:
            texts = pa.array([self.normalizer.normalize_str(t) for t in texts.to_pylist()], pa.string())
        if self.rules.remove_extra_whitespaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " +", " "), " ")
        if self.rules.add_dummy_prefix:
            texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
        return texts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and the offsets of each text's ids.

        A chunk is a word with the blanks before it; pieces have blanks only in front.
        """
        data, offsets = packed(self.normalise(texts))
        blank = data == 0x20
        opens = blank.copy()
        opens[1:] &= ~blank[:-1]
        opens[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(opens)
        ids, at = self.chunks(data, starts, np.append(starts[1:], len(data)) if len(starts) else starts)
        return ids, at[np.searchsorted(starts, offsets)]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """The model of a file's bytes; kept while the Python worker lives."""
    return PieceModel(model)


def _encode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        pieces = piece_model(model)
        for batch in batches:
            _, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 2_000_000):
                ids, at = pieces.encode(batch.column("text").slice(a, b - a))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns), lists], [*batch.schema.names, "piece_ids"])

    return run


def _decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        pieces = piece_model(model)
        for batch in batches:
            lists = batch.column("piece_ids")
            ids, at = lists.values.to_numpy(), lists.offsets.to_numpy()
            for k in range(0, batch.num_rows, 500):
                part = at[k : k + 501].tolist()
                texts = pa.array([pieces.decode(ids[a:b].tolist()) for a, b in zip(part[:-1], part[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*(c.slice(k, 500) for c in batch.columns), texts], [*batch.schema.names, "decoded"])

    return run


def _encode_and_decode(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Ids of each text and whether they decode to it, without sending either back in between."""

    def run(batches):
        pieces = piece_model(model)
        for batch in batches:
            _, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 500_000):
                texts = batch.column("text").slice(a, b - a)
                ids, at = pieces.encode(texts)
                ids, ends = ids.astype(np.int32), at.tolist()
                same = [pieces.decode(ids[x:y].tolist()) == (t or "") for x, y, t in zip(ends[:-1], ends[1:], texts.to_pylist())]
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), pa.array(np.diff(at)), lists, pa.array(same)], ["doc_id", "n_pieces", "piece_ids", "lossless"])

    return run


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` of ``docs`` with ``piece_ids``, the ids of the whole text; empty for null and empty texts."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_encode(model), f"doc_id {kind}, text string, piece_ids array<int>")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``piece_ids`` stand for."""
    columns = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(_decode(model), f"{columns}, decoded string")


def piece_table(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every document, decoded again to check them: ``doc_id, n_pieces, piece_ids, lossless``."""
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_encode_and_decode(model), f"doc_id {dict(rows.dtypes)['doc_id']}, n_pieces long, piece_ids array<int>, lossless boolean")
