"""Token files: one wavelet matrix per shard of the tokenized corpus.

A wavelet matrix holds a sequence as one bit plane per bit of its ids.  With
rank samples beside the planes, a shard answers which token stands where, how
often a token occurs and where, without unpacking the sequence.  Shards are
rows of a Parquet table, so every store that Spark writes to can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storey.llm.chunks import ChunkEncoder
from storey.llm.tables import packed, slices

#: Tokens after which a shard ends with the document at hand.
SHARD_TOKENS = 4_000_000
#: Bits between two rank samples.
STEP = 512
SHARDS = "part int, number int, n_tokens long, doc_ids array<bigint>, starts array<bigint>, bits int, planes binary, zeros array<bigint>, ranks binary"


def _plane(data: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(data, count=n, bitorder="little").view(bool)


class WaveletMatrix:
    """A sequence of token ids as bit planes, highest bit first."""

    def __init__(self, n: int, bits: int, planes: bytes, zeros: list[int], ranks: bytes):
        self.n, self.bits, self.zeros = n, bits, zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(bits, -1)
        self.ranks = np.frombuffer(ranks, np.uint32).reshape(bits, -1)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        width = -(-max(len(ids), 1) // STEP) * STEP // 8
        planes, zeros = np.zeros((bits, width), np.uint8), []
        for k in range(bits):
            one = (ids >> (bits - 1 - k) & 1).astype(bool)
            row = np.packbits(one, bitorder="little")
            planes[k, : len(row)] = row
            low = ids[~one]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[one]])
        counts = np.bitwise_count(planes.view(np.uint64)).reshape(bits, -1, STEP // 64).sum(axis=2)
        ranks = np.concatenate([np.zeros((bits, 1), np.int64), np.cumsum(counts, axis=1)], axis=1).astype(np.uint32)
        return cls(len(ids), bits, planes.tobytes(), zeros, ranks.tobytes())

    def _ones(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        block = i // STEP
        rest = self.planes[k, block * STEP // 8 : -(-i // 8)]
        return int(self.ranks[k, block]) + int(_plane(rest, i - block * STEP).sum())

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        token = 0
        for k in range(self.bits):
            one = self.planes[k, i // 8] >> (i % 8) & 1
            i = self.zeros[k] + self._ones(k, i) if one else i - self._ones(k, i)
            token = token << 1 | int(one)
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        a, b = 0, end
        for k in range(self.bits):
            x, y = self._ones(k, a), self._ones(k, b)
            one = token >> (self.bits - 1 - k) & 1
            a, b = (self.zeros[k] + x, self.zeros[k] + y) if one else (a - x, b - y)
        return a, b

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end``."""
        a, b = self._range(token, self.n if end is None else end)
        return b - a

    def select(self, token: int, nth: int) -> int:
        """Position of occurrence ``nth`` of ``token``, counted from 0."""
        i = self._range(token, self.n)[0] + nth
        for k in range(self.bits - 1, -1, -1):
            one = token >> (self.bits - 1 - k) & 1
            want = i - self.zeros[k] if one else i
            samples = self.ranks[k].astype(np.int64)
            if not one:
                samples = np.arange(len(samples)) * STEP - samples
            block = int(np.searchsorted(samples, want, side="right")) - 1
            bits = _plane(self.planes[k, block * STEP // 8 : (block + 1) * STEP // 8], STEP)
            i = block * STEP + int(np.flatnonzero(bits == bool(one))[want - samples[block]])
        return i

    def tokens(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane up."""
        ids = np.zeros(self.n, np.uint16 if self.bits <= 16 else np.uint32)
        for k in range(self.bits - 1, -1, -1):
            one = _plane(self.planes[k], self.n)
            above = np.empty_like(ids)
            above[~one] = ids[: self.zeros[k]]
            above[one] = ids[self.zeros[k] :] | ids.dtype.type(1 << (self.bits - 1 - k))
            ids = above
        return ids


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> tuple[ChunkEncoder, int]:
    """Encoder and vocabulary size of a tokenizer; kept while the Python worker lives."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    return ChunkEncoder(lambda chunks: [e.ids for e in model.encode_batch_fast(chunks, add_special_tokens=False)]), model.get_vocab_size()


def encode_words(encoder: ChunkEncoder, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of texts given as bytes, and the offsets of each text's ids.

    The tokenizer drops white space, so no token crosses a blank or a line end.
    """
    inside = (data != 0x20) & (data != 0x0A)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before, after = np.append(True, ~inside[:-1]), np.append(~inside[1:], True)
    starts = np.flatnonzero(inside & (before[: len(data)] | breaks[:-1]))
    ends = np.flatnonzero(inside & (after[: len(data)] | breaks[1:])) + 1
    ids, at = encoder(data, starts, ends)
    return ids, at[np.searchsorted(starts, offsets)]


def _encode(tokenizer: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        encoder, vocabulary = word_encoder(tokenizer)
        bits = max(vocabulary - 1, end_id, 1).bit_length()
        part, number = TaskContext.get().partitionId(), 0
        held, docs, sizes = [], [], []

        def shard():
            ids, starts = np.concatenate(held), np.concatenate([[0], np.cumsum(np.concatenate(sizes))[:-1]])
            m = WaveletMatrix.build(ids, bits)
            row = {"part": part, "number": number, "n_tokens": m.n, "doc_ids": pa.concat_arrays(docs), "starts": starts, "bits": bits, "planes": m.planes.tobytes(), "zeros": m.zeros, "ranks": m.ranks.tobytes()}
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

        for batch in batches:
            data, offsets = packed(batch.column("text"))
            for a, b in slices(offsets, 2_000_000):
                ids, at = encode_words(encoder, data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                held.append(np.insert(ids, at[1:], end_id))
                docs.append(batch.column("doc_id").slice(a, b - a))
                sizes.append(np.diff(at) + 1)
                if sum(map(len, held)) >= SHARD_TOKENS:
                    yield shard()
                    held, docs, sizes, number = [], [], [], number + 1
        if held:
            yield shard()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Tokenizes ``docs(doc_id, text)`` in ascending ``doc_id`` order into a table of shards at ``path``.

    ``tokenizer`` is the JSON text of a tokenizer whose pre-tokenizer drops
    white space.  Null texts count as empty; every document ends with
    ``end_id``.  Null ids come first, rows that repeat an id in any order.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_encode(tokenizer, end_id), SHARDS).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            s = {name: batch.column(name)[row] for name in batch.schema.names}
            ids = WaveletMatrix(s["n_tokens"].as_py(), s["bits"].as_py(), s["planes"].as_py(), s["zeros"].as_py(), s["ranks"].as_py()).tokens().astype("<u4")
            docs, starts = s["doc_ids"].values, s["starts"].values.to_numpy()
            ends = np.append(starts[1:], len(ids))
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([docs, pa.array(starts + s["before"].as_py()), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(shards: DataFrame) -> DataFrame:
    """Directory of a shard table, read back from its ids: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it in the whole corpus.
    """
    before = F.sum("n_tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    # one small row per shard
    offsets = shards.select("part", "number", "n_tokens").select("part", "number", F.coalesce(before, F.lit(0)).alias("before"))
    return shards.join(offsets, ["part", "number"]).mapInArrow(_documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
