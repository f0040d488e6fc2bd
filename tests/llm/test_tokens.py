import os
import random
import zlib

import numpy as np
import pytest

from storey.llm.pieces import PieceModel, decode_pieces, encode_pieces, piece_table
from storey.llm import token_files
from storey.llm.token_files import WaveletMatrix, read_token_files, write_token_files

# Made-up texts that hold control strings of tokenizers and unusual blanks.
ODD = [" lead  two   three \n\n x\ttab ", "<|endoftext|> </s> <s> <unk> <0x0A>", "日本語 😀 é́ ▁ under_score", "İstanbul ΟΔΟΣ\r\nIT'S 1234 a b"]


def folder_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("bits", [1, 9, 17])
def test_wavelet_matrix(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 5000).astype(np.uint32)
    m = WaveletMatrix.build(ids, bits)
    assert (m.tokens() == ids).all() and [m.access(i) for i in range(0, 5000, 97)] == ids[::97].tolist()
    token = int(ids[40])
    where = np.flatnonzero(ids == token)
    assert m.count(token) == len(where) and m.count(token, 1700) == (where < 1700).sum()
    assert [m.select(token, n) for n in range(min(len(where), 50))] == where[:50].tolist()


def test_token_files_hold_what_the_tokenizer_returns(spark, odd_texts, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SHARD_TOKENS", 1000)
    rng = random.Random(1)
    texts = odd_texts + ODD + [" ".join(rng.choice(["one", "two", "Three's", "4four", "!?"]) for _ in range(rng.randrange(300))) for _ in range(50)]
    rows = [(k * 37 % 211, t) for k, t in enumerate(texts)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), open(folder_file("word_bpe_49k.json")).read(), 2, str(tmp_path / "t"))
    got = {r[0]: tuple(r[1:]) for r in read_token_files(spark.read.parquet(str(tmp_path / "t"))).collect()}
    model, start = Tokenizer.from_file(folder_file("word_bpe_49k.json")), 0
    for i, text in sorted(rows):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_pieces_equal_the_sentencepiece_library(spark, odd_texts):
    import sentencepiece

    path = folder_file("piece_bpe_32k.model")
    texts = odd_texts + ODD
    model = open(path, "rb").read()
    got = {r.doc_id: r for r in piece_table(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert got[i].piece_ids == known.encode(text or "") and got[i].n_pieces == len(got[i].piece_ids)
        assert got[i].lossless == ("▁" not in (text or ""))  # the marker itself reads as a blank
    back = decode_pieces(encode_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model), model)
    assert all(r.decoded == (r.text or "").replace("▁", " ") for r in back.collect())


def test_unigram_model():
    import pyarrow as pa
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁ab", -1, 1), ("▁a", -2, 1), ("b", -2.5, 1), ("c", -3, 1), ("▁", -4, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.remove_extra_whitespaces = True
    ids, at = PieceModel(proto.SerializeToString()).encode(pa.array(["ab  abc ", None, "c"]))
    assert ids.tolist() == [1, 1, 4, 5, 4] and at.tolist() == [0, 3, 3, 5]


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(empty, open(folder_file("word_bpe_49k.json")).read(), 2, str(tmp_path / "e"))
    assert read_token_files(spark.read.parquet(str(tmp_path / "e"))).count() == 0
    assert piece_table(empty, open(folder_file("piece_bpe_32k.model"), "rb").read()).count() == 0
