"""Token files: exact round trips, the tokenizer's own ids, damaged files."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factsheets.llm import token_files as T

ODD = ["", None, " ", "  two  spaces ", "a b", "a  b\n c\n\n d \n e", "# 2", "x <|endoftext|> y<|endoftext|>", "don't we'll 's 12 34", "é ü 漢字   x   y", "tab\tand\r\nline", "a ́b ć d", "zero​ width \x1c z"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected(texts, path):
    plain = Tokenizer.from_file(path)
    return [np.array([*plain.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for t in texts]


def test_ids_are_those_of_the_tokenizer(tokenizer):
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(rng.choices("ab1 \n.'é ", k=60)) for _ in range(400)]
    texts += [" ".join(rng.choices(["it's", "end.", "(a)", "b\nc", "<|endoftext|>", "x<|endoftext|>.", "...", "'s", "é!", "12,", "½.", "\n", "", "\u200d."], k=20)) for _ in range(200)]
    small = T.ByteTokenizer(tokenizer, remember=5)
    for encoder in (T.ByteTokenizer(tokenizer), small):
        assert [np.frombuffer(ids, encoder.code).tolist() for part in (texts[:50], texts[50:]) for ids in encoder.encode(part)] == [np.frombuffer(x[:-4], "<u4").tolist() for x in expected(texts, tokenizer)]


def test_new_words_are_encoded_in_short_texts(tokenizer):
    encoder = T.ByteTokenizer(tokenizer)
    library, asked = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = " ".join(a + b + c for a in "abcdefghij" for b in "klmnopqrst" for c in "uvwxyzabcd")
    assert np.frombuffer(encoder.encode([text])[0], encoder.code).tolist() == library.encode(text, add_special_tokens=False).ids
    assert max(map(len, asked)) < 1000 < len(text)


@pytest.mark.parametrize("n", [0, 1, 5, 2048, 50_001])
def test_blocks_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype(np.uint32)
    coder = T.Coder(T.frequencies({int(i): int(c) for i, c in zip(*np.unique(ids, return_counts=True))} or {7: 1}))
    block = coder.encode(ids)
    assert (coder.decode(block, n) == ids).all()
    if n > 2048:
        p = np.unique(ids, return_counts=True)[1] / n
        assert len(block) - 8 * T.CODERS < 1.02 * n * -(p * np.log2(p)).sum() / 8 + 100
        with pytest.raises(ValueError):
            coder.decode(block[:-4], n)


def test_documents_round_trip(spark, tokenizer, tmp_path, monkeypatch):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choices(["the", "of", "anred", "ion."], k=rng.randint(0, 400))) for _ in range(80)] + ["word " * 30_000]
    order = list(range(-5, len(texts) - 5))
    rng.shuffle(order)
    docs = spark.createDataFrame([(i, texts[i + 5], 0) for i in order], "doc_id long, text string, start int").repartition(5)
    files = T.store_documents(docs, f"{tmp_path}/files", tokenizer)
    got = {r["doc_id"]: r for r in T.read_token_files(spark, f"{tmp_path}/files", files).collect()}
    start = 0
    for i, ids in enumerate(expected(texts, tokenizer)):
        r = got[i - 5]
        assert (bytes(r["ids"]), r["start"], r["n_tokens"], r["ids_crc32"]) == (ids, start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(got) == len(texts)


def test_any_block_can_be_read_alone_and_damage_is_found(spark, tmp_path):
    ids = np.random.default_rng(0).integers(0, 300, 2_500_000).astype("<u4")
    rows = [(i, bytearray(part.tobytes())) for i, part in enumerate(np.split(ids, [10, 1_500_000, 1_500_001]))]
    files = T.write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary").coalesce(1), f"{tmp_path}/f")
    found = {r["doc_id"]: bytes(r["ids"]) for r in T.read_token_files(spark, f"{tmp_path}/f", files).collect()}
    assert found == {i: bytes(data) for i, data in rows}
    table = np.frombuffer((tmp_path / "f/frequencies").read_bytes(), "<i8").astype(np.int64)
    coder = T.Coder(table)
    for r in files.collect():
        data = bytearray((tmp_path / "f" / r["file"]).read_bytes())
        blocks = T.checkpoints(data)["blocks"]
        last = np.frombuffer(T.decode_block(data, blocks[-1], coder), "<u4")
        assert (last == ids[r["start"] + r["n_tokens"] - len(last) : r["start"] + r["n_tokens"]]).all()
        data[blocks[0]["at"] + 20_000 if blocks[0]["length"] > 30_000 else blocks[0]["at"] + 3] ^= 1
        with pytest.raises(ValueError):
            T.decode_block(data, blocks[0], coder)


def test_no_documents(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    files = T.store_documents(none, f"{tmp_path}/none", tokenizer)
    assert files.count() == T.read_token_files(spark, f"{tmp_path}/none", files).count() == 0


def test_plain_words_are_not_searched_for_special_tokens(tokenizer):
    encoder, searched = T.ByteTokenizer(tokenizer), []

    class Noted:
        def search(self, piece):
            searched.append(piece)

    encoder.alone = Noted()
    found = encoder.encode(["zorb quinx\nzorb, 3"])[0]
    assert np.frombuffer(found, encoder.code).tolist() == encoder.tokenizer.encode("zorb quinx\nzorb, 3", add_special_tokens=False).ids
    assert " quinx" not in searched and " 3" in searched


def test_a_column_is_encoded_at_once_and_a_repeated_word_looked_up_once(tokenizer):
    encoder, looked_up = T.ByteTokenizer(tokenizer), []

    class Noted(dict):
        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

    encoder.known = Noted()
    texts = [*ODD, "été à “la” mer\n\nÉtat,\nune mer " * 500, None, "  x　 y \n z", "end <|endoftext|>\n. x"]
    column = pa.array(["before", *texts], pa.string()).slice(1)
    end = np.array([2], encoder.code).tobytes()
    found = encoder.encode_column(column, end).to_pylist()
    assert [np.frombuffer(ids, encoder.code).tolist() for ids in found] == [np.frombuffer(x, "<u4").tolist() for x in expected(texts, tokenizer)]
    assert len(looked_up) == len(set(looked_up)) < 100


def test_long_pieces_are_not_remembered(tokenizer):
    encoder = T.ByteTokenizer(tokenizer)
    text = "漢字" * 400 + " plain " + "x" * 300
    assert encoder.encode([text, text]) == [np.array(encoder.tokenizer.encode(text).ids, encoder.code).tobytes()] * 2
    assert " plain" in encoder.known and max(map(len, encoder.known)) <= 100
