"""Ids in binary files: exact round trips, damage, and order over several files."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from enquete.llm import id_coder, id_files, jobs
from enquete.llm.id_coder import BLOCK, Damaged, decode_frame, encode_frame
from tests.conftest import data_root


@pytest.mark.parametrize("n", [1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 77])
def test_frames_give_their_ids_back(n):
    draw = np.random.default_rng(n)
    for top in (1, 700, 2**32):
        ids = draw.integers(0, top, n).astype("<u4")
        for sample in (ids, np.tile(ids[:40], n // 40 + 1)[:n]):
            assert (decode_frame(encode_frame(sample)) == sample).all()


def test_predictions_pay_off():
    """Ids that follow from the last two take far less room than their frequencies would give."""
    draw = np.random.default_rng(3)
    phrases = draw.integers(0, 5000, (40, 12))
    ids = phrases[draw.integers(0, 40, 4000)].reshape(-1).astype("<u4")
    share = np.bincount(ids)[np.unique(ids)] / len(ids)
    assert 8 * len(encode_frame(ids)) < 0.5 * len(ids) * -(share * np.log2(share)).sum()


def test_damage_is_noticed():
    frame = bytearray(encode_frame(np.arange(9000, dtype="<u4") % 300))
    for at in (0, 5, 9, 30, len(frame) // 2, len(frame) - 40):
        bad = frame.copy()
        bad[at] ^= 255
        with pytest.raises(Damaged):
            decode_frame(bytes(bad))
    with pytest.raises(Damaged):
        decode_frame(bytes(frame[:-8]))
    with pytest.raises(ValueError, match="0"):
        encode_frame(np.zeros(0, dtype="<u4"))


def texts():
    """Made-up texts with all kinds of white space and signs."""
    draw = random.Random(4)
    signs = ["a", "word", "Word", "'s", "'ll", "1", "23", ",", ".", " ", " ", "  ", "   ", "\n", "\t", "\r\n", "\x1f", "\xa0",
             " ", "é", "日本", "🙂", "<|endoftext|>", "̀"]
    return ["", " ", "   x", "x ", *["".join(draw.choices(signs, k=draw.randint(1, 60))) for _ in range(400)]]


def test_parts_encode_as_the_whole_text(spark):
    words = id_files.WordEncoder(jobs.byte_tokenizer(), most=50)
    whole = Tokenizer.from_buffer(jobs.byte_tokenizer())
    whole.encode_special_tokens = True
    given = [r["text"] for r in spark.read.parquet(os.path.join(data_root("odd"), "documents.parquet")).collect() if r["text"]]
    for some in (texts(), given, texts()[:30]):
        for text, ids in zip(some, words.encode(some), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_words_are_encoded_once_whatever_sign_follows():
    words = id_files.WordEncoder(jobs.byte_tokenizer())
    text = " ".join(f"{word}{sign}" for word in "one two three four five six".split() for sign in ",.;:!?)\n")  # made up for the test
    whole = Tokenizer.from_buffer(jobs.byte_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode([text])[0], "<u4").tolist() == whole
    assert len(words.known) < 30


def test_wide_white_space_stays_with_the_blank_behind_it():
    """Letters that end in the same byte as such white space are no reason to cut elsewhere."""
    words, whole = id_files.WordEncoder(jobs.byte_tokenizer()), Tokenizer.from_buffer(jobs.byte_tokenizer())
    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    some = [f"{a}{space} {b}" for space in spaces for a in ("", "x", "à", "x.") for b in ("y", " y", "é ", "")]
    for text, ids in zip(some, words.encode(some), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_parts_are_told_apart_when_the_tokenizer_changes_texts():
    """Composed signs have fewer bytes than the text, which then can't tell where a part ends."""
    tokenizer = Tokenizer.from_buffer(jobs.byte_tokenizer())
    tokenizer.normalizer = normalizers.NFC()
    some = ["cafe\u0301 e\u0301te\u0301 noir", " e\u0301", "plain words ", "a\u0300 la carte"]  # made up for the test
    found = id_files.WordEncoder(tokenizer.to_str().encode()).encode(some)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_checksum_of_parts():
    draw = random.Random(5)
    for _ in range(50):
        parts = [draw.randbytes(draw.choice([0, 1, 4, 999])) for _ in range(4)]
        total = 0
        for i, part in enumerate(parts):
            total ^= id_files.crc32_before(zlib.crc32(part), sum(map(len, parts[i + 1:])))
        assert total == zlib.crc32(b"".join(parts))


def expected(rows):
    """Start, size and checksum by document, from one list of all ids."""
    tokenizer = Tokenizer.from_buffer(jobs.byte_tokenizer())
    start, found = 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4")
        found.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    return found


def test_documents_are_found_again(spark, monkeypatch):
    """Small frames, so that documents reach over several; columns have the names used inside."""
    monkeypatch.setattr(id_files, "FRAME_IDS", 500)
    draw = random.Random(6)
    rows = [(i, draw.choice([None, "", "a b", "some words " * draw.randint(1, 900)])) for i in range(60)] + [(None, "no id")]
    draw.shuffle(rows)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, part int, data string")
    path = os.path.join(tempfile.mkdtemp(prefix="ids-"), "t")
    id_files.write_ids(docs, path, jobs.byte_tokenizer(), 2)
    assert sorted(map(tuple, id_files.checksums(spark, path).collect()), key=lambda r: r[1]) == expected(rows)
    pieces = id_files.read_ids(spark, path).orderBy("start", F.desc("after")).collect()
    assert len(pieces) > len(rows) and sum(len(r["ids"]) for r in pieces) == sum(r[2] for r in expected(rows))


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "one"), (7, "two words"), (7, "one"), (3, "x")], "doc_id long, text string")
    for rows, n in ((docs, 4), (docs.where("false"), 0)):
        path = os.path.join(tempfile.mkdtemp(prefix="ids-"), "t")
        id_files.write_ids(rows, path, jobs.byte_tokenizer(), 2)
        found = id_files.checksums(spark, path).orderBy("start").collect()
        assert len(found) == n and (not n or [r["doc_id"] for r in found] == [3, 7, 7, 7])


def test_job_on_the_stored_documents(spark):
    rows = spark.read.parquet(os.path.join(data_root("sf0.001"), "documents.parquet")).select("doc_id", "text").collect()
    found = jobs.training_id_files(spark, data_root("sf0.001")).orderBy("start").collect()
    assert list(map(tuple, found)) == expected(rows)
    assert id_coder.BLOCK * id_coder.LANES == id_files.FRAME_IDS
