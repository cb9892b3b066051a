"""Quality, language and piece models: held-out accuracy and exact round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from enquete.llm import jobs, language, quality
from enquete.llm.pieces import PieceCodec, encode_texts
from tests.conftest import data_root

ODD = [None, "", " \t", "12 34", "a", "🙂", "\x00\x01"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(os.path.join(data_root("sf0.01"), "documents.parquet"))


def odd_docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(ODD)], "doc_id long, text string, score double, lang string")


def test_language_of_held_out_texts(spark, docs):
    held_out = F.col("doc_id") % 4 == 2
    model = language.fit(docs.where(~held_out))
    found = language.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(odd_docs(spark), model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 3, 5, 6)) and odd[4][0] in model.languages
    assert language.fit(docs.where("false")).predict("some text") == ("und", 0.0)


def test_quality_agrees_with_labels_it_never_saw(spark, docs):
    model = quality.fit(docs)
    labels = spark.read.parquet(os.path.join(data_root("sf0.01"), "labels.parquet"))
    rated = quality.rate(docs, model).join(labels, "doc_id")
    right = rated.where(F.col("kept") == (F.col("quality") == 1)).count()
    assert right >= 0.95 * rated.count()
    kept = quality.drop_poor(docs, model)
    assert kept.columns == docs.columns and kept.count() == quality.rate(docs, model).where("kept").count()
    odd = {r["doc_id"]: r["kept"] for r in quality.rate(odd_docs(spark), model).collect()}
    assert not odd[0] and not odd[1] and not odd[2]
    assert quality.fit(docs.where("false")).bias == 0


def test_texts_that_start_well_and_then_loop_are_poor(spark, docs):
    """The looping texts are made up from good ones."""
    labels = spark.read.parquet(os.path.join(data_root("sf0.01"), "labels.parquet"))
    good = docs.join(labels.where("quality = 1"), "doc_id").where("size(split(text, ' ')) > 250").orderBy("doc_id").limit(20)
    starts = [r["text"] for r in good.collect()]
    loops = [t + " " + " ".join(t.split()[:12] * 100) for t in starts]
    few_words = [name for name, *_ in quality.LABELLERS].index("few words")
    vote = lambda text: int(quality.votes(quality.measures(text)[0])[few_words])
    assert {vote(t) for t in starts} == {quality.GOOD} and {vote(t) for t in loops} == {quality.BAD}
    looping = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(loops)], "doc_id long, text string")
    model = quality.fit(docs.select("doc_id", "text").union(looping))
    assert quality.rate(looping, model).where("kept").count() == 0
    assert quality.rate(good, model).where("kept").count() == len(starts) == 20


def test_a_fault_that_few_fitted_texts_have_is_still_told(spark, docs):
    """Control characters are put into good texts for the test; only two such texts are fitted."""
    labels = spark.read.parquet(os.path.join(data_root("sf0.01"), "labels.parquet"))
    good = [r["text"] for r in docs.join(labels.where("quality = 1"), "doc_id").orderBy("doc_id").limit(60).collect()]
    draw = random.Random(7)
    spoilt = ["".join(c + "\x07" * (draw.random() < 0.035) for c in t) for t in good]
    controls = [name for name, *_ in quality.LABELLERS].index("controls")
    voted = [t for t in spoilt if int(quality.votes(quality.measures(t, patterns=False)[0])[controls]) == quality.BAD]
    bad = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(voted)], "doc_id long, text string")
    model = quality.fit(docs.select("doc_id", "text").union(bad.limit(2)))
    assert len(voted) > 50 and quality.rate(bad, model).where("kept").count() == 0


def test_models_are_fitted_to_rows_without_id_and_with_one_id(spark, docs):
    for doc_id in ("null", "7"):
        same = docs.limit(300).withColumn("doc_id", F.expr(f"cast({doc_id} as long)"))
        assert quality.fit(same, sample_rows=50).weights.any()
        assert language.fit(same, per_language=20).languages


def test_votes_are_weighed_by_how_often_labellers_agree():
    chances = quality.weigh_votes({"222": 80, "000": 15, "220": 5, "002": 5})
    assert chances["222"] > 0.9 and chances["000"] < 0.1 and chances["220"] > chances["002"]


def test_pieces_equal_the_library_and_decode_exactly(spark, docs):
    model = jobs.piece_model()
    codec, source = PieceCodec.load(model), SentencePieceProcessor(model_proto=model)
    draw = random.Random(2)
    texts = [r["text"] for r in docs.limit(200).collect()] + [t for t in ODD if t] + [
        "".join(draw.choice("etaoin shrdlu") for _ in range(300)) for _ in range(30)] + ["ab" * 500, " " * 90, "日本語 ok"]
    for text in texts:
        ids = codec.encode(text).tolist()
        assert ids == source.encode(text) and codec.decode(ids) == text
    assert codec.decode(codec.encode("▁x ▁▁")) == "▁x ▁▁"
    found = encode_texts(odd_docs(spark), model).collect()
    assert len(found) == len(ODD) and all(r["restored"] for r in found)
    assert encode_texts(odd_docs(spark).where("false"), model).count() == 0
