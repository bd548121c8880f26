"""Language identification on made-up languages: held-out accuracy, odd texts, very long texts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellcast.llm import language

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["sch", "ung", "eit", "ver", "lo"], "cc": ["щи", "ка", "ре", "ту", "но"]}
SCHEMA = "doc_id bigint, text string, lang string, certain int"


def speech(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(i, speech(rng, lang, rng.randint(3, 60)), lang, 0) for i, lang in enumerate(rng.choices(["aa", "aa", "aa", "bb", "cc"], k=600))]
    rows += [(None, None, "aa", 0), (1, "", "bb", 0), (2, "ka lo", None, 0), (3, "12 + 3", "cc", 0)]
    return language.fit_language(spark.createDataFrame(rows, SCHEMA), sample=300)


def test_held_out_texts(spark, model):
    rng = random.Random(2)
    rows = [(i, speech(rng, lang, 12), lang, 0) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    found = spark.createDataFrame(rows, SCHEMA).select("lang", language.predict_language(model, F.col("text")).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in found) >= 175
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_odd_texts(spark, model):
    rows = [(0, None, None, 0), (1, "", None, 0), (2, "123 -- !", None, 0), (3, "щ", None, 0)]
    found = spark.createDataFrame(rows, SCHEMA).orderBy("doc_id").select(language.predict_language(model, F.col("text")).alias("p")).collect()
    assert [(r["p"]["lang"], r["p"]["score"]) for r in found[:3]] == [("und", 0.0)] * 3
    assert found[3]["p"]["lang"] == "cc"


def test_mixed_scripts_are_uncertain(model):
    rng = random.Random(3)
    mixed = " ".join(speech(rng, lang, 5) for lang in ["aa", "bb", "cc"] * 4).lower().encode()
    assert model.chances(pa.array([mixed], pa.binary())).max() < model.limit


def test_long_texts_are_read_whole(model, monkeypatch):
    rng = random.Random(4)
    texts = [speech(rng, "aa", 300).encode(), b"", speech(rng, "cc", 300).encode() + speech(rng, "bb", 290).encode()]
    whole = model.chances(pa.array(texts, pa.binary()))
    monkeypatch.setattr(language, "GROUP_BYTES", 100)
    assert abs(model.chances(pa.array(texts, pa.binary())) - whole).max() < 1e-9


def test_no_or_one_known_language(spark):
    none = spark.createDataFrame([], SCHEMA)
    texts = spark.createDataFrame([(1, "ka", None, 0)], SCHEMA)
    found = [texts.select(language.predict_language(language.fit_language(known), F.col("text"))["lang"]).first()[0]
             for known in (none, texts.withColumn("lang", F.lit("aa")))]
    assert found == ["und", "aa"]
