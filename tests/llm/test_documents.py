"""Operators on single documents against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellcast.llm import decontaminate, licences, packing, quality, secrets, toxicity

SCHEMA = "doc_id bigint, text string, overlap int, secrets int, score double, extra string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts):
    """Rows with ids from 0 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, 1, 0.5, None) for i, t in enumerate(texts)], SCHEMA)


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_overlap(text, items, window):
    words, found = words_of(text), set()
    hit = [False] * len(words)
    for name, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for start in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[start : start + size]:
                    hit[at : at + size] = [True] * size
                    found.add(name)
    return len(words), sum(hit), sorted(found - {None})


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_overlaps_equal_brute_force(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "été", "x1"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 7])))) for i in range(8)]
    items += [("8", None), ("9", "--"), (None, "a b c x1 a"), ("1", items[1][1])]
    texts = [" ".join(rng.choices(vocabulary, k=n)).replace(" ", rng.choice([" ", "; ", "\n"])) for n in (0, 1, 4, 9, 60, 400)]
    texts += [None, "", "A B-C", texts[3]]
    found = decontaminate.find_overlaps(
        documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"), window=4, block_bytes=block_bytes
    )
    rows = found.select("doc_id", "extra", "overlap", decontaminate.hit_words(F.col("overlap")).alias("hit")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = row["overlap"]["n_words"], row["hit"], row["overlap"]["items"]
        assert own == brute_overlap(texts[row["doc_id"]], items, 4)


def test_overlaps_of_empty_tables(spark):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.find_overlaps(documents(spark, []), none).count() == 0
    row = decontaminate.find_overlaps(documents(spark, ["a b"]), none).first()
    assert row["overlap"]["n_words"] == 2 and row["overlap"]["items"] == []


def test_secret_forms(spark):
    # every credential here is made up for the test
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    texts = [
        None,
        "",
        "nothing to see: a plain sentence = fine",
        f'é token = "{digest}" then {key}',
        "PassWord: short, password=long-enough-1",
        "passphrase: 'x9$Lq!v2#Zp7&Wm' and passphrase: password123",
        "secret: secret: abcdefghijk",
    ]
    rows = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id")
    spans = [[(secrets.KINDS[s["kind"]], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["secrets"]] for r in rows.collect()]
    assert spans[0] == spans[1] == spans[2] == spans[6] == []
    assert spans[3] == [("assign", f'token = "{digest}'), ("hex", digest), ("access", key)]
    assert spans[4] == [("assign", "password=long-enough-1")]
    assert spans[5] == [("guess", "x9$Lq!v2#Zp7&Wm")]
    clean = rows.select(secrets.redact(F.col("text"), F.col("secrets")).alias("text")).collect()
    assert [r["text"] for r in clean[:3]] == texts[:3]
    assert clean[3]["text"] == 'é [secret]" then [secret]'
    assert clean[4]["text"] == "PassWord: short, [secret]"


def test_guess_bits_follow_structure():
    easy = ["password", "qwertyuiop", "aaaaaaaaaaaa", "2024-05-17", "dragon1234", "abababababab"]
    hard = ["x9$Lq!v2#Zp7", "tq7vkzw0pmrd", "Zr4!kQ9@wTn2"]  # made up for the test
    assert max(map(secrets.guess_bits, easy)) < secrets.SECRET_BITS < min(map(secrets.guess_bits, hard))


def test_long_values_are_found_whole(spark):
    value = "".join(random.Random(5).choices("abcdefghijkXYZ0189$%", k=5000))  # made up for the test
    texts = [f'secret_key="{value}" end', f"auth: {value} end"]
    rows = secrets.find_secrets(documents(spark, texts)).select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("text"))
    assert {r["doc_id"]: r["text"] for r in rows.collect()} == {0: 'secret_key="[secret]" end', 1: "auth: [secret] end"}


def test_words_of_the_documents_are_no_secrets(spark):
    # the values are made up for the test; one that only credentials hold is no word, however often it is used
    texts = ["Kerberos explains everything.", "We use kerberos for everything", "auth: kerberos", "pass: everything"]
    texts += ["pass: tqvkzwpmrdxh", "auth: tqvkzwpmrdxh", "pwd: kerberos-x9$Lq!v2#Zp7"]
    rows = secrets.find_secrets(documents(spark, texts)).collect()
    assert {r["doc_id"]: len(r["secrets"]) for r in rows} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1, 5: 1, 6: 1}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_best_fit_places_every_item_once(lengths):
    bins = packing.best_fit(np.array(lengths, np.int64), 50)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 50 for b in bins)
    assert len(bins) <= 1.5 * -(-sum(lengths) // 50) + 1


@pytest.mark.parametrize("items_per_task", [50_000, 12])
def test_packing_round_trip(spark, items_per_task):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["The", "café", "x=1,", "naïve\tword", "<|endoftext|>", "\n"], k=rng.randrange(90))) for _ in range(60)]
    texts += [None, "", " ", "word " * 700]
    rows = packing.pack_sequences(documents(spark, texts), path, capacity=64, items_per_task=items_per_task).collect()
    tokenizer, pieces, sequences = Tokenizer.from_file(path), {}, {}
    for r in rows:
        pieces[r["doc_id"], r["piece"]] = r
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part, row = ids[start : start + 64], pieces.pop((i, piece))
            assert (row["start"], row["length"], row["ids_crc32"]) == (start, len(part), zlib.crc32(part.tobytes()))
    assert not pieces
    for members in sequences.values():
        members.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in members] == [sum(r["length"] for r in members[:i]) for i in range(len(members))]
        assert sum(r["length"] for r in members) <= 64
    assert packing.pack_sequences(documents(spark, []), path).count() == 0


def test_licences_match_in_canonical_form(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT' and length(text) > 100").first()["text"]
    other = mit.replace("<year> <copyright holders>", "1999 A. Nobody").replace("sublicense", "sublicence").upper().replace("\n", " \r\n ")
    texts = [mit, other, mit + " more", None, "", "...", "first line\nreleased under the MIT licence\nAll rights reserved"]
    rows = licences.find_licences(documents(spark, texts), known).orderBy("doc_id").collect()
    assert [r["licence"] for r in rows] == ["MIT", "MIT", None, None, None, None, None]
    assert rows[6]["notices"] == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert rows[3]["digest"] == hashlib.sha256(b"").hexdigest() and rows[3]["notices"] == []


def test_common_licences_are_known(spark):
    known = licences.known_licences(spark)
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "GFDL-1.3", "CC0-1.0", "Artistic-1.0-Perl"]
    whole = {r["licence"]: r["text"] for r in known.orderBy(F.length("text")).collect()}
    texts = [whole[n].replace("\n", "\r\n").upper() for n in names] + [whole["GPL-3.0"].split("How to Apply")[0]]
    rows = licences.find_licences(documents(spark, texts), known).orderBy("doc_id").collect()
    assert min(map(len, texts)) > 5000 and [r["licence"] for r in rows] == [*names, "GPL-3.0"]


def labelled_corpus(spark, make, n=240):
    """Made-up documents of two kinds by id; the last 40 have no label."""
    rng = random.Random(11)
    texts = [make(rng, i % 2) for i in range(n)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(n - 40)] + [(None, 1), (0, None)], "doc_id bigint, label int")
    return texts, labels


def prose(rng, words=("river", "stone", "light", "of", "the", "under", "a", "morning", "walks")):
    return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(rng.randrange(2, 6)))


def test_quality_is_learned_from_lines(spark):
    def make(rng, good):
        text = prose(rng)
        return text if good else text.split("\n")[0] + "\n" + text.upper().replace(" ", "!! ") * 2

    texts, labels = labelled_corpus(spark, make)
    docs = documents(spark, [*texts, None, "", "\n\n", "word " * 30_000])
    model = quality.fit_quality(docs.select("doc_id", "text"), labels)
    scores = [r["s"] for r in docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(200, 240)]) >= 0.95


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    counts = np.array([1, 3, 2])
    good, moves = rng.normal(size=6), rng.normal(size=(2, 2))
    chances, pairs = quality.Chain(counts).marginals(good, moves)
    expected, expected_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        states = np.array(np.meshgrid(*[[0, 1]] * n, indexing="ij")).reshape(n, -1).T
        weight = np.exp([s @ good[at : at + n] + sum(moves[a, b] for a, b in zip(s, s[1:], strict=False)) for s in states])
        weight /= weight.sum()
        expected += list(weight @ states)
        for s, w in zip(states, weight, strict=True):
            for a, b in zip(s, s[1:], strict=False):
                expected_pairs[a, b] += w
        at += n
    assert np.allclose(chances, expected) and np.allclose(pairs, expected_pairs)


def test_toxicity_is_learned_from_expressions(spark):
    def make(rng, toxic):
        words = prose(rng).split(" ")
        # invented insults, told apart only by how they begin
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), "zgrub" + rng.choice(["ak", "le", "isto", "und"]))
        return " ".join(words)

    texts, labels = labelled_corpus(spark, make)
    docs = documents(spark, [*texts, None, "", "....", "river " * 30_000])
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), labels)
    scores = [r["s"] for r in docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert all(0 <= s <= 1 for s in scores) and max(scores[240:]) < 0.3
    assert np.mean([(scores[i] >= 0.3) == (i % 2 == 1) for i in range(200, 240)]) >= 0.95


def test_smoothed_chances_sum_to_one():
    rng = np.random.default_rng(4)
    counts = rng.poisson(0.02, toxicity.PLACES)
    shared = toxicity.shared_chances(counts)
    assert np.allclose(shared.reshape(-1, 32).sum(axis=1), 1)
    assert np.allclose(toxicity.interpolate(counts, shared).reshape(-1, 32).sum(axis=1), 1)


def test_models_without_labels(spark):
    docs, none = documents(spark, ["a", None]), spark.createDataFrame([], "doc_id bigint, label int")
    for fit, score in ((quality.fit_quality, quality.quality_score), (toxicity.fit_toxicity, toxicity.toxicity_score)):
        model = fit(docs.select("doc_id", "text"), none)
        assert [r[0] for r in docs.select(score(model, F.col("text"))).collect()] == [0.5, 0.5]


def test_many_credentials_in_one_text_take_time_in_proportion():
    """Made-up lines of credentials; doubling them must not take four times as long."""
    import time

    def seconds(lines):
        text = "\n".join(f"password = value-{i:08d} and auth: 'x9$Lq!v2#{i:08d}'" for i in range(lines))
        start = time.perf_counter()
        assert len(secrets.find_spans(text)) >= lines
        return time.perf_counter() - start

    seconds(500)
    assert seconds(16_000) < 6 * seconds(4_000) + 0.5


def test_labels_without_documents_take_no_place_in_the_sample(spark):
    good, bad = "A calm and plain sentence about rivers.\n" * 3, "BUY!!! NOW!!! $$$ 999 !!!\n" * 3
    texts = documents(spark, [good, bad] * 10)
    labels = spark.range(20_000).selectExpr("id as doc_id", "int(1 - id % 2) as label")
    model = quality.fit_quality(texts, labels, limit=50)
    scores = [r[0] for r in texts.orderBy("doc_id").select(quality.quality_score(model, F.col("text"))).collect()]
    assert min(scores[::2]) > 0.5 > max(scores[1::2])
    assert quality.fit_quality(texts, labels.where("doc_id > 100")).score([b"x"])[0] == 0.5
    found = toxicity.fit_toxicity(texts, labels, curve_documents=50)
    assert found.curve is not None
