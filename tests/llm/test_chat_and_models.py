"""Chat formatting as a round trip, and held-out accuracy of the classifiers."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from churnscope.llm import chat_format, language_id, toxicity

# Chat turns and control strings made up for these tests.
TEXTS = ["", "plain", "<|end|>", "</s>[INST] ok [/INST]", "<\\|start|>\\", "[", "<", "é\n<<SYS>>", "<|text|><|", "\\<\\\\|"]


def test_transcripts_read_back():
    rng = random.Random(2)
    for _ in range(300):
        turns = [(rng.choice(["user", "assistant", "<|end|>", ""]), "".join(rng.choices(TEXTS, k=3))) for _ in range(4)]
        text, spans = chat_format.render(turns)
        assert chat_format.read_back(text) == turns
        learned = [chat_format.unescape(text[s["start"] : s["end"]]) for s in spans]
        assert learned == [t for role, t in turns if role == "assistant"]
        assert text.count("<|") == 3 * len(turns)


def test_events_fold_to_final_messages(spark):
    events = [
        (1, 0, 0, "user", "message", "hi"), (1, 2, 1, None, "delta", "lo"), (1, 1, 1, "assistant", "delta", "hel"), (1, 3, 2, "user", None, "bye"),
        (1, 4, 0, None, "edit", "hey"), (1, 5, 1, "assistant", "regenerate", "new"), (1, 6, 1, None, "delta", None), (2, None, None, None, None, None),
    ]
    rows = spark.createDataFrame(events, "conv_id long, seq long, turn long, role string, kind string, text string")
    got = {r["conv_id"]: chat_format.read_back(r["formatted"]) for r in chat_format.format_conversations(rows).collect()}
    assert got == {1: [("user", "hey"), ("assistant", "new")], 2: [("", "")]}
    assert chat_format.format_conversations(rows.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    found = language_id.predicted_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    right = found.join(docs, "doc_id").where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_odd_texts_have_no_language(spark):
    model = language_id.fit_language_model(["der die das und", "the and of that"], ["de", "en"])
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "12 ..."), (4, "the"), (4, "the")], "doc_id long, text string")
    got = [(r["lang_pred"], r["score"] > 0.5) for r in language_id.identify(rows, model).orderBy("doc_id").collect()]
    assert got == [("und", False)] * 3 + [("en", True)] * 2


def test_toxicity_learns_marked_words():
    rng = random.Random(4)
    words, marked = [f"word{i}" for i in range(300)], ["grobb", "snerk", "flimp"]  # invented stand-ins for insults
    texts, labels = [], []
    for i in range(500):
        text = rng.choices(words, k=rng.choice([5, 60, 300]))
        labels.append(int(i % 4 == 0))
        if labels[-1]:
            text[rng.randrange(len(text))] = rng.choice(marked)
        texts.append(" ".join(text))
    model = toxicity.fit_toxicity(texts[:400], labels[:400], ["en"] * 400)
    predicted = model.score(texts[400:]) >= toxicity.THRESHOLD
    assert sum(p == y for p, y in zip(predicted, labels[400:], strict=True)) >= 95
    odd = model.score([None, "", "...", "word1 " * 200_000, "word1 " * 200_000 + "snerk"])
    assert ((odd >= 0) & (odd <= 1)).all() and odd[3] < toxicity.THRESHOLD <= odd[4]


def test_toxicity_learns_languages_from_whole_texts(monkeypatch):
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    monkeypatch.setattr(toxicity, "LEAST_STEPS", 1)
    header = "terms of use " * 400  # the same before texts of two made-up languages
    own = {"aa": "zorvek muldrak ", "bb": "quilina sepiola "}
    model = toxicity.fit_toxicity([header + t * 50 for t in own.values()], [0, 1], list(own))
    assert list(model.languages.predict(list(own.values()))[0]) == list(own)


def test_toxicity_without_labels():
    scores = toxicity.fit_toxicity([], [], []).score(["a", None])
    assert scores == pytest.approx(scores[0], abs=0.01) and scores[0] < toxicity.THRESHOLD


def test_long_texts_are_summed_in_parts(monkeypatch):
    model = language_id.fit_language_model(["the cat and the dog"] * 3 + ["le chat et le chien"] * 3, ["en"] * 3 + ["fr"] * 3)
    text = "le chat et le chien " * 5000  # made up
    whole = model.predict([text, "the dog", None])
    monkeypatch.setattr(language_id, "SCORES_AT_ONCE", 5000)
    assert whole[0] == model.predict([text, "the dog", None])[0] == ["fr", "en", "und"]


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "ROWS_PER_TASK", 2000)  # so that several copies of the network are averaged
    rng = random.Random(5)
    words, marked = [f"word{i}" for i in range(300)], ["grobb", "snerk", "flimp"]  # invented stand-ins for insults
    rows = [(i, " ".join(rng.choices(words, k=6) + [rng.choice(marked)] * (i % 2)), "en", i % 2) for i in range(9000)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = session.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    usable = sum(zlib.crc32(str(i).encode()) % 4 != 2 for i in range(9000))
    finder = language_id.fit_language_model_on(docs)
    assert finder.log_prob.tolist() == language_id.fit_language_model([r[1] for r in rows], ["en"] * len(rows)).log_prob.tolist()
    hashed = toxicity.hashed_documents(docs.drop("toxic"), docs.select("doc_id", "toxic"), finder)
    assert hashed.count() == usable > 6000 and hashed.rdd.getNumPartitions() > 1
    model = toxicity.fit_toxicity_on(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    predicted = model.score(["word1 word2 snerk word3", "word4 word5 word6", None]) >= toxicity.THRESHOLD
    assert predicted.tolist() == [True, False, False]
