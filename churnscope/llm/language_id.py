"""Language identification: multinomial naive Bayes over hashed character n-grams.

The model is a small matrix of log probabilities, fitted on a bounded sample
and broadcast. Whole texts are scored in Arrow batches: every n-gram of a
batch is hashed and looked up at once, and the columns are summed per text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnscope.llm.sums import SCHEMA, summed, vector_rows
from churnscope.llm.text import chunks_by_size
from churnscope.sources.tables import read_table

UNKNOWN = "und"
ORDERS = (1, 2, 3)  # n-gram lengths
BUCKETS = 1 << 16
SAMPLE_PER_LANGUAGE = 1000  # documents to fit on
SCORES_AT_ONCE = 1 << 21  # characters times languages; longer texts are summed in parts
HELD_OUT = 2  # remainder of crc32(id) modulo 4


def is_held_out(id_col: str) -> Column:
    """A fixed quarter of the documents, kept from all fitting."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == HELD_OUT, F.lit(False))


def ngram_buckets(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of all texts (one row per order), and where each text starts.

    Texts are set apart by line breaks; every character that isn't a letter counts as a space.
    """
    points = np.frombuffer("\n".join([*texts, " "]).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).copy()
    lengths = np.fromiter((len(t.lower()) + 1 for t in texts), dtype=np.int64, count=len(texts))
    points[(points < 0x80) & ((points < 97) | (points > 122))] = 32
    out, rolled = np.empty((len(ORDERS), len(points)), dtype=np.uint32), np.zeros(len(points), dtype=np.uint32)
    for k in range(max(ORDERS)):
        rolled[: len(points) - k] = rolled[: len(points) - k] * np.uint32(0x01000193) + points[k:]
        if k + 1 in ORDERS:
            out[ORDERS.index(k + 1)] = ((rolled ^ np.uint32(k)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 16)
    return out[:, :-1], np.concatenate([[0], np.cumsum(lengths)])


@dataclass
class LanguageModel:
    languages: list[str]
    log_prob: np.ndarray  # BUCKETS x languages, of a bucket given the language
    prior: np.ndarray

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its probability; ``und`` and 0 for a text without a letter."""
        plain = [t or "" for t in texts]
        size = max(SCORES_AT_ONCE // len(self.languages), 1 << 10)
        parts = [(i, t[a : a + size]) for i, t in enumerate(plain) for a in range(0, len(t) or 1, size)]
        total = np.tile(self.prior, (len(texts), 1))
        for a, b in chunks_by_size([p for _, p in parts], size):
            rows, first = ngram_buckets([p for _, p in parts[a:b]])
            for row in rows:
                # A part starts at its first character and every part holds its line break, so no stretch is empty.
                np.add.at(total, [i for i, _ in parts[a:b]], np.add.reduceat(self.log_prob[row], first[:-1], axis=0))
        chance = np.exp(total - total.max(axis=1, keepdims=True))
        best = chance.argmax(axis=1)
        known = np.fromiter((any(map(str.isalpha, t)) for t in plain), dtype=bool, count=len(plain))
        names = [self.languages[k] if letters else UNKNOWN for k, letters in zip(best, known, strict=True)]
        return names, np.where(known, chance.max(axis=1) / chance.sum(axis=1), 0)


def model_of_counts(names: Sequence[str], counts: np.ndarray, documents: Sequence[int]) -> LanguageModel:
    """A model from counts of n-grams (BUCKETS x languages) and of documents per language."""
    share = np.maximum(np.array(documents, dtype=np.float64), 1)
    return LanguageModel(list(names), np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(share / share.sum()))


def fit_language_model(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    """Count n-grams per language, with half a count added to every bucket."""
    names = sorted(set(languages)) or [UNKNOWN]
    counts = np.full((BUCKETS, len(names)), 0.5)
    for text, language in zip(texts, languages, strict=True):
        rows, _ = ngram_buckets([text])
        counts[:, names.index(language)] += np.bincount(rows.ravel(), minlength=BUCKETS)
    return model_of_counts(names, counts, [sum(x == n for x in languages) for n in names])


def fit_language_model_on(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """The same model from every row with a text and a language, counted by Spark."""

    def run(batches):
        counts = {}
        for batch in batches:
            for text, language in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                mine = counts.setdefault(language, np.zeros(BUCKETS + 1))
                mine[:-1] += np.bincount(ngram_buckets([text])[0].ravel(), minlength=BUCKETS)
                mine[-1] += 1
        yield from vector_rows(counts)

    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    found = summed(rows.mapInArrow(run, SCHEMA)) or {UNKNOWN: np.zeros(BUCKETS + 1)}
    names = sorted(found)
    return model_of_counts(names, np.stack([found[n][:-1] for n in names], axis=1) + 0.5, [found[n][-1] for n in names])


def language_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], list[str]]:
    """Whole texts and languages to fit on: at most ``per_language`` documents of each language.

    Documents are chosen by a hash of their id, so the sample is the same in
    every run; held-out documents and rows without a text or language never count.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull() & ~is_held_out(id_col)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = usable.select("id", "lang").distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    rows = usable.join(chosen, ["id", "lang"], "left_semi").select("lang", "text").collect()
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row. Null, empty and letterless texts are ``und`` with score 0."""
    matrix = docs.sparkSession.sparkContext.broadcast(model.log_prob)
    languages, prior = model.languages, model.prior
    names = [id_col, "lang_pred", "score"]

    def run(batches):
        shared = LanguageModel(languages, matrix.value, prior)
        for batch in batches:
            found, scores = shared.predict(batch.column(1).to_pylist())
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string()), pa.array(scores)], names)

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, from a model fitted on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(*language_sample(docs, "doc_id", "text", "lang"))
    return identify(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
