"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings (a word's own and that of its stem, its first
bytes), filters of several widths slide over the whole text, and the largest
response of each filter decides. The network learns from every labelled
document in rounds: each task trains a copy on its own rows, and the steps of
all copies are averaged. Decision thresholds are calibrated per language on
the same documents; the language is predicted from the text.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.flags import bit_table, flagged
from churnscope.llm.language_id import LanguageModel, fit_language_model, fit_language_model_on, is_held_out
from churnscope.llm.sums import SCHEMA, summed, vector_rows
from churnscope.llm.text import ALNUM, WordHasher, chunks_by_size
from churnscope.sources.tables import read_table

THRESHOLD = 0.3  # scores from here on are toxic
ROWS_PER_TASK = 1 << 14  # labelled documents that one copy of the network learns from; more where Spark merges small partitions
LEVELS = 64  # steps of a threshold, to one of log-odds
BUCKETS = 1 << 15
STEM_BYTES = 4
SIZE = 8  # of an embedding
WIDTHS = (1, 2, 3)
FILTERS = 6  # of each width
EPOCHS = 6
LEAST_STEPS = 600
BATCH = 32
RATE = 0.01
WORDS_AT_ONCE = 1 << 17


def word_buckets(hasher: WordHasher, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (own, stem) and where each text starts.

    Before each text stand as many empty words (row 0) as the widest filter
    holds, so no window spans two texts and a text without words has one.
    """
    words, first, stems = hasher.hash([t.lower() for t in texts], STEM_BYTES)
    gap = max(WIDTHS)
    begins = first[:-1] + gap * np.arange(len(texts))
    out = np.zeros((2, len(words) + gap * (len(texts) + 1)), dtype=np.int32)
    at = np.arange(len(words)) + gap * (np.searchsorted(first, np.arange(len(words)), side="right"))
    out[0, at] = 1 + words % np.uint64(BUCKETS - 1)
    out[1, at] = 1 + stems % np.uint64(BUCKETS - 1)
    return out, begins


@dataclass
class TextCnn:
    own: np.ndarray  # BUCKETS x SIZE
    stem: np.ndarray
    filters: list[np.ndarray]  # per width: width x SIZE x FILTERS
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 7) -> TextCnn:
        """Embeddings start near zero, so words that the sample lacks hardly count."""
        rng = np.random.default_rng(seed)
        table = lambda: (rng.normal(0, 0.001, (BUCKETS, SIZE)) * (np.arange(BUCKETS) > 0)[:, None]).astype(np.float32)
        filters = [rng.normal(0, 0.5 / np.sqrt(k), (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(table(), table(), filters, np.full(n, 0.1, np.float32), rng.normal(0, 0.5, n).astype(np.float32), np.zeros(1, np.float32))

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """Every filter at every word."""
        x = self.own[rows[0]] + self.stem[rows[1]]
        n = rows.shape[1] - max(WIDTHS) + 1
        return np.concatenate([sum(x[j : j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1)

    def score(self, hasher: WordHasher, texts: Sequence[bytes]) -> np.ndarray:
        """The log-odds of each whole text."""
        return self.score_rows(*word_buckets(hasher, texts))

    def score_rows(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log-odds of texts given as the rows of their words."""
        most = np.full((len(begins), len(self.bias)), -np.inf, dtype=np.float32)
        span, gap = rows.shape[1], max(WIDTHS)
        for a in range(0, span - gap + 1, WORDS_AT_ONCE):
            b = min(a + WORDS_AT_ONCE, span - gap + 1)
            low, high = np.searchsorted(begins, a, side="right") - 1, np.searchsorted(begins, b)
            cuts = np.maximum(begins[low:high], a) - a
            most[low:high] = np.maximum(most[low:high], np.maximum.reduceat(self.responses(rows[:, a : b + gap - 1]), cuts, axis=0))
        return np.maximum(most + self.bias, 0) @ self.weights + self.offset[0]

    def parameters(self) -> list[np.ndarray]:
        return [self.own, self.stem, *self.filters, self.bias, self.weights, self.offset]

    def vector(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parameters()])

    def move(self, by: np.ndarray) -> None:
        """Add a vector to all parameters."""
        for p, part in zip(self.parameters(), np.split(by, np.cumsum([p.size for p in self.parameters()])[:-1]), strict=True):
            p += part.reshape(p.shape).astype(p.dtype)

    def step(self, texts: list[np.ndarray], labels: np.ndarray, moments: dict) -> None:
        """One Adam step; only the winning window of a filter learns."""
        rows = np.concatenate(texts, axis=1)
        begins = np.cumsum([0, *(t.shape[1] for t in texts[:-1])])
        rows = np.pad(rows, ((0, 0), (0, max(WIDTHS))))
        out = self.responses(rows)
        ends = [*begins[1:], out.shape[0]]
        where = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(begins, ends, strict=True)])
        pooled = np.take_along_axis(out, where, axis=0) + self.bias
        hidden = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(hidden @ self.weights + self.offset[0]))) - labels) / len(labels)
        back = (error[:, None] * self.weights) * (pooled > 0)
        grads = {"weights": hidden.T @ error, "offset": error.sum(keepdims=True), "bias": back.sum(axis=0)}
        own, stem = np.zeros_like(self.own), np.zeros_like(self.stem)
        for i, (k, f) in enumerate(zip(WIDTHS, self.filters, strict=True)):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            at, g = where[:, part], back[:, part]
            grads[i] = np.zeros_like(f)
            for j in range(k):
                r = rows[:, at + j]
                x = self.own[r[0]] + self.stem[r[1]]
                grads[i][j] = np.einsum("nfs,nf->sf", x, g)
                g_x = g[:, :, None] * f[j].T
                np.add.at(own, r[0], g_x)
                np.add.at(stem, r[1], g_x)
        own[0] = stem[0] = 0
        grads |= {"own": own, "stem": stem}
        moments["t"] = t = moments.get("t", 0) + 1
        for name, g in grads.items():
            p = self.filters[name] if isinstance(name, int) else getattr(self, name)
            m, v = moments.setdefault(name, (np.zeros_like(p), np.zeros_like(p)))
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= (RATE * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)).astype(np.float32)


@dataclass
class ToxicityModel:
    network: TextCnn
    languages: LanguageModel
    cuts: dict[str, float]  # log-odds from which a text of the language is toxic
    default: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD`` is the calibrated cut of the text's own language."""
        raw, hasher = np.zeros(len(texts)), WordHasher(ALNUM)
        data = [(t or "").encode("utf-8", "replace") for t in texts]
        for a, b in chunks_by_size(data):
            raw[a:b] = self.network.score(hasher, data[a:b])
        cut = np.array([self.cuts.get(x, self.default) for x in self.languages.predict(texts)[0]])
        return 1 / (1 + np.exp(-np.clip(raw - cut + np.log(THRESHOLD / (1 - THRESHOLD)), -500, 500)))


def best_cut(raw: np.ndarray, labels: np.ndarray, rows: np.ndarray | None = None) -> float:
    """The middle of the gap that gives the best F1; between the classes if one is missing.

    With ``rows``, each score stands for so many rows, and ``labels`` says how many of them are toxic.
    """
    order = np.argsort(-raw, kind="stable")
    hits = np.cumsum(labels[order])
    count = np.arange(1, len(raw) + 1) if rows is None else np.cumsum(rows[order])
    f1 = 2 * hits / (count + max(labels.sum(), 1))
    best = int(f1.argmax())
    if not labels.any():
        return float(max(raw.max(initial=0), 0) + 1)
    values = raw[order]
    return float((values[best] + values[best + 1]) / 2 if best + 1 < len(raw) else values[best] - 1)


def fit_toxicity(texts: Sequence[str], labels: Sequence[int], languages: Sequence[str | None], seed: int = 7) -> ToxicityModel:
    """A model from a few texts in memory: train on four fifths and calibrate on all. Without rows, every text gets the same low score."""
    network, hasher, rng = TextCnn.fresh(seed), WordHasher(ALNUM), np.random.default_rng(seed)
    known = [(t, x) for t, x in zip(texts, languages, strict=True) if x is not None]
    finder = fit_language_model([t for t, _ in known], [x for _, x in known])
    y = np.array(labels, dtype=np.float32)
    if not len(y):
        return ToxicityModel(network, finder, {}, 10.0)
    data = [t.encode("utf-8", "replace") for t in texts]
    rows = [word_buckets(hasher, [t])[0] for t in data]
    order = rng.permutation(len(rows))
    train = order[: max(1, len(rows) * 4 // 5)]
    moments: dict = {}
    for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(train))):
        shuffled = rng.permutation(train)
        for a in range(0, len(shuffled), BATCH):
            pick = shuffled[a : a + BATCH]
            network.step([rows[i] for i in pick], y[pick], moments)
    raw = np.concatenate([network.score(hasher, data[a:b]) for a, b in chunks_by_size(data)])
    found = np.array(finder.predict(texts)[0])
    cuts = {x: best_cut(raw[found == x], y[found == x]) for x in set(found) if y[found == x].sum() >= 10}
    return ToxicityModel(network, finder, cuts, best_cut(raw, y))


def hashed_documents(docs: DataFrame, labels: DataFrame, finder: LanguageModel) -> DataFrame:
    """``toxic``, the predicted ``lang`` and the embedding rows (``words``) of every labelled document with a text.

    Texts are hashed where they are read, so only these rows, a fraction of
    the texts, are shuffled and written. Held-out documents never count. The
    rows stand in a random order that is the same in every run.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out("doc_id")).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    count = usable.count()
    table = docs.sparkSession.sparkContext.broadcast(bit_table(usable.select(F.xxhash64("doc_id")), count))
    names = ["doc_id", "place", "lang", "words"]

    def run(batches):
        hasher = WordHasher(ALNUM)
        for batch in batches:
            batch = batch.filter(pa.array(flagged(table.value, batch.column(1).to_numpy().view(np.uint64))))
            texts = batch.column(2).to_pylist()
            words = [word_buckets(hasher, [t.encode("utf-8", "replace")])[0].astype(np.uint16).tobytes() for t in texts]
            found = finder.predict(texts)[0] if texts else []
            yield pa.record_batch([*batch.columns[:2], pa.array(found, pa.string()), pa.array(words, pa.binary())], names)

    rows = docs.where("text is not null").select("doc_id", F.xxhash64("doc_id"), F.col("text").cast("string"))
    hashed = rows.mapInArrow(run, f"doc_id {rows.dtypes[0][1]}, place long, lang string, words binary")
    # A merge join shuffles both sides, so texts are hashed by many tasks even if few copies learn.
    joined = hashed.join(usable.hint("merge"), "doc_id").coalesce(count // ROWS_PER_TASK + 1)
    return joined.sortWithinPartitions("place", "toxic", "words").select("toxic", "lang", "words").checkpoint()


def _unpacked(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(w, dtype=np.uint16).reshape(2, -1).astype(np.int32) for w in words.to_pylist()]


def one_round(rows: DataFrame, network: TextCnn, passes: int, seed: int) -> np.ndarray:
    """Train a copy of the network in every task; the mean step of each parameter over the copies that moved it."""
    start = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        mine, rng, moments = copy.deepcopy(start.value), np.random.default_rng(seed), {}
        for batch in batches:
            texts, y = _unpacked(batch.column("words")), batch.column("toxic").to_numpy().astype(np.float32)
            for _ in range(passes):
                order = rng.permutation(len(texts))
                for a in range(0, len(order), BATCH):
                    pick = order[a : a + BATCH]
                    mine.step([texts[i] for i in pick], y[pick], moments)
        step = mine.vector() - start.value.vector()
        yield from vector_rows({"step": step, "moved": step != 0})

    found = summed(rows.select("toxic", "words").mapInArrow(run, SCHEMA))
    return found["step"] / np.maximum(found["moved"], 1)


def calibrated_cuts(rows: DataFrame, network: TextCnn) -> tuple[dict[str, float], float]:
    """The best threshold of each language with at least ten toxic documents, and that of all documents."""
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches):
        for batch in batches:
            texts, raw = _unpacked(batch.column("words")), np.zeros(batch.num_rows)
            for a in range(0, len(texts), BATCH):
                part = texts[a : a + BATCH]
                raw[a : a + BATCH] = shared.value.score_rows(np.concatenate(part, axis=1), np.cumsum([0, *(t.shape[1] for t in part[:-1])]))
            level = np.floor(np.clip(raw, -500, 500) * LEVELS).astype(np.int64)
            yield pa.record_batch([batch.column("lang"), pa.array(level), batch.column("toxic")], ["lang", "level", "toxic"])

    levels = rows.mapInArrow(run, "lang string, level long, toxic int").groupBy("lang", "level").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
    found = levels.toPandas()
    cut = lambda t: best_cut((t["level"].to_numpy() + 0.5) / LEVELS, t["hits"].to_numpy(), t["n"].to_numpy())
    return {x: cut(t) for x, t in found.groupby("lang") if t["hits"].sum() >= 10}, cut(found.groupby("level", as_index=False)[["n", "hits"]].sum())


def fit_toxicity_on(docs: DataFrame, labels: DataFrame, seed: int = 7) -> ToxicityModel:
    """A model from every labelled document that isn't held out. Without any, every text gets the same low score."""
    network, finder = TextCnn.fresh(seed), fit_language_model_on(docs.where(~is_held_out("doc_id")))
    rows = hashed_documents(docs, labels, finder)
    count = rows.count()
    if not count:
        return ToxicityModel(network, finder, {}, 10.0)
    passes = max(1, -(-LEAST_STEPS * BATCH // (EPOCHS * count)))
    for i in range(EPOCHS):
        network.move(one_round(rows, network, passes, seed + i))
    return ToxicityModel(network, finder, *calibrated_cuts(rows, network))


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` for every row. Null and empty texts are scored as texts without words."""

    def run(batches):
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1).to_pylist()), pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.dtypes[0][1]}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows that aren't toxic, unchanged. Nothing is shuffled."""
    place = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            yield batch.filter(pa.array(model.score(texts) < THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model fitted on labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_on(docs, read_table(spark, data_dir, "labels"))
    return toxicity_scores(docs, model).select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
