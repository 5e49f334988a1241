"""Language identification by sparse logistic regression on character n-grams.

Features are TF-IDF weights of hashed character n-grams.  Document
frequencies come from every document that may be learned from; the weights
are fitted on a bounded sample per language by follow-the-regularised-leader
with elastic-net penalties, and a temperature set on the part of the sample
left out of the fit turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.characters import code_points, ngram_buckets
from reelscope.llm.folds import held_out, sample_per_class
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

BITS = 14
ORDERS = (1, 2, 3)
# Documents per language that the weights are fitted on.
FIT_PER_LANGUAGE = 800
UNKNOWN = "und"


def term_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams and how often each occurs."""
    codes = code_points(text.lower())
    counts = sum(np.bincount(ngram_buckets(codes, n, BITS), minlength=1 << BITS) for n in ORDERS)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf[used]
        return x / max(np.linalg.norm(x), 1e-12)

    def probabilities(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return softmax(self.features(used, counts) @ self.weights[used] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = self.probabilities(*term_counts(text))
        return self.languages[int(p.argmax())], float(p.max())


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_weights(rows: list, labels: np.ndarray, n_classes: int, passes: int = 3, alpha: float = 1.0,
                beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Follow-the-regularised-leader, one document at a time; rows are (buckets, values).

    A weight stays exactly 0 until its gradients outweigh l1; l2 holds the rest back.
    """
    z, n = np.zeros((1 << BITS, n_classes)), np.zeros((1 << BITS, n_classes))
    order = np.random.default_rng(0)

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(passes):
        for i in order.permutation(len(rows)):
            used, x = rows[i]
            zi, ni = z[used], n[used]
            w = weights(zi, ni)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            g = x[:, None] * error
            step = (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha
            z[used] = zi + g - step * w
            n[used] = ni + g * g
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest, from a grid of 0.005 to 20.

    One label in a few hundred is taken to be wrong at random, or faultless
    scores would call for probabilities of 1.
    """
    doubt = 1 / (len(labels) + 2)
    target = np.full(scores.shape, doubt / scores.shape[1])
    target[np.arange(len(labels)), labels] += 1 - doubt
    grid = np.geomspace(0.005, 20, 121)
    loss = [-(target * np.log(softmax(scores / t) + 1e-300)).sum(axis=1).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[term_counts(text)[0]] += 1
                found[-1] += 1
        yield pd.DataFrame({"bucket": np.flatnonzero(found), "n": found[found > 0]})

    total = np.zeros((1 << BITS) + 1, np.int64)
    summed = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for r in summed.collect():  # one number per bucket, whatever the size of the corpus
        total[r["bucket"]] = r["n"]
    return total[:-1], int(total[-1])


def fit_language_model(docs: DataFrame, per_language: int = FIT_PER_LANGUAGE) -> LanguageModel:
    """Learn from the texts and languages of documents that are not held out."""
    known = docs.select("doc_id", "text", "lang").filter(
        ~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    frequency, n_texts = document_frequencies(known)
    idf = np.log((1 + n_texts) / (1 + frequency)) + 1

    ids = sample_per_class(known.select("doc_id", "lang"), "lang", per_language).select("doc_id").distinct()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [term_counts(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"],
                                "used": [u.astype(np.int32) for u, _ in terms],
                                "n": [c.astype(np.int32) for _, c in terms]})

    sampled = known.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "lang").mapInPandas(
        count, "doc_id long, lang string, used array<int>, n array<int>").toPandas()
    sampled = sampled.sort_values("doc_id", kind="stable")
    languages = sorted(sampled["lang"].unique())
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, len(languages))))
    if not languages:
        return model
    labels = np.searchsorted(languages, sampled["lang"])
    rows = [(np.asarray(u), model.features(np.asarray(u), np.asarray(c))) for u, c in zip(sampled["used"], sampled["n"])]
    later = np.arange(len(rows)) % 5 == 4
    model.weights = fit_weights([r for r, x in zip(rows, later) if not x], labels[~later], len(languages))
    if later.any():
        scores = np.array([x @ model.weights[u] for (u, x), k in zip(rows, later) if k])
        model.temperature = fit_temperature(scores, labels[later])
    return model


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct column of lang_pred and score."""
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return F.pandas_udf("lang_pred string, score double")(predict)(text)


def identify_languages(docs: DataFrame, per_language: int = FIT_PER_LANGUAGE) -> DataFrame:
    """doc_id, held_out, lang_pred and score (0 to 1) of every document.

    Uses doc_id, text and, to learn from, lang.  Texts that are null or have no
    letter get ``und`` with score 0, and so do all where no document has a
    language to learn.  Equally likely languages go to the first by name;
    repeated rows are labelled alike; an empty table gives no rows.
    """
    model = fit_language_model(docs, per_language)
    return docs.select("doc_id", held_out().alias("held_out"), language_of(F.col("text"), model).alias("found")
                       ).select("doc_id", "held_out", "found.*")
