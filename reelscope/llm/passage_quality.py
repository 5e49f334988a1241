"""Scoring the quality of documents by their passages (attention-based multiple-instance learning).

Only whole documents are labelled.  Every passage is encoded, gated attention
decides how much each one counts, and the weighted sum of the encoded passages
is scored.  All weights are learned together from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelscope.llm.characters import code_points, ngram_buckets
from reelscope.llm.folds import held_out, sample_per_class
from reelscope.session import ship_with_tasks

ship_with_tasks(__name__)

PASSAGE = 800
PAIR_BITS, TRIPLE_BITS = 8, 11
N_FEATURES = (1 << PAIR_BITS) + 2
# Documents per label that the weights are fitted on; fewer once they have so many passages together.
FIT_PER_LABEL = 1500
FIT_PASSAGES = 40_000
HIDDEN, GATE = 24, 12
KEEP_SCORE = 0.7


def passages(text: str) -> np.ndarray:
    """One row of features for each of a text's passages of about PASSAGE characters.

    Features: how character pairs are spread, how many different triples there
    are (repetition), and the share of triples that fit no other passage size.
    """
    codes = code_points(text)
    n = max(1, -(-len(codes) // PASSAGE))
    edges = np.linspace(0, len(codes), n + 1).astype(np.int64)
    out = np.zeros((n, N_FEATURES), np.float32)
    for i in range(n):
        part = codes[edges[i]:edges[i + 1]]
        triples = np.bincount(ngram_buckets(part, 3, TRIPLE_BITS), minlength=1 << TRIPLE_BITS)
        pairs = np.bincount(ngram_buckets(part, 2, PAIR_BITS), minlength=1 << PAIR_BITS)
        out[i, :-2] = np.sqrt(pairs / max(1, len(part)))
        out[i, -2] = np.count_nonzero(triples) / max(1, len(part))
        out[i, -1] = np.log1p(len(part)) / 10
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class AttentionModel:
    """Encoder, gated attention and scorer over bags of passages."""

    def __init__(self, seed: int = 0):
        r = np.random.default_rng(seed)
        scaled = lambda a, b: (r.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.p = {"encode": scaled(N_FEATURES, HIDDEN) * 4, "encode0": np.zeros(HIDDEN, np.float32),
                  "content": scaled(HIDDEN, GATE), "gate": scaled(HIDDEN, GATE), "attend": scaled(GATE, 1)[:, 0],
                  "score": scaled(HIDDEN, 1)[:, 0], "score0": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """starts: the row of x where each document begins."""
        p = self.p
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(x @ p["encode"] + p["encode0"])
        content, gate = np.tanh(h @ p["content"]), sigmoid(h @ p["gate"])
        e = (content * gate) @ p["attend"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"bag": bag, "h": h, "content": content, "gate": gate, "a": a, "z": z,
                "y": sigmoid(z @ p["score"] + p["score0"])}

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy between scores and labels."""
        p, f = self.p, self.forward(x, starts)
        d_y = ((f["y"] - label) / len(label)).astype(np.float32)
        d_z = d_y[:, None] * p["score"]
        h, bag, a = f["h"], f["bag"], f["a"]
        d_a = (h * d_z[bag]).sum(axis=1)
        d_e = a * (d_a - np.add.reduceat(a * d_a, starts)[bag])
        d_mix = d_e[:, None] * p["attend"]
        d_content = d_mix * f["gate"] * (1 - f["content"] ** 2)
        d_gate = d_mix * f["content"] * f["gate"] * (1 - f["gate"])
        d_h = a[:, None] * d_z[bag] + d_content @ p["content"].T + d_gate @ p["gate"].T
        d_in = d_h * (1 - h ** 2)
        return {"encode": x.T @ d_in, "encode0": d_in.sum(axis=0), "content": h.T @ d_content, "gate": h.T @ d_gate,
                "attend": (f["content"] * f["gate"]).T @ d_e, "score": f["z"].T @ d_y, "score0": d_y.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, passes: int = 30, batch: int = 64,
            rate: float = 0.01) -> AttentionModel:
        """Adam over shuffled batches of documents."""
        order, step = np.random.default_rng(1), 0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for _ in range(passes):
            for chosen in np.array_split(order.permutation(len(bags)), -(-len(bags) // batch)):
                sizes = [len(bags[i]) for i in chosen]
                g = self.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), labels[chosen])
                step += 1
                for k in self.p:
                    first[k] += 0.1 * (g[k] - first[k])
                    second[k] += 0.001 * (g[k] ** 2 - second[k])
                    self.p[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def __call__(self, text: str) -> float:
        return float(self.forward(passages(text), np.array([0]))["y"][0])


def within_passages(sampled: DataFrame, most: int = FIT_PASSAGES) -> list[int]:
    """Ids of the documents, in an order by hash, that come before their label's passages reach most.

    The order does not know lengths, so long documents are as likely as short
    ones, and each label keeps one document at least.  Uses doc_id, quality and
    text of a sample small enough for its ids to pass through the driver.
    """
    sizes = sampled.groupBy("quality", "doc_id").agg(
        F.sum(F.greatest(F.ceil(F.length("text") / PASSAGE), F.lit(1))).alias("n"),
        F.xxhash64("doc_id", F.lit(11)).alias("place")).toPandas().sort_values(["quality", "place", "doc_id"])
    before = sizes.groupby("quality")["n"].cumsum() - sizes["n"]
    return sizes["doc_id"][before < most].tolist()


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = FIT_PER_LABEL) -> AttentionModel | float:
    """Learn from labelled documents that are not held out.

    With labels of one value only, or none, the result is a constant score:
    their mean, or 0.5.
    """
    known = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1) & ~held_out())
    # At most about per_label rows of each of two labels.
    chosen = F.broadcast(sample_per_class(known, "quality", per_label).dropDuplicates(["doc_id"]))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "x": [passages(t).ravel() for t in batch["text"]]})

    texts = docs.select("doc_id", "text").filter(F.col("text").isNotNull()).join(chosen, "doc_id").select(
        "doc_id", "quality", "text")
    ids = docs.sparkSession.createDataFrame([(i,) for i in within_passages(texts)], "doc_id long")
    sampled = (texts.join(F.broadcast(ids), "doc_id").select("doc_id", "quality", "text")
               .mapInPandas(encode, "doc_id long, quality int, x array<float>").toPandas()
               .sort_values("doc_id", kind="stable"))
    label = sampled["quality"].to_numpy(np.float32)
    if len(set(label)) < 2:
        return float(label.mean()) if len(label) else 0.5
    return AttentionModel().fit([np.asarray(x, np.float32).reshape(-1, N_FEATURES) for x in sampled["x"]], label)


def quality_score(text: Column, model: AttentionModel | float) -> Column:
    """Column of scores from 0 to 1; null texts are scored as empty ones."""
    def score(texts: pd.Series) -> pd.Series:
        if isinstance(model, float):
            return pd.Series(np.full(len(texts), model))
        return pd.Series([model(t or "") for t in texts], dtype="float64")

    return F.pandas_udf("double")(score)(text)


def classify_quality(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1 from keep_score on) of every document.

    Uses doc_id and text of docs, doc_id and quality of labels.  Null, empty
    and very long texts are scored whole like any other; repeated rows are
    scored alike; an empty table gives no rows.
    """
    model = fit_quality_model(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= keep_score).cast("int"))
