"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and the first four and five bytes of each, as insults are often built
on a common stem.  Besides a weight for each term the machine learns a short vector, and the
product of two terms' vectors is what their meeting in one text adds, such as an insult with the
mention of a group; a linear model cannot learn that.

The machine is fitted on a bounded sample of the labelled documents (`max_examples`, by hash of the
id).  It learns every term that is clearly more frequent in one class (`CONTRAST`), however many they are,
and how these terms act together.  It then scores every text as a whole.  Null and empty texts have no terms and get the score of the bias alone.  With no
labelled example of either class every score is the neutral share of toxic examples, 0 if none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import Texts, mix, slices

TERM_BITS = 20
FACTORS = 8
MAX_EXAMPLES = 10_000
#: How many standard errors apart the shares of toxic and clean examples with a term must be.
CONTRAST = 4
#: The least score of a text that counts as toxic.
TOXIC_FROM = 0.5

#: Letters of any script: ASCII letters and every byte of a longer character.
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) for the terms of all texts, with repeats."""
    texts = Texts(column, lower=True)
    start, end, first = texts.spans(LETTER)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    found, owner = [texts.hashes(start, end)], [text]
    for size in (4, 5):
        long = end - start >= size
        found.append(mix(texts.hashes(start[long], start[long] + size) + np.uint64(size)))
        owner.append(text[long])
    return np.concatenate(owner), (np.concatenate(found) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def telling_terms(examples: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Terms that tell the classes apart, in ascending order."""
    term, held = np.concatenate(examples), np.repeat(toxic, [len(e) for e in examples])
    with_toxic, with_clean = (np.bincount(term[m], minlength=1 << TERM_BITS) for m in (held, ~held))
    n, n_toxic, n_clean = len(toxic), toxic.sum(), (~toxic).sum()
    rate = (with_toxic + with_clean) / n
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1 / n) * (1 / n_toxic + 1 / n_clean))
    return np.flatnonzero(np.abs(with_toxic / n_toxic - with_clean / n_clean) > CONTRAST * spread)


def fit(examples: list[np.ndarray], labels: np.ndarray, rounds: int = 300) -> dict:
    """Term ids, weights and factors of a machine fitted by Adam on logistic loss."""
    n, toxic = len(labels), labels.astype(bool)
    share = float(toxic.mean()) if n else 0.0
    empty = {"terms": np.zeros(0, np.int64), "weights": np.zeros(0, np.float32),
             "factors": np.zeros((0, FACTORS), np.float32)}
    if not 0 < share < 1:
        return empty | {"bias": float(np.clip(np.log((share + 1e-6) / (1 - share + 1e-6)), -14, 14))}
    chosen = telling_terms(examples, toxic)
    x = np.zeros((n, len(chosen)), np.float32)
    for i, e in enumerate(examples):
        x[i, np.flatnonzero(np.isin(chosen, e, assume_unique=True))] = 1
    rng = np.random.Generator(np.random.PCG64(7))
    params = [np.array([np.log(share / (1 - share))]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), FACTORS))]
    params = [p.astype(np.float32) for p in params]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, rounds + 1):
        bias, w, v = params
        xv = x @ v
        z = bias + x @ w + 0.5 * ((xv**2).sum(1) - x @ (v**2).sum(1))
        off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / n
        slopes = [np.array([off.sum()]), x.T @ off + 1e-5 * w, x.T @ (off[:, None] * xv) - v * (x.T @ off)[:, None] + 1e-4 * v]
        for p, g, (m, s) in zip(params, slopes, moments):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return {"terms": chosen, "weights": params[1], "factors": params[2], "bias": float(params[0][0])}


def score(column: pa.Array, model: dict) -> np.ndarray:
    """Probability that each text is toxic."""
    n = len(column)
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[model["terms"]] = np.arange(len(model["terms"]))
    text, term = terms(column)
    at = place[term]
    hit = np.unique(text[at >= 0] * max(1, len(model["terms"])) + at[at >= 0])
    text, at = np.divmod(hit, max(1, len(model["terms"])))
    z = model["bias"] + np.bincount(text, model["weights"][at], n)
    for v in model["factors"].T:
        z += 0.5 * (np.bincount(text, v[at], n) ** 2 - np.bincount(text, v[at] ** 2, n))
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        n = part.num_rows
        text, term = terms(part.column("text"))
        pairs = np.unique(text << TERM_BITS | term)
        bounds = np.searchsorted(pairs >> TERM_BITS, np.arange(n + 1))
        found = (pairs & (1 << TERM_BITS) - 1).astype(np.int32)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"),
                                          pa.array([found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                                         names=["doc_id", "toxic", "terms"])


def _fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "toxic"], kind="stable")
    model = fit([np.frombuffer(t, np.int32).astype(np.int64) for t in rows["terms"]], rows["toxic"].to_numpy())
    return pd.DataFrame({"bias": [model["bias"]], **{k: [model[k].tobytes()] for k in ("terms", "weights", "factors")}})


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> dict:
    """Fit on at most `max_examples` rows of `labels` (doc_id, toxic), joined to their texts.

    The whole sample is one task's work; only the fitted machine reaches the driver, 44 bytes a term of at most 2^20.
    """
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    rows = (docs.join(chosen, "doc_id").select("doc_id", "toxic", "text")
            .mapInArrow(_examples, "doc_id long, toxic int, terms binary")
            .groupBy(F.lit(0).alias("one")).applyInPandas(_fit_group, "bias double, terms binary, weights binary, factors binary").collect())
    if not rows:
        return fit([], np.zeros(0))
    return {"bias": rows[0].bias, "terms": np.frombuffer(rows[0].terms, np.int64), "weights": np.frombuffer(rows[0].weights, np.float32),
            "factors": np.frombuffer(rows[0].factors, np.float32).reshape(-1, FACTORS)}


def scorer(model: dict) -> Callable[..., Column]:
    """A function of a text column that gives the probability that each text is toxic."""
    @F.arrow_udf("double")
    def toxic_share(texts: pa.Array) -> pa.Array:
        parts = slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
        return pa.array(np.concatenate([np.zeros(0), *(score(part.column("text"), model) for part in parts)]))

    return toxic_share


def toxicity_scores(docs: DataFrame, model: dict, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) for every document."""
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), scorer(model)(F.col(text)).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
