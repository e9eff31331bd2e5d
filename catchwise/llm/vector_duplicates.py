"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation learnt from a bounded sample turns each vector into a balanced binary code whose bits
flip in proportion to the angle between two vectors.  The code is cut into substrings, and each is
the key of a table: near vectors agree in at least one substring unless every one has a flipped bit.
Only codes travel to the tables.  Where the codes of two vectors that meet differ in few bits, the
original values are fetched and compared in double precision.  A pair that meets in several tables
counts in the first one only.  Each comparison passes on its links as stars around the least vector
that they reach, which join the same vectors as the links themselves.

Equal vectors are one class throughout.  Vectors of each length have a rotation and tables of their
own and link with their like only.  Null and zero vectors, and those with null or non-finite
components, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.blocks import pair_blocks
from catchwise.operators.components import connected_components

COSINE = 0.9
#: About how many vectors of each length a rotation is learnt from.
SAMPLE = 10_000
BLOCK = 2048
#: Vectors that share a key by chance, on average, and the fewest bits of a key.
BUCKET = 256
LEAST_BITS = 8
RECALL = 0.98
#: Codes may differ in as many bits as those of a pair at the threshold, and this many standard deviations more.
SPREADS = 3.5


def learn_rotation(sample: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Directions (dimensions x dimensions) whose signs are the code bits of a vector."""
    _, axes = np.linalg.eigh(sample.T @ sample)
    projected = sample @ axes
    turn, _ = np.linalg.qr(np.random.Generator(np.random.PCG64(11)).normal(size=(sample.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return axes @ turn


def tables(bits: int, vectors: int, cosine: float = COSINE) -> list[np.ndarray]:
    """The code bits that make up each table's key.

    Keys grow with the number of vectors, so that chance meetings stay few.  The first tables share
    no bit; more are drawn at random until a pair at the threshold meets with probability RECALL.
    """
    width = min(bits, max(LEAST_BITS, int(np.ceil(np.log2(max(1, vectors / BUCKET))))))
    meet = (1 - np.arccos(cosine) / np.pi) ** width
    wanted = max(1, int(np.ceil(np.log(1 - RECALL) / np.log(1 - meet))))
    rng, keys = np.random.Generator(np.random.PCG64(12)), []
    while len(keys) < wanted:
        order = rng.permutation(bits)
        keys += [order[i:i + width] for i in range(0, bits - width + 1, width)]
    return keys[:wanted]


def most_bits(bits: int, cosine: float = COSINE) -> float:
    """In how many bits the codes of near vectors may differ."""
    flip = np.arccos(cosine) / np.pi
    return bits * flip + SPREADS * np.sqrt(bits * flip * (1 - flip))


def _keys(code: np.ndarray, parts: list[np.ndarray]) -> np.ndarray:
    return np.stack([code[:, p].astype(np.int64) @ (1 << np.arange(len(p), dtype=np.int64)) for p in parts], 1)


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _pairs(near: np.ndarray, chunk: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Near pairs that this block has to compare and that did not meet in an earlier table, by whose `keys`."""
    np.fill_diagonal(near, False)
    if chunk.min() != chunk.max():
        near &= chunk[:, None] != chunk
    for earlier in keys.T:
        near &= earlier[:, None] != earlier
    return np.nonzero(near)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least member that each of n members reaches by the links a-b, given in both directions."""
    least = np.arange(n)
    while True:
        lower = least.copy()
        np.minimum.at(lower, a, least[b])
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def near_duplicate_vectors(table: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding",
                           cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row; one vector of each component is kept."""
    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    classes = (rows.where(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).groupBy("vector")
               .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).checkpoint())
    lengths = {r["n"]: r["count"] for r in classes.groupBy(F.size("vector").alias("n")).count().where("count > 1").collect()}
    same = classes.withColumn("n", F.size("vector")).where(F.col("n").isin(list(lengths)))

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        rotation = learn_rotation(_unit(sample.sort_values("id")["vector"]))
        return pd.DataFrame({"n": sample["n"].iloc[:1], "rotation": [rotation.tobytes()]})

    share = F.coalesce(*[F.when(F.col("n") == n, F.lit(SAMPLE / count)) for n, count in lengths.items()], F.lit(0.0))
    fitted = same.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("n").applyInPandas(fit, "n int, rotation binary").collect()
    rotations = {r["n"]: np.frombuffer(r["rotation"]).reshape(r["n"], r["n"]) for r in fitted}
    parts = {n: tables(n, lengths[n], cosine) for n in sorted(rotations)}
    numbered = [(n, t) for n in parts for t in range(len(parts[n]))]

    def post(frames):
        for frame in frames:
            for n, group in frame.groupby("n"):
                code = _unit(group["vector"]) @ rotations[n] >= 0
                keys, packed = _keys(code, parts[n]), [c.tobytes() for c in np.packbits(code, axis=1)]
                for t in range(len(parts[n])):
                    yield pd.DataFrame({"id": group["id"], "key": numbered.index((n, t)) << 48 | keys[:, t], "code": packed})

    def earlier_keys(block: pd.DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
        n, t = numbered[int(block["key"].iloc[0]) >> 48]
        code = np.unpackbits(np.stack([np.frombuffer(c, np.uint8) for c in block["code"]]), axis=1, count=n)
        return n, code, _keys(code, parts[n][:t]) if t else np.empty((len(code), 0), np.int64)

    def alike(block: pd.DataFrame) -> pd.DataFrame:
        n, code, keys = earlier_keys(block)
        signs = code * np.float32(2) - 1
        a, _ = _pairs(signs @ signs.T >= n - 2 * most_bits(n, cosine), block["chunk"].to_numpy(), keys)
        return block.iloc[np.unique(a)]

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        x, (_, _, keys) = _unit(block["vector"]), earlier_keys(block)
        ids, copies, chunk = (block[c].to_numpy() for c in ("id", "copies", "chunk"))
        a, b = _pairs(x @ x.T >= cosine, chunk, keys)
        links = np.bincount(a, copies[b], len(ids)).astype(np.int64)
        return pd.DataFrame({"id": ids, "links": links, "near": ids[_roots(len(ids), a, b)]})[links > 0]

    blocks = pair_blocks(same.select("id", "n", "vector").mapInPandas(post, "id long, key long, code binary"), "key", "id", BLOCK // 2)
    candidates = blocks.groupBy("key", "first", "second").applyInPandas(alike, blocks.schema)
    found = (candidates.join(classes, "id").groupBy("key", "first", "second")
             .applyInPandas(compare, "id long, links long, near long").checkpoint())
    linked = connected_components(found, "id", "near").withColumnRenamed("node", "id")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(counts, "id", "left").join(linked, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
