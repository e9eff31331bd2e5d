"""Near-duplicate documents by their shared word shingles, found through MinHash signatures.

1. Every text becomes its set of 5-word shingles and a signature of 48 coordinates.  Documents
   with equal sets are one class from here on, however many copies there are.
2. Classes are posted under each coordinate-value pair.  Two classes that agree in at least 25
   coordinates must share one among the 24 rarest pairs of each, so only those prefixes are
   merged; pairs posted once are skipped.  Prefixes that meet tie classes into families.
3. Inside a family each class is looked up in the postings of the others, agreeing coordinates
   are counted, and classes above the match threshold are confirmed on their full shingle sets.
   A class that already hangs together with another is not compared with it again, so a thousand
   copies cost a thousand comparisons rather than a million.

Sets of similarity 0.75 agree in 36 coordinates on average; fewer than 25 happens once in ten
thousand such pairs.  Each class is linked to others by its own confirmed links only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import Texts, mix, slices, windows
from catchwise.llm.blocks import pair_blocks
from catchwise.operators.components import connected_components
from catchwise.operators.lookup import lookup

SHINGLE_WORDS = 5
COORDINATES = 48
MATCHES = 25
PERCENT = 75
BLOCK = 2048
#: Bits cut from a coordinate's 64.  With 32 left, unrelated texts share values by chance once there are millions.
SHORTEN = np.uint64(0)

_SEEDS = np.random.Generator(np.random.PCG64(48)).integers(0, 2**64, COORDINATES, np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts end to end, and where each text's begin.

    A text of fewer than five words has its whole word sequence as its only shingle.
    """
    texts = Texts(column, lower=True)
    start, end, first = texts.words()
    words, hashes = np.diff(first), texts.hashes(start, end)
    found, at = windows(hashes, first, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), words)[at]
    for size in range(1, SHINGLE_WORDS):
        whole, at = windows(hashes, first, size)
        text = np.repeat(np.arange(len(texts)), words)[at]
        short = words[text] == size
        found, owner = np.append(found, whole[short]), np.append(owner, text[short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The least value of each coordinate's hash over each set; all sets must have members."""
    out = np.empty((len(bounds) - 1, COORDINATES), np.uint64)
    for k, seed in enumerate(_SEEDS):
        out[:, k] = np.minimum.reduceat((shingles * seed ^ (shingles >> np.uint64(31))) * seed >> SHORTEN, bounds[:-1])
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, bounds = shingle_sets(part.column("text"))
        size = np.diff(bounds)
        full = np.flatnonzero(size)
        signed = [None] * len(size)
        key = np.zeros(len(size), np.int64)
        if len(full):
            starts = bounds[:-1][full]
            key[full] = np.add.reduceat(mix(shingles), starts).view(np.int64)
            rows = signatures(shingles, np.append(starts, len(shingles)))
            for i, row in zip(full.tolist(), rows):
                signed[i] = row.tobytes()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(size, pa.int64()), pa.array(key), pa.array(signed, pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "signature"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        shingles, bounds = shingle_sets(part.column("text"))
        sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _postings(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, where each one's posting list begins, and all lists end to end."""
    order = np.argsort(values, kind="stable")
    distinct, begin = np.unique(values[order], return_index=True)
    return distinct, np.append(begin, len(order)), owner[order]


def block_links(signature: np.ndarray, sets: list[np.ndarray], chunk: np.ndarray) -> list[tuple[int, int]]:
    """Confirmed links that connect whatever belongs together in one block, as few as needed.

    With two chunks only pairs across them count, as the others meet in blocks of their own.
    """
    n = len(sets)
    across = chunk.min() != chunk.max()
    keyed = mix(signature + np.arange(COORDINATES, dtype=np.uint64))
    distinct, begin, lists = _postings(keyed.ravel(), np.repeat(np.arange(n), COORDINATES))
    places = np.searchsorted(distinct, keyed)
    waiting, links = np.ones(n, bool), []
    for seed in range(n):
        queue = [seed] if waiting[seed] else []
        waiting[seed] = False
        while queue:
            i = queue.pop()
            matches = np.bincount(np.concatenate([lists[begin[p]:begin[p + 1]] for p in places[i]]), minlength=n)
            near = np.flatnonzero((matches >= MATCHES) & waiting & ((chunk != chunk[i]) if across else True))
            for j in near.tolist():
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= PERCENT * (len(sets[i]) + len(sets[j]) - common):
                    waiting[j] = False
                    links.append((i, j))
                    queue.append(j)
    return links


def _confirm(block: pd.DataFrame) -> pd.DataFrame:
    signature = np.stack([np.frombuffer(x, np.uint64) for x in block["signature"]])
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"]]
    links = np.array(block_links(signature, sets, block["chunk"].to_numpy()), np.int64).reshape(-1, 2)
    ids = block["doc_id"].to_numpy()
    return pd.DataFrame({"left": ids[links[:, 0]], "right": ids[links[:, 1]]})


def families(classes: DataFrame) -> DataFrame:
    """(doc_id, family) of the classes whose rarest coordinate-value pairs meet."""
    values = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES - 1)),
                         lambda k: F.xxhash64(k, F.substring("signature", k * 8 + 1, F.lit(8))))
    posts = classes.select("doc_id", F.explode(values).alias("pair"))
    shared = posts.groupBy("pair").agg(F.count("*").alias("n"), F.min("doc_id").alias("head")).where("n > 1")
    prefix = COORDINATES - MATCHES + 1
    met = (posts.join(shared, "pair").groupBy("doc_id")
           .agg(F.sort_array(F.collect_list(F.struct("n", "pair", "head"))).alias("met"))
           .where(F.size("met") > COORDINATES - prefix)
           .select("doc_id", F.explode(F.slice("met", F.lit(1), F.size("met") - (COORDINATES - prefix))).alias("m")))
    return (connected_components(met.select("doc_id", F.col("m.head").alias("head")).distinct(), "doc_id", "head")
            .select(F.col("node").alias("doc_id"), F.col("component").alias("family")))


def near_duplicate_groups(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document; one of each group is kept.

    Null and empty texts have no shingles, link with nothing and are kept.  Rows that repeat an id
    stay rows of their own.  Ids must be whole numbers; a null id takes part in no link.
    """
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    signed = slim.mapInArrow(_signed, "doc_id long, n_shingles long, set_key long, signature binary").checkpoint()
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key", "n_shingles")
               .agg(F.min("doc_id").alias("doc_id"), F.min("signature").alias("signature")))
    family = families(classes).join(classes.select("doc_id", "signature"), "doc_id").checkpoint()
    sets = (slim.join(family.select("doc_id"), "doc_id", "left_semi")
            .mapInArrow(_with_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]))
    blocks = pair_blocks(family.join(sets, "doc_id"), "family", "doc_id", BLOCK // 2, "shingles")
    links = blocks.groupBy("family", "first", "second").applyInPandas(_confirm, "left long, right long")
    linked = connected_components(links, "left", "right")
    key = F.struct("set_key", "n_shingles").alias("set")
    groups = (classes.select(key, F.col("doc_id").alias("node")).join(linked, "node", "left")
              .select("set", F.coalesce("component", "node").alias("component_id")))
    # A text may have very many copies, all with the same set.
    return (lookup(signed.select("doc_id", "n_shingles", key), groups, "set")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
