"""Hard negatives: rows of another label that come close to an anchor, but not as close as its positives.

The score of two vectors is the inner product of their components, scaled and rounded down to whole
numbers.  A vector is cut into segments, and of each segment the mean and the deviation are kept.  The
product of two means, plus or minus the product of the deviations, bounds what the segment can add to the
score.  Pairs that even their upper bound leaves out are dropped, the others are bounded again by shorter
segments, and only what is left is scored exactly.  So the result is that of comparing everything.

Anchors are written to the shared folder once.  Each task packs its rows into memory and goes through the
anchors block by block, so neither side is ever held whole or shuffled.

Rows without an id, a label or a vector, or with a null or non-finite component, take no part, nor do
vectors whose scaled length is 2**26 or more, as their scores would be inexact.  Shorter vectors count as
filled up with zeros.  Rows with the anchor's own id are no positives of it; ties go to the smaller id.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchwise.sources.files import opened, parquet_files
from catchwise.sources.session import shared_root

ANCHORS = 256
ROWS = 8192
PACK_BYTES = 128 << 20
#: Number of segments at each refinement.
SEGMENTS = (4, 16)


class Vectors:
    """Packed vectors with the summaries of their segments."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.levels = []
        for segments in SEGMENTS:
            width = -(-values.shape[1] // segments)
            parts = np.pad(values, ((0, 0), (0, width * segments - values.shape[1]))).reshape(len(values), segments, width)
            mean = parts.mean(2)
            self.levels.append((mean * np.sqrt(width), np.sqrt(((parts - mean[:, :, None])**2).sum(2))))


def close_pairs(anchors: Vectors, rows: Vectors, allowed: np.ndarray, wanted: Callable[..., np.ndarray]) -> tuple[np.ndarray, ...]:
    """(anchor, row, score) of the allowed pairs that `wanted(anchor, lowest, highest)` does not rule out by their bounds."""
    a, b = np.nonzero(allowed)
    for level, ((mean, spread), (means, spreads)) in enumerate(zip(anchors.levels, rows.levels)):
        if level == 0:
            middle, reach = (mean @ means.T)[a, b], (spread @ spreads.T)[a, b]
        else:
            middle, reach = (np.concatenate([np.einsum("ij,ij->i", x[a[i:i + 65536]], y[b[i:i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
                             for x, y in ((mean, means), (spread, spreads)))
        reach = reach + 1e-6 * (1 + np.abs(middle) + reach)
        left = wanted(a, middle - reach, middle + reach)
        a, b = a[left], b[left]
        if 8 * len(a) > allowed.size:
            break
    if 8 * len(a) > allowed.size:
        return a, b, (anchors.values @ rows.values.T)[a, b].astype(np.int64)
    exact = [np.einsum("ij,ij->i", anchors.values[a[i:i + 65536]], rows.values[b[i:i + 65536]]) for i in range(0, len(a), 65536)]
    return a, b, np.concatenate(exact or [np.zeros(0)]).astype(np.int64)


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the first `most` items of each group: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < most]


class Best:
    """The leading items of many groups, as blocks of rows come in."""

    def __init__(self, groups: int, most: int):
        self.most, self.least = most, np.full(groups, -2.0**62)
        self.group, self.score, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        new = score >= self.least[group]
        group, score, ids = (np.concatenate(x) for x in ((self.group, group[new]), (self.score, score[new]), (self.ids, ids[new])))
        at = leading(group, score, ids, self.most)
        self.group, self.score, self.ids = group[at], score[at], ids[at]
        full = np.bincount(self.group, minlength=len(self.least)) == self.most
        last = np.full(len(self.least), 2**62)
        np.minimum.at(last, self.group, self.score)
        self.least[full] = last[full]


def _unpacked(values: pa.Array, dimensions: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), "<i4").reshape(-1, dimensions).astype(np.float64)


def _packs(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[list[Vectors]]:
    """The task's rows in blocks, as many at a time as fit into PACK_BYTES."""
    waiting, count = [], 0

    def pack() -> list[Vectors]:
        table = pa.Table.from_batches(waiting).sort_by("label").to_batches(max_chunksize=ROWS)
        return [Vectors(t["id"].to_numpy(), t["label"].to_numpy(), _unpacked(t["vector"], dimensions)) for t in table]

    for batch in batches:
        waiting.append(batch)
        count += batch.num_rows
        if count * dimensions * 8 >= PACK_BYTES:
            yield pack()
            waiting, count = [], 0
    if count:
        yield pack()


def _through_anchors(folder: str) -> Iterator[pa.RecordBatch]:
    system, _ = opened(folder)
    for path in parquet_files(folder):
        with system.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(ANCHORS)


def _scaled(table: DataFrame, vec_id: str, embedding: str, label: str, anchor: Column, scale: int) -> tuple[DataFrame, int]:
    vector = F.col(embedding).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), vector.alias("vector"), anchor.alias("anchor"))
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            size = np.diff(vectors.offsets.to_numpy())
            whole = np.zeros((len(size), dimensions))
            whole[np.arange(dimensions) < size[:, None]] = np.floor(scale * vectors.flatten().to_numpy())
            small = np.sqrt((whole**2).sum(1)) < 2**26
            packed = [v.tobytes() for v in np.where(small[:, None], whole, 0).astype("<i4")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary()), batch.column("anchor")],
                                             names=["id", "label", "vector", "anchor"]).filter(pa.array(small))

    return rows.mapInArrow(pack, "id long, label long, vector binary, anchor boolean"), dimensions


def mine_hard_negatives(table: DataFrame, anchor: Column, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                        scale: int = 256, positives: int = 5, negatives: int = 3, from_percent: int = 50, to_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `anchor` tells which rows are anchors.  An anchor's positives are the `positives` rows of its label that
    score highest with it.  For each, the `negatives` highest rows of other labels are returned whose score
    lies between `from_percent` and `to_percent` of the positive's.
    """
    rows, dimensions = _scaled(table, vec_id, embedding, label, anchor, scale)
    folder = f"{shared_root(table.sparkSession)}/anchors-{uuid.uuid4().hex[:12]}"
    rows.where("anchor").select("id", "label", "vector").write.parquet(f"{folder}/anchors")

    def find_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _packs(batches, dimensions):
            for part in _through_anchors(f"{folder}/anchors"):
                anchors = Vectors(part["id"].to_numpy(), part["label"].to_numpy(), _unpacked(part["vector"], dimensions))
                best = Best(len(anchors.ids), positives)
                for block in blocks:
                    allowed = (anchors.labels[:, None] == block.labels) & (anchors.ids[:, None] != block.ids)
                    a, b, score = close_pairs(anchors, block, allowed, lambda a, low, high: high >= best.least[a])
                    best.add(a, score, block.ids[b])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[best.group], best.ids, best.score)], names=["id", "positive", "score"])

    order = lambda *keys: Window.partitionBy(*keys).orderBy(F.desc("score"), "other")
    found = (rows.mapInArrow(find_positives, "id long, positive long, score long").withColumnRenamed("positive", "other")
             .withColumn("rank", F.row_number().over(order("id"))).where(F.col("rank") <= positives)
             .groupBy("id").agg(F.collect_list(F.struct("score", "other")).alias("positives")))
    rows.where("anchor").select("id", "label", "vector").join(found, "id").select(
        "id", "label", "vector", F.col("positives.score").alias("scores"), F.col("positives.other").alias("others")).write.parquet(f"{folder}/positives")

    def find_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _packs(batches, dimensions):
            for part in _through_anchors(f"{folder}/positives"):
                anchors = Vectors(part["id"].to_numpy(), part["label"].to_numpy(), _unpacked(part["vector"], dimensions))
                owner = part["scores"].value_parent_indices().to_numpy()
                score, other = part["scores"].flatten().to_numpy(), part["others"].flatten().to_numpy()
                low, high = -(-from_percent * score // 100), to_percent * score // 100
                place = np.arange(len(owner)) - np.searchsorted(owner, owner)
                slots = np.full((positives, len(anchors.ids)), -1)
                slots[place, owner] = np.arange(len(owner))
                best = Best(len(owner) + 1, negatives)

                def wanted(a: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> np.ndarray:
                    needed = np.zeros(len(a), bool)
                    for slot in slots:
                        p = slot[a]
                        needed |= (p >= 0) & (lowest <= high[p]) & (highest >= np.maximum(low[p], best.least[p]))
                    return needed

                for block in blocks:
                    a, b, found = close_pairs(anchors, block, anchors.labels[:, None] != block.labels, wanted)
                    for slot in slots:
                        p = slot[a]
                        inside = (p >= 0) & (low[p] <= found) & (found <= high[p])
                        best.add(p[inside], found[inside], block.ids[b[inside]])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (anchors.ids[owner[best.group]], other[best.group], score[best.group], best.ids, best.score)],
                                                 names=["id", "positive", "positive_score", "other", "score"])

    return (rows.mapInArrow(find_negatives, "id long, positive long, positive_score long, other long, score long")
            .withColumn("rank", F.row_number().over(order("id", "positive"))).where(F.col("rank") <= negatives)
            .select(F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
