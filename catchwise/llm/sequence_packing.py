"""Packing documents into training sequences by a grouping genetic algorithm.

Every document becomes token ids and an end id.  One longer than a sequence is cut into full
pieces, its first piece taking the rest; nothing else is ever cut.  Full pieces are sequences of
their own.  The others are dealt by hash into bundles of a few thousand, each a packing problem
small enough to solve well: a bundle wastes at most part of one sequence more than the whole would.

For each bundle several islands evolve packings.  Crossover injects whole well-filled sequences of
one parent into another, removes the sequences that would hold an item twice, and puts the displaced
items back by best fit.  After each epoch the best packing of an island migrates to the next one.
An island stops as soon as its best packing is as small as a lower bound proves possible.

Tokens that the vocabulary's JSON file adds, such as `<|endoftext|>`, are one id wherever a text holds them.
Null and empty texts are documents of the end id alone.  Repeated rows are packed one by one.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import WORD_BYTE, Codes, Texts, ragged, slices

SEQUENCE = 1024
END_ID = 2
BUNDLE = 4096
ISLANDS = 2
EPOCHS = 2
GENERATIONS = 8
POPULATION = 6

#: How the vocabulary splits text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_codes: dict[str, Codes] = {}


def _chunk_codes(path: str) -> Codes:
    if path not in _codes:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}
        encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        _codes[path] = Codes(lambda chunks: [encoding.encode(c.decode("utf-8"), allowed_special="all") for c in chunks])
    return _codes[path]


def token_ids(column: pa.Array, codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end and where each text's begin.

    Texts are cut before white space that follows an ASCII character, where no token can reach
    across, and equal chunks are encoded once.
    """
    texts = Texts(column)
    data = texts.data
    cut = np.zeros(len(data), bool)
    cut[1:] = ~WORD_BYTE[data[1:]] & WORD_BYTE[data[:-1]] & (data[:-1] < 0x80)
    start, end, first = texts.pieces(cut)
    values, begin, length = codes.of(texts, start, end)
    return ragged(values, begin, length), np.concatenate([[0], np.cumsum(length)])[first]


def pieces(docs: DataFrame, ranks: str, size: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, bounds = token_ids(part.column("text"), _chunk_codes(ranks))
            ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            total = np.diff(bounds)
            count = -(-total // size)
            row = np.repeat(np.arange(len(total)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            first = total - (count - 1) * size
            start = np.where(piece == 0, 0, first[row] + (piece - 1) * size)
            length = np.where(piece == 0, first[row], size)
            at, raw = (bounds[row] + start).tolist(), memoryview(ids.view(np.uint8))
            crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(at, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length),
                 pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def lower_bound(lengths: np.ndarray, size: int = SEQUENCE) -> int:
    """Sequences that any packing needs: items over half a sequence never meet, and for each
    threshold the items above size - threshold leave no room for those of at least threshold."""
    count = np.bincount(lengths, minlength=size + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(size + 1))
    best = -(-int(total[-1]) // size)
    for low in range(0, size // 2 + 1):
        alone = int(number[size] - number[size - low])
        large = int(number[size - low] - number[size // 2])
        room = large * size - int(total[size - low] - total[size // 2])
        small = int(total[size // 2] - (total[low - 1] if low else 0))
        best = max(best, alone + large + max(0, -(-(small - room) // size)))
    return best


def best_fit(lengths: list[int], items: list[int], bins: list[list[int]], room: list[int], size: int = SEQUENCE) -> None:
    """Put each item, longest first, where the least room is left; open new bins as needed."""
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    mask = 0
    for b, r in enumerate(room):
        if r:
            open_bins[r].append(b)
            mask |= 1 << r
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        n = lengths[i]
        fits = mask >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            b = open_bins[r].pop()
            if not open_bins[r]:
                mask ^= 1 << r
            bins[b].append(i)
        else:
            b, r = len(bins), size
            bins.append([i])
            room.append(size)
        room[b] = r = r - n
        if r:
            open_bins[r].append(b)
            mask |= 1 << r


def evolve(lengths: np.ndarray, seed: int, elites: list[np.ndarray], size: int = SEQUENCE) -> np.ndarray:
    """The bin of each item in the best packing that one island finds in one epoch."""
    sizes, n = lengths.tolist(), len(lengths)
    rng, bound = np.random.Generator(np.random.PCG64(seed)), lower_bound(lengths, size)

    def packed(bins: list[list[int]], items: list[int]) -> list[list[int]]:
        best_fit(sizes, items, bins, [size - sum(map(sizes.__getitem__, b)) for b in bins], size)
        return bins

    def grouped(bin_of: np.ndarray) -> list[list[int]]:
        order = np.argsort(bin_of, kind="stable")
        return [x.tolist() for x in np.split(order, np.flatnonzero(np.diff(bin_of[order])) + 1)]

    def fitness(bins: list[list[int]]) -> tuple[int, float]:
        fill = np.fromiter((sum(map(sizes.__getitem__, b)) for b in bins), np.float64, len(bins))
        return len(bins), -float(((fill / size) ** 2).sum())

    people = [grouped(e) for e in elites] or [packed([], list(range(n)))]
    while len(people) < POPULATION and min(map(len, people)) > bound:
        some = rng.permutation(n)[:n // 4].tolist()
        start: list[list[int]] = []
        for i in some:
            if start and sum(map(sizes.__getitem__, start[-1])) + sizes[i] <= size:
                start[-1].append(i)
            else:
                start.append([i])
        people.append(packed(start, list(set(range(n)) - set(some))))
    people.sort(key=fitness)
    for _ in range(GENERATIONS):
        if len(people[0]) <= bound:
            break
        mother, father = people[0], people[int(rng.integers(1, len(people)))]
        if rng.random() < 0.5:
            mother, father = father, mother
        full = [b for b in father if sum(map(sizes.__getitem__, b)) >= size - 2]
        gift = [list(b) for b in full if rng.random() < 0.5]
        given = {i for b in gift for i in b}
        clear = [list(b) for b in mother if given.isdisjoint(b)]
        placed = given.union(*clear)
        people[-1] = packed(gift + clear, [i for i in range(n) if i not in placed])
        people.sort(key=fitness)
    bin_of = np.empty(n, np.int32)
    for b, members in enumerate(people[0]):
        bin_of[members] = b
    return bin_of


def _epoch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        packings = [evolve(np.asarray(n, np.int64), hash((int(b), int(i), int(e))) & 2**63 - 1, [np.frombuffer(x, np.int32) for x in elites])
                    for b, i, e, n, elites in zip(frame["bundle"], frame["island"], frame["epoch"], frame["lengths"], frame["elites"])]
        yield pd.DataFrame({"bundle": frame["bundle"], "island": frame["island"],
                            "bins": [int(p.max()) + 1 for p in packings], "packing": [p.tobytes() for p in packings]})


def _placed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for bundle, lengths, packing in zip(frame["bundle"], frame["lengths"], frame["packing"]):
            bin_of, lengths = np.frombuffer(packing, np.int32), np.asarray(lengths, np.int64)
            order = np.argsort(bin_of, kind="stable")
            total = np.cumsum(lengths[order]) - lengths[order]
            new = np.diff(bin_of[order], prepend=-1) > 0
            offset = np.empty(len(order), np.int64)
            offset[order] = total - total[np.flatnonzero(new)][np.cumsum(new) - 1]
            yield pd.DataFrame({"bundle": bundle, "place": np.arange(len(order), dtype=np.int32),
                                "sequence_id": int(bundle) * (1 << 20) + bin_of, "offset": offset})


def pack_documents(docs: DataFrame, ranks: str | None = None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece with its sequence: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    spark = docs.sparkSession
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    cut = pieces(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), path).checkpoint()
    full = cut.where(F.col("length") == SEQUENCE)
    rest = cut.where(F.col("length") < SEQUENCE)
    bundles = max(1, -(-rest.count() // BUNDLE))
    member = F.struct("length", "doc_id", "piece", "start", "ids_crc32")
    solve = (rest.groupBy(F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(bundles)).alias("bundle"))
             .agg(F.sort_array(F.collect_list(member)).alias("members"))
             .withColumn("lengths", F.col("members.length")).checkpoint())
    tasks = min(bundles * ISLANDS, max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    best = None
    for epoch in range(EPOCHS):
        start = solve.select("bundle", "lengths", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
        if best is None:
            start = start.withColumn("elites", F.array().cast("array<binary>"))
        else:
            own = best.select("bundle", "island", "packing")
            guest = best.select("bundle", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), "packing")
            start = start.join(own.union(guest).groupBy("bundle", "island").agg(F.sort_array(F.collect_set("packing")).alias("elites")),
                               ["bundle", "island"])
        best = (start.withColumn("epoch", F.lit(epoch)).repartition(tasks, "bundle", "island")
                .mapInPandas(_epoch, "bundle long, island int, bins int, packing binary").checkpoint())
    winner = best.groupBy("bundle").agg(F.min(F.struct("bins", "island", "packing")).alias("w")).select("bundle", "w.packing")
    placed = (solve.select("bundle", "lengths").join(winner, "bundle")
              .mapInPandas(_placed, "bundle long, place int, sequence_id long, offset long"))
    packed = (solve.select("bundle", F.posexplode("members").alias("place", "m")).join(placed, ["bundle", "place"])
              .select("m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "offset"))
    alone = full.select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.union(alone)
