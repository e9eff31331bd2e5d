"""Language-model scores of documents from trigrams counted over the whole corpus.

The model is a trie of words, word pairs and triples.  It grows with the corpus, so its levels are spread
over shards by context: a shard holds contexts and, below each, its successors.  Documents become blocks of
about a million tokens, each a file in the shared folder that a task reads when its turn comes.  A block
sends its distinct words, then its pairs below their first word, then its triples below their first two, to
the shards.  A shard adds up the training counts of all blocks, builds its part of the trie and answers each
block from it.  Back in the block, the answers give every token's probability.  A block sends a shard one
message or none, so there are never more messages than contexts in blocks.

The probability of a word w after a word v is (count(v w) + PRIOR * p(w)) / (count(v) + PRIOR), where
p(w) comes from the word's own count less a discount, which leaves unseen words a share of their own.
All unseen words count as one.  The context of the first word is the end token.  After two words u v
the probability is (count(u v w) + PRIOR * p(w after v)) / (count(u v) + PRIOR), so that contexts
never seen leave it to the shorter one.

A word that is more than one in 4,096 tokens has its successors spread over all shards, and so has a pair of
such words.  Successors are told apart by 32 bits below a word and by 24 below a pair.
Null and empty texts are an end token alone.  With nothing to learn from every probability is 1.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import Texts, distinct, mix, slices
from catchwise.llm.elias_fano import TrieLevel, probability, quantise
from catchwise.sources.files import opened
from catchwise.sources.session import shared_root

PRIOR = 60.0
BLOCK_TOKENS = 1_000_000
SHARD_TOKENS = 2_000_000
HOT_SHARE = 4096
END = np.uint64(1)


def _pack(values: np.ndarray, kind: type, effort: int = 1) -> bytes:
    """Values byte plane by byte plane, compressed."""
    planes = np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(len(values), -1).T
    return zstandard.ZstdCompressor(level=effort).compress(planes.tobytes())


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def held_out(doc_id: int | None) -> bool:
    """Whether a document's id keeps it out of training: its CRC-32 leaves 1 when divided by 5."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _write_blocks(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write documents as blocks below `folder`; gives (block, path, n_tokens)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, ids, lengths, tokens = 0, [], [], []

        def block() -> pa.RecordBatch:
            words, codes, count = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
            common = np.argsort(-count, kind="stable")
            rank = np.empty(len(common), np.int64)
            rank[common] = np.arange(len(common))
            known = np.array([i is not None for i in ids])
            parts = {"ids": np.array([i or 0 for i in ids], np.int64), "known": known, "lengths": np.concatenate(lengths).astype(np.uint32)}
            packed = io.BytesIO()
            np.savez(packed, **{k: np.frombuffer(_pack(v, v.dtype), np.uint8) for k, v in parts.items()},
                     words=np.frombuffer(_pack(words[common], np.uint64), np.uint8), tokens=np.frombuffer(_pack(rank[codes], np.uint32, 5), np.uint8))
            path = f"{folder}/{uuid.uuid4().hex}"
            system, place = opened(path)
            with system.open_output_stream(place) as file:
                file.write(packed.getvalue())
            return pa.RecordBatch.from_pydict({"block": [TaskContext.get().partitionId() << 32 | number], "path": [path], "n_tokens": [len(codes)]})

        for part in slices(batches):
            texts = Texts(part.column("text"), lower=True)
            start, end, first = texts.words()
            ids += part.column("doc_id").to_pylist()
            lengths.append(np.diff(first) + 1)
            tokens.append(np.insert(np.maximum(texts.hashes(start, end), END + np.uint64(1)), first[1:], END))
            if sum(map(len, tokens)) >= BLOCK_TOKENS:
                yield block()
                number, ids, lengths, tokens = number + 1, [], [], []
        if ids:
            yield block()
    return run


class _Grams:
    """Distinct successors by shard, context and successor, with training counts and the place of each token's."""

    def __init__(self, contexts: np.ndarray, context_of: np.ndarray, words: np.ndarray, tokens: np.ndarray, training: np.ndarray,
                 shards: int, frequent: np.ndarray, bits: int):
        keys, which = distinct(context_of * len(words) + tokens)
        self.owner, self.word = np.divmod(keys, len(words))
        self.successor = (mix(words) >> np.uint64(64 - bits))[self.word]
        self.context = contexts[self.owner]
        _, rank = distinct(contexts)
        order = np.argsort(rank[self.owner].astype(np.uint64) << np.uint64(32) | self.successor)
        shard = self.context * np.uint64(shards) >> np.uint64(48)
        spread = frequent[self.owner]
        if spread.any():
            shard = (shard + np.where(spread, self.successor, np.uint64(0))) % np.uint64(shards)
            order = order[np.argsort(shard[order].astype(np.uint16 if shards < 1 << 16 else np.uint32), kind="stable")]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.which = place[which]
        self.owner, self.word, self.successor, self.context = (x[order] for x in (self.owner, self.word, self.successor, self.context))
        self.count = np.bincount(self.which[training], minlength=len(order))
        self.bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))

    def messages(self, block: int, level: int) -> Iterator[dict]:
        for s, (a, b) in enumerate(zip(self.bounds[:-1], self.bounds[1:])):
            if a < b:
                new = np.flatnonzero(np.concatenate([[True], self.context[a + 1:b] != self.context[a:b - 1]]))
                yield {"level": level, "shard": s, "block": block, "contexts": _pack(np.diff(self.context[a:b][new], prepend=np.uint64(0)), np.uint64),
                       "sizes": _pack(np.diff(new, append=b - a), np.uint32), "successors": _pack(self.successor[a:b], np.uint32),
                       "counts": _pack(self.count[a:b], np.uint32)}


def _below(context: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """The 48 bits by which a pair is known as a context of its own."""
    return mix(mix(context) + successor) >> np.uint64(16)


class _Block:
    """A block's words, tokens and which tokens are for training."""

    def __init__(self, path: str):
        system, place = opened(path)
        with system.open_input_file(place) as file:
            parts = np.load(io.BytesIO(file.read()))
        load = lambda name, kind: _unpack(parts[name].tobytes(), kind)
        self.ids = [i if k else None for i, k in zip(load("ids", np.int64).tolist(), load("known", np.bool_).tolist())]
        self.lengths = load("lengths", np.uint32).astype(np.int64)
        self.words, self.tokens = load("words", np.uint64), load("tokens", np.uint32).astype(np.int64)
        self.held = np.array([held_out(i) for i in self.ids])
        self.training = np.repeat(~self.held, self.lengths)
        self.inner = np.ones(len(self.tokens), bool)
        self.inner[np.cumsum(self.lengths) - self.lengths] = False

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """The order of the words by shard and hash, and where each shard's begin."""
        shard = (self.words >> np.uint64(20)) % np.uint64(shards)
        order = np.lexsort((self.words, shard))
        return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))

    def grams(self, shards: int, hot: np.ndarray) -> tuple[_Grams, _Grams]:
        """Words below the word before them, with the end token before a text's first, and words below the pair before them."""
        before = np.roll(self.tokens, 1)
        before[~self.inner] = np.flatnonzero(self.words == END)[0]
        hot = np.isin(self.words, hot)
        pairs = _Grams(self.words >> np.uint64(16), before, self.words, self.tokens, self.training, shards, hot, 32)
        return pairs, _Grams(_below(pairs.context, pairs.successor), np.roll(pairs.which, 1)[self.inner], self.words, self.tokens[self.inner],
                             self.training[self.inner], shards, hot[pairs.owner] & hot[pairs.word], 24)


def _rows(run: Callable[[dict], Iterator[dict] | dict], schema: str) -> dict:
    """Arguments of mapInArrow that apply a function to one row after the other."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    kind = to_arrow_schema(_parse_datatype_string(schema))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                out = run(part.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_pydict(out, schema=kind) if isinstance(out, dict) else pa.RecordBatch.from_pylist(list(out), schema=kind)
    return {"func": batches, "schema": schema}


def _ask_words(shards: int) -> dict:
    def run(row: dict) -> list[dict]:
        block = _Block(row["path"])
        order, bounds = block.by_shard(shards)
        count = np.bincount(block.tokens[block.training], minlength=len(order))[order]
        words = block.words[order]
        return [{"shard": s, "block": row["block"], "words": _pack(words[a:b], np.uint64), "counts": _pack(count[a:b], np.uint32)}
                for s, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]
    return _rows(run, "shard int, block long, words binary, counts binary")


def _count_words(hot_count: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(asked: pd.DataFrame) -> pd.DataFrame:
        words = [_unpack(w, np.uint64) for w in asked["words"]]
        known, which = distinct(np.concatenate(words))
        total = np.bincount(which, np.concatenate([_unpack(c, np.uint32) for c in asked["counts"]]), len(known)).astype(np.int64)
        hot = total >= hot_count
        figures = [int((total > 0).sum()), int(total.sum()), int((total == 1).sum()), int((total == 2).sum())]
        parts = np.split(total[which], np.cumsum([len(w) for w in words])[:-1])
        none: list[int] = []
        return pd.DataFrame({
            "shard": asked["shard"], "block": asked["block"], "counts": [_pack(p, np.uint64) for p in parts],
            "figures": [figures if i == 0 else [0] * 4 for i in range(len(parts))],
            "hot": [known[hot].view(np.int64).tolist() if i == 0 else none for i in range(len(parts))]})
    return run


def _ask_grams(shards: int, hot: np.ndarray) -> dict:
    def run(row: dict) -> Iterator[dict]:
        for level, grams in enumerate(_Block(row["path"]).grams(shards, hot)):
            yield from grams.messages(row["block"], level)
    return _rows(run, "level int, shard int, block long, contexts binary, sizes binary, successors binary, counts binary")


def _answer_grams(total: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Each successor's quantised share of all training tokens, 0 where it was never seen below its context."""
    def run(asked: pd.DataFrame) -> pd.DataFrame:
        contexts = [np.cumsum(_unpack(c, np.uint64), dtype=np.uint64) for c in asked["contexts"]]
        sizes = [_unpack(s, np.uint32).astype(np.int64) for s in asked["sizes"]]
        successors = [_unpack(s, np.uint32) for s in asked["successors"]]
        counts = np.concatenate([_unpack(c, np.uint32) for c in asked["counts"]])
        known, which = distinct(np.concatenate(contexts))
        keys = np.repeat(which, np.concatenate(sizes)).astype(np.uint64) << np.uint64(32) | np.concatenate(successors)
        grams, gram = distinct(keys)
        seen = np.bincount(gram, counts, len(grams))
        owner, successor = (grams >> np.uint64(32)).astype(np.int64), (grams & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        trained = seen > 0
        level = TrieLevel(known, owner[trained], successor[trained], quantise(seen[trained] / max(1, total)))
        # Blocks ask for much the same, so each successor is looked up once for all of them.
        codes = level.lookup(known, np.bincount(owner, minlength=len(known)), successor)[gram]
        answers = [_pack(part, np.uint16) for part in np.split(codes, np.cumsum([len(s) for s in successors])[:-1])]
        return pd.DataFrame({"level": asked["level"], "shard": asked["shard"], "block": asked["block"], "codes": answers})
    return run


def _score(shards: int, hot: np.ndarray, vocabulary: int, total: int, once: int, twice: int, prior: float) -> dict:
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    def joined(answers: list[dict], field: str, kind: type) -> np.ndarray:
        return np.concatenate([np.zeros(0, kind), *(_unpack(a[field], kind) for a in sorted(answers, key=lambda a: a["shard"]))])

    def run(row: dict) -> dict:
        block = _Block(row["path"])
        order, _ = block.by_shard(shards)
        count = np.empty(len(order))
        count[order] = joined(row["words"], "counts", np.uint64)
        single = np.where(count > 0, count - discount, discount * vocabulary) / total if total else np.ones(len(count))
        pairs, triples = block.grams(shards, hot)
        seen, found = (np.rint(probability(joined([a for a in row["grams"] if a["level"] == level], "codes", np.uint16)) * total) for level in (0, 1))
        above = count[pairs.owner]
        chance = (seen[pairs.which] + prior * single[block.tokens]) / (above[pairs.which] + prior)
        chance[block.inner] = (found[triples.which] + prior * np.minimum(chance[block.inner], 1)) / (seen[triples.owner][triples.which] + prior)
        begin = np.cumsum(block.lengths) - block.lengths
        base = np.log10((count + 0.5) / (total + 0.5 * (vocabulary + 1)))
        return {"doc_id": block.ids, "held_out": block.held, "n_tokens": block.lengths,
                "n_known": np.add.reduceat((count > 0).astype(np.int64)[block.tokens], begin), "train_tokens": np.full(len(begin), total),
                "base_score": np.add.reduceat(base[block.tokens], begin), "score": np.add.reduceat(np.log10(np.minimum(chance, 1)), begin)}
    return _rows(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", prior: float = PRIOR) -> DataFrame:
    """Base-10 log probability of every document, by the trigram model and by word counts alone."""
    folder = f"{shared_root(docs.sparkSession)}/blocks-{uuid.uuid4().hex[:12]}"
    system, place = opened(folder)
    system.create_dir(place)
    blocks = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
              .mapInArrow(_write_blocks(folder), "block long, path string, n_tokens long").checkpoint())
    number, tokens = blocks.agg(F.count("*"), F.sum("n_tokens")).first()
    shards = max(1, -(-(tokens or 0) // SHARD_TOKENS))
    # A row names a whole file, so the tasks are set by the number of blocks.
    blocks = blocks.repartition(max(1, number), "block")
    words = (blocks.mapInArrow(**_ask_words(shards)).groupBy("shard").applyInPandas(
        _count_words(max(2, (tokens or 0) / HOT_SHARE)),
        "shard int, block long, counts binary, figures array<long>, hot array<long>").checkpoint())
    figures = words.agg(*[F.sum(F.col("figures")[i]) for i in range(4)]).first()
    vocabulary, total, once, twice = (int(x or 0) for x in figures)
    hot = np.array([r[0] & 2**64 - 1 for r in words.select(F.explode("hot")).collect()], np.uint64)
    grams = (blocks.mapInArrow(**_ask_grams(shards, hot)).groupBy("level", "shard")
             .applyInPandas(_answer_grams(total), "level int, shard int, block long, codes binary"))
    return (blocks.join(words.groupBy("block").agg(F.collect_list(F.struct("shard", "counts")).alias("words")), "block")
            .join(grams.groupBy("block").agg(F.collect_list(F.struct("level", "shard", "codes")).alias("grams")), "block")
            .mapInArrow(**_score(shards, hot, vocabulary, total, once, twice, prior)))
