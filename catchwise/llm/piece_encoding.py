"""SentencePiece encoding and decoding by backtracking over longest matches.

Byte-pair merging by score always ends in the one sequence of pieces in which no two neighbours
would have merged differently.  So instead of merging, take the longest piece at each position
(found by an Aho-Corasick automaton), check that re-merging it with its left neighbour gives the
same two pieces, fall back to shorter pieces where it does not, and step back where none is left.
A bitfield of failed positions keeps the search from entering a dead end twice.

No piece reaches across the start of a run of spaces, so texts are cut there and equal chunks are
encoded once.  Null and empty texts have the begin and end id alone and decode to an empty text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import Codes, Texts, ragged, slices

SPACE = "▁"
#: Stands for "no piece"; ids are smaller.
NONE = 0xFFFF
_MOST_PAIRS = 400_000
_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes and decodes with the vocabulary of a SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.unknown = model.unk_id()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.piece = [model.id_to_piece(i) for i in range(size)]
        self.id = {p: i for i, p in enumerate(self.piece) if i not in special}
        self.score = {p: model.get_score(i) for p, i in self.id.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        surface = {i: b"" for i in special} | {i: bytes([b]) for b, i in enumerate(self.bytes)} | {self.unknown: " ⁇ ".encode()}
        self.surface = [surface.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(self.piece)]
        self.length = [len(p) for p in self.piece]
        prefixes = ((p[:n] for n in range(len(p) - 1, 0, -1)) for p in self.piece)
        #: The next shorter piece that begins a piece, or NONE.
        self.shorter = [next((self.id[q] for q in shorter if q in self.id), NONE) for shorter in prefixes]
        self.matcher = ahocorasick.Automaton()
        for p, i in self.id.items():
            self.matcher.add_word(p, (len(p) - 1, i))
        self.matcher.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.codes = Codes(lambda chunks: [self.encode_chunk(c.decode("utf-8")) for c in chunks])

    def merge(self, text: str) -> list[str]:
        """The definition itself: merge the neighbours with the best score, the leftmost first."""
        score = lambda a, b: self.score.get(a + b, -np.inf)
        parts = list(text)
        scores = [*map(score, parts, parts[1:])]
        while (best := max(scores, default=-np.inf)) > -np.inf:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            for k in range(max(at - 1, 0), min(at + 1, len(scores))):
                scores[k] = score(parts[k], parts[k + 1])
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the text of two neighbours (`left` may be NONE) gives just these two again."""
        if len(self.pairs) >= _MOST_PAIRS:
            self.pairs.clear()
        parts = [self.piece[i] for i in (left, right) if i != NONE]
        known = self.pairs[left << 16 | right] = self.merge("".join(parts)) == parts
        return known

    def encode_chunk(self, text: str) -> list[int]:
        """Ids of a text that no piece connects to what stands before or after it."""
        text = text.replace(" ", SPACE)
        longest = [NONE] * (len(text) + 1)
        for last, (back, i) in self.matcher.iter(text):
            longest[last - back] = i
        known, length, shorter = self.pairs.get, self.length, self.shorter
        failed, parts, at, left, i = bytearray(len(text) + 1), [], 0, NONE, longest[0]
        while at < len(text):
            if longest[at] == NONE:
                parts.append(~ord(text[at]))
                at += 1
                left, i = NONE, longest[at]
                continue
            while i != NONE:
                if not failed[at + length[i]]:
                    fits = known(left << 16 | i)
                    if fits or fits is None and self.compatible(left, i):
                        break
                i = shorter[i]
            if i != NONE:
                parts.append(i)
                at += length[i]
                left, i = i, longest[at]
            else:
                failed[at] = 1
                last = parts.pop()
                at -= length[last]
                left, i = parts[-1] if parts and parts[-1] >= 0 else NONE, shorter[last]
        if min(parts, default=0) >= 0:
            return parts
        return [i for part in parts for i in ([part] if part >= 0 else map(self.bytes.__getitem__, chr(~part).encode()))]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, without begin and end ids, and where each text's begin."""
        filled = pa.array([" " + t if t else "" for t in column.to_pylist()], pa.large_string())
        texts = Texts(filled)
        data = texts.data
        cut = np.zeros(len(data), bool)
        cut[1:] = (data[1:] == 0x20) & (data[:-1] != 0x20) & (data[:-1] != 0x81)
        start, end, first = texts.pieces(cut)
        values, begin, length = self.codes.of(texts, start, end)
        return ragged(values, begin, length), np.concatenate([[0], np.cumsum(length)])[first]

    def decode(self, ids: list[int]) -> str:
        """The text of ids without the space put before it; bytes that are no UTF-8 become replacement characters."""
        raw = b"".join(map(self.surface.__getitem__, ids))
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = "".join(self._readable(ids))
        first = next((i for i in ids if i not in (self.begin, self.end)), self.end)
        return text[1:] if self.piece[first].startswith(SPACE) else text

    def _readable(self, ids: list[int]) -> Iterator[str]:
        pending = b""
        byte = {i: b for b, i in enumerate(self.bytes)}
        for i in [*ids, None]:
            if i in byte:
                pending += bytes([byte[i]])
                continue
            while pending:
                for n in (1, 2, 3, 4):
                    try:
                        yield pending[:n].decode("utf-8")
                        pending = pending[n:]
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    yield "�"
                    pending = pending[1:]
            if i is not None:
                yield self.surface[i].decode("utf-8")


def encoder(path: str | None = None) -> PieceEncoder:
    """The encoder of a model file, built once in each process."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]


def encode_documents(docs: DataFrame, model: str | None = None, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, ids, decoded): little-endian 32-bit ids with begin and end, and the text they decode to."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for part in slices(batches):
            ids, bounds = own.encode(part.column("text"))
            coded, decoded = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                coded.append(np.concatenate([[own.begin], ids[a:b], [own.end]]).astype("<u4").tobytes())
                decoded.append(own.decode(ids[a:b].tolist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(coded, pa.binary()), pa.array(decoded, pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(run, "doc_id long, ids binary, decoded string"))
