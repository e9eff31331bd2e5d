"""Quality rules: repetition and length rules, then bands for how well a tokenizer fits each text.

A public vocabulary was learnt from ordinary text, so text that it cuts into unusually short
pieces, that it can spell only byte by byte, or that uses very few or oddly many different pieces
is rarely ordinary text.  Three figures say so: characters per token, the share of byte-fallback
tokens and the entropy of the tokens.  What is usual differs by language, so the bands are learnt
per language (or per script where the language is null) from all documents that pass the rules.
Longer texts use more different tokens, so each doubling of the length has bands of its own.

Junk must not widen the bands that are to reject it.  So each source counts for at most POINTS
documents of a class, spread evenly over its figures, and what lies far from the narrowest range that
holds half of a class is left out.  A class of few documents takes the bands of texts as long in the same
script, or else those of its whole language or script.  Only in a rare script nothing is rejected.

Null and empty texts have no words, so they fail the length rule.  Repeated rows are judged one by
one and get the same verdict.  Columns other than the id, text and language are carried through.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchwise.llm.arrays import Codes, Texts, mix, ragged, repeated, slices, windows

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: A text is rejected beyond so many spreads (half the distance of the 10th and 90th percentile) from the median.
BAND_WIDTH = 5.0
#: The most documents that one source counts for in a class, and the fewest that a class needs for bands of its own.
POINTS = 20
LEAST_DOCUMENTS = 30
#: Never reject for less than this distance from the median: characters per token, byte share, entropy in bits.
LEAST_BAND = {"chars_per_token": 0.25, "byte_share": 0.05, "token_entropy": 0.8}

#: Characters that stand for leftover markup or broken tables.
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_tokens long, chars_per_token double, byte_share double, token_entropy double, script string")
#: A word's script by its first byte in UTF-8.
SCRIPTS = ("latin", "greek_cyrillic", "other_alphabet", "east_asian")
SCRIPT_OF_BYTE = np.digitize(np.arange(256), (0xCD, 0xD4, 0xE3))

_codes: dict[str, Codes] = {}


def _word_codes(path: str) -> Codes:
    if path not in _codes:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        _codes[path] = Codes(lambda words: model.encode([w.decode("utf-8", "replace") for w in words], num_threads=1))
    return _codes[path]


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only for equal items of the same text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_figures(column: pa.Array, codes: Codes) -> dict[str, np.ndarray]:
    """All figures of the module for each text of a column."""
    texts = Texts(column)
    n = len(texts)
    start, end, first = texts.words()
    n_words = np.diff(first)
    hashes = texts.hashes(start, end)
    symbols = np.flatnonzero(SYMBOLS[texts.data])
    leads = (texts.data & 0xC0) != 0x80
    chars = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(leads, out=chars[1:])
    word_chars = np.zeros(len(start) + 1, np.int64)
    np.cumsum(chars[end] - chars[start], out=word_chars[1:])

    line_start, line_end, line_first = texts.spans(np.arange(256) != 0x0A)
    line_text = np.repeat(np.arange(n), np.diff(line_first))
    with_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_text = line_text[with_word]
    _, new = np.unique(_within(line_text, texts.hashes(line_start[with_word], line_end[with_word])), return_index=True)

    window, at = windows(hashes, first, WINDOW_WORDS)
    text = np.repeat(np.arange(n), n_words)
    at = at[repeated(_within(text[at], window))]
    change = np.zeros(len(start) + WINDOW_WORDS + 1, np.int64)
    change[at] += 1
    change[at + WINDOW_WORDS] -= 1
    covered = np.cumsum(change)[:len(start)] > 0

    values, begin, length = codes.of(texts, start, end)
    tokens = ragged(values, begin, length).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(length)])[first]
    n_tokens = np.diff(bounds)
    as_bytes = np.concatenate([[0], np.cumsum((tokens >= 3) & (tokens < 259))])[bounds]
    entropy = np.zeros(n)
    for i in np.flatnonzero(n_tokens):
        seen = np.bincount(tokens[bounds[i]:bounds[i + 1]])
        seen = seen[seen > 0]
        entropy[i] = np.log2(n_tokens[i]) - (seen * np.log2(seen)).sum() / n_tokens[i]
    heads = np.bincount(text * len(SCRIPTS) + SCRIPT_OF_BYTE[texts.data[start]], minlength=n * len(SCRIPTS))
    return {
        "n_words": n_words, "word_chars": np.diff(word_chars[first]), "n_symbols": np.diff(np.searchsorted(symbols, texts.bounds)),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[new], minlength=n), "n_repeat_words": np.bincount(text[covered], minlength=n),
        "n_tokens": n_tokens, "chars_per_token": np.diff(word_chars[first]) / np.maximum(n_tokens, 1),
        "byte_share": np.diff(as_bytes) / np.maximum(n_tokens, 1), "token_entropy": entropy,
        "script": np.array(SCRIPTS)[heads.reshape(n, -1).argmax(1)],
    }


def measure(docs: DataFrame, piece_model: str, text: str = "text") -> DataFrame:
    """The documents with the figures of their texts in a struct `_figures`; one row for each row."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructField, StructType, _parse_datatype_string

    figures = _parse_datatype_string(SCHEMA)
    schema = StructType([*docs.schema.fields, StructField("_figures", figures)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = to_arrow_schema(figures)
        for part in slices(batches, text):
            found = text_figures(part.column(text), _word_codes(piece_model))
            struct = pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in kind], fields=list(kind))
            yield pa.RecordBatch.from_arrays([*part.columns, struct], names=[*part.schema.names, "_figures"])

    return docs.mapInArrow(run, schema)


def _limits(points: DataFrame, keys: list[str], name: str, band_width: float) -> DataFrame:
    """The keys and a struct `name` with [10th percentile, median, 90th percentile] of each figure, without
    what lies far from the bulk; null for groups of few documents."""
    found = points.groupBy(*keys).agg(
        F.sum("documents").alias("_n"),
        *[F.percentile_approx(c, [(i + 0.5) / 100 for i in range(100)], 1000).alias(c) for c in LEAST_BAND])
    for c, least in LEAST_BAND.items():
        halves = F.arrays_zip(F.slice(c, 1, 50).alias("low"), F.slice(c, 51, 50).alias("high"))
        bulk = F.array_min(F.transform(halves, lambda h: F.struct((h["high"] - h["low"]).alias("width"), h["low"].alias("low"))))
        found = (found.withColumn("_middle", bulk["low"] + bulk["width"] / 2)
                 .withColumn("_reach", F.greatest(band_width * bulk["width"] / 2, F.lit(least)))
                 .withColumn(c, F.filter(c, lambda x: F.abs(x - F.col("_middle")) <= F.col("_reach"))))
    limits = [F.array(*[F.get(c, F.floor(F.size(c) * share).cast("int")) for share in (0.1, 0.5, 0.9)]).alias(c) for c in LEAST_BAND]
    return found.select(*keys, F.when(F.col("_n") >= LEAST_DOCUMENTS, F.struct(*limits)).alias(name))


def _bands(judged: DataFrame, band_width: float) -> DataFrame:
    """(band, octave, script, limits) for each combination that occurs."""
    shares = [(i + 0.5) / POINTS for i in range(POINTS)]
    cells = judged.groupBy("band", "octave", "source").agg(
        F.count("*").alias("n"), F.mode("script", True).alias("script"),
        *[F.percentile_approx(c, shares, 1000).alias(c) for c in LEAST_BAND])
    taken = F.least("n", F.lit(POINTS))
    point = F.explode(F.arrays_zip(*LEAST_BAND, F.sequence(F.lit(0), F.lit(POINTS - 1)).alias("i")))
    points = (cells.select("band", "octave", "script", "n", taken.alias("taken"), point.alias("p"))
              .where(F.floor((F.col("p.i") + 1) * F.col("taken") / POINTS) > F.floor(F.col("p.i") * F.col("taken") / POINTS))
              .select("band", "octave", "script", (F.col("n") / F.col("taken")).alias("documents"), "p.*").checkpoint())
    kinds = judged.select("band", "octave", "script").distinct()
    for keys, name in ((["band", "octave"], "_class"), (["script", "octave"], "_alike"), (["band"], "_language"), (["script"], "_script")):
        kinds = kinds.join(_limits(points, keys, name, band_width), keys, "left")
    return kinds.select("band", "octave", "script", F.coalesce("_class", "_alike", "_language", "_script").alias("limits"))


def quality_verdicts(docs: DataFrame, piece_model: str | None = None, *, doc_id: str = "doc_id", text: str = "text",
                     lang: str = "lang", source: str = "source", band_width: float = BAND_WIDTH) -> DataFrame:
    """One row per document: its id, the figures, `base_failed`, `kept` and `reasons`, the bands it left.

    The bands come from all documents that pass the rules.  A table without the column `source` counts as one source.
    """
    path = piece_model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"),
                       (F.col(source) if source in docs.columns else F.lit(None)).cast("string").alias("source"))
    measured = measure(slim, path).select("doc_id", "lang", "source", "_figures.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.select("*", failed.alias("base_failed"),
                               F.coalesce("lang", "script").alias("band"),
                               F.floor(F.log2(F.col("n_words") + 1)).alias("octave")).checkpoint()
    names = list(LEAST_BAND)
    bands = _bands(measured.where(~F.col("base_failed")), band_width)
    outside = []
    for c, least in LEAST_BAND.items():
        low, middle, high = (F.col("limits")[c][i] for i in range(3))
        far = F.greatest(band_width * (high - low) / 2, F.lit(least))
        outside.append(F.when(F.abs(F.col(c) - middle) > far, F.lit(c)))
    reasons = F.array_compact(F.array(*outside))
    return (measured.join(bands, ["band", "octave", "script"], "left")
            .withColumn("reasons", reasons)
            .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "reasons", "n_tokens", *names))
