"""Licence scans with a positional index of rare words.

The index holds whole licence texts and short notices.  Common words say nothing about where a text
may stand, so each stretch of a text is posted, with its place, under the words that the fewest
documents hold.  A document looks up those of its words; where enough of them point to the same
start of a text, give or take a few words that were put in or left out, it may hold a copy, also of
a part or with changed words.  Only there are the key phrases of the text looked for.  Everything is
one pass of column functions over each document, without a shuffle.

Null and empty documents have no words and no labels, rows that repeat are labelled each, and a
very long document takes time and memory in proportion to its length.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchwise.llm.licence_texts import IDENTIFIERS, MENTIONS, TEXTS

#: Notices whose every place counts, by label.
NOTICES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A text is posted under this many rare words of each stretch of so many words.
RARE = 3
STRETCH = 12
#: Rare words that must point to the same start of a text, and the words by which they may differ.
AGREE = 3
SLACK = 6
#: A start is one number: that of the text times SPAN, plus LEAD and the place of its first word.
BITS = 40
SPAN = 1 << BITS
LEAD = 1 << 20


class Wording(NamedTuple):
    """A text of the index; `keys` are phrases of which a copy holds one, and `slack` is 0 if it counts word for word."""

    label: str
    keys: tuple[str, ...]
    words: list[str]
    slack: int = SLACK


def wordings() -> list[Wording]:
    """All texts and notices of the index."""
    short = MENTIONS + [(label, f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()]
    return ([Wording(label, keys, re.findall("[a-z0-9]+", text.lower())) for label, keys, text in TEXTS]
            + [Wording(label, (text,), text.split(), 0) for label, text in short])


def words(text: str) -> Column:
    """The lower-cased words of a text; the Kelvin sign is no k."""
    plain = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("K"), F.lit("Å"))
    return F.regexp_extract_all(F.lower(plain), F.lit(WORD), F.lit(0))


def document_frequencies(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """In how many documents each word of the index occurs; at most a row per such word."""
    vocabulary = sorted({w for known in wordings() for w in known.words} | {w for p in NOTICES.values() for w in p.split()})
    known = F.array(*map(F.lit, vocabulary))
    rows = docs.select(F.explode(F.array_intersect(words(text), known)).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def postings(known: list[Wording], frequency: dict[str, int]) -> tuple[dict[str, list[int]], list[int]]:
    """Where each rare word points to, less its place in the document, and how many words must agree on a text."""
    found, agree = {}, []
    for number, (_, _, parts, slack) in enumerate(known):
        places = [p for begin in range(0, len(parts), STRETCH)
                  for p in sorted(range(begin, min(begin + STRETCH, len(parts))), key=lambda p: (frequency[parts[p]], p))[:RARE if slack else 1]]
        for p in places:
            found.setdefault(parts[p], []).append(number * SPAN + LEAD - p)
        agree.append(min(AGREE, len(places)))
    return found, agree


def _literals(values: list) -> Column:
    return F.array(*[_literals(v) if isinstance(v, (list, tuple)) else F.lit(v) for v in values])


def _places(phrase: str, frequency: dict[str, int]) -> Column:
    """Where a notice stands, by the places of its rarest word."""
    parts = phrase.split()
    rarest = min(range(len(parts)), key=lambda p: (frequency[parts[p]], p))
    starts = F.transform(F.filter("rare", lambda r: r["word"] == parts[rarest]), lambda r: r["at"] - rarest)
    return F.filter(starts, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, F.lit(len(parts))) == _literals(parts)))


def scan_licences(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Notices and licences of every document.

    `base_labels` has the notices and `labels` also the licences, sorted and comma-joined.  `score`
    is the largest share of its different words that any text or notice has where it stands.
    """
    frequency, known = document_frequencies(docs, text), wordings()
    found, agree = postings(known, frequency)
    rare = sorted({*found, *(min(p.split(), key=lambda w: frequency[w]) for p in NOTICES.values())})
    pointed = F.create_map(*[x for w, at in found.items() for x in (F.lit(w), _literals(at).cast("array<bigint>"))])
    of = lambda values, start: F.element_at(_literals(values), F.shiftright(start, BITS).cast("int") + 1)

    # A copy of the text has some words more before and after, in case words were put in.
    def copy(start: Column) -> Column:
        first, slack = start % SPAN - LEAD, of([k.slack for k in known], start)
        begin = F.greatest(first - slack, F.lit(0))
        return F.slice("words", (begin + 1).cast("int"), F.greatest(first + of([len(k.words) for k in known], start) + slack - begin, F.lit(0)).cast("int"))

    def verified(start: Column) -> Column:
        here = F.concat(F.lit(" "), F.array_join(copy(start), " "), F.lit(" "))
        return F.exists(of([[f" {key} " for key in k.keys] for k in known], start), lambda key: F.contains(here, key))

    def share(start: Column) -> Column:
        different = of([sorted(set(k.words)) for k in known], start)
        return F.size(F.array_intersect(different, copy(start))) / F.size(different)

    at = {label: F.col("places")[label] for label in NOTICES}
    base = F.concat(*at.values())
    noticed = F.array_compact(F.array(*[F.when(F.size(p) > 0, F.lit(label)) for label, p in at.items()]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (docs.select(F.col(doc_id).alias("doc_id"), words(text).alias("words"))
            .withColumn("rare", F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at")))),
                                         lambda r: r.isNotNull()))
            .withColumn("places", F.struct(*[_places(p, frequency).alias(label) for label, p in NOTICES.items()]))
            .withColumn("starts", F.sort_array(F.flatten(F.transform("rare", lambda r: F.transform(
                F.coalesce(F.element_at(pointed, r["word"]), F.array().cast("array<bigint>")), lambda p: p + r["at"])))))
            .withColumn("starts", F.array_distinct(F.filter("starts", lambda s, i: F.get("starts", i + of(agree, s) - 1) - s <= of([k.slack for k in known], s))))
            .withColumn("copies", F.filter("starts", verified))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
                    F.array_min(base).cast("long").alias("first_word"), F.array_max(base).cast("long").alias("last_word"),
                    joined(noticed).alias("base_labels"),
                    joined(F.concat(noticed, F.transform("copies", lambda s: of([k.label for k in known], s)))).alias("labels"),
                    F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce(F.array_max(F.transform("starts", share)), F.lit(0.0))).alias("score")))
