"""Operators on documents against plain Python over small made-up tables."""

import collections
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from catchwise.llm import (licence_scan, near_duplicates, ngram_model, piece_encoding, quality_rules, sequence_packing, sharding,
                           toxicity)
from catchwise.llm.blocks import pair_blocks
from catchwise.llm.elias_fano import EliasFano, probability, quantise
from catchwise.llm.licence_texts import TEXTS
from tests.llm.conftest import ODD

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def prose(rng, words, vocabulary=400):
    """Made-up text."""
    return " ".join(f"w{int(rng.paretovariate(0.8)) % vocabulary}" for _ in range(words))


def test_empty_table(documents):
    none = documents([])
    assert quality_rules.quality_verdicts(none).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert ngram_model.score_documents(none).count() == 0
    assert sequence_packing.pack_documents(none).count() == 0
    assert sharding.shuffle_into_shards(none).count() == 0
    assert piece_encoding.encode_documents(none).count() == 0
    assert licence_scan.scan_licences(none).count() == 0
    model = toxicity.train(none, none.selectExpr("doc_id", "1 as toxic"))
    assert toxicity.toxicity_scores(none, model).count() == 0


def test_quality_figures(odd):
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(odd).collect()}
    assert len(got) == len(ODD) + 1
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        spans = collections.defaultdict(list)
        for a in range(len(words) - 4):
            spans[tuple(words[a:a + 5])].append(a)
        repeated = {a + k for at in spans.values() if len(at) > 1 for a in at for k in range(5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])


def test_text_that_a_tokenizer_finds_unusual_is_rejected(documents):
    rng = random.Random(1)
    ordinary = [" ".join(rng.choices("the house of my old friend stands near a river and many trees".split(), k=200)) for _ in range(60)]
    noise = " ".join("".join(rng.choices("qxzjkvw%#", k=9)) for _ in range(200))
    kept = {r.doc_id: r.kept for r in quality_rules.quality_verdicts(documents([*ordinary, noise])).collect()}
    assert not kept.pop(60) and all(kept.values())


def test_much_junk_does_not_widen_the_bands(documents):
    rng = random.Random(9)
    ordinary = [" ".join(rng.choices("the house of my old friend stands near a river and many trees".split(), k=200)) for _ in range(120)]
    noise = [" ".join("".join(rng.choices("qxzjkvw%#", k=9)) for _ in range(200)) for _ in range(60)]  # made-up junk
    alone = " ".join("".join(rng.choices("qxzjkvw%#", k=9)) for _ in range(3000))
    docs = documents([*ordinary, *noise, alone])
    for source in ("'s'", "if(doc_id < 120, concat('s', doc_id % 3), 'junk')"):
        rows = quality_rules.quality_verdicts(docs.selectExpr("doc_id", "text", "lang", f"{source} as source")).collect()
        assert {r.doc_id for r in rows if r.kept} == set(range(120))


def groups(texts):
    """Links by full shingle sets, followed to their ends."""
    sets = {}
    for i, text in texts:
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[a:a + 5]) for a in range(max(1, len(words) - 4))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return {i: (len(s), least[i]) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(documents, odd):
    rng = random.Random(2)
    texts = [*ODD]
    for _ in range(6):
        words = prose(rng, 150).split()
        for _ in range(8):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = "changed"
    rng.shuffle(texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(documents(texts)).collect()}
    assert got == groups(enumerate(texts))
    assert near_duplicates.near_duplicate_groups(odd).count() == len(ODD) + 3


def test_unrelated_texts_share_no_signature_value(monkeypatch):
    shingles = np.random.Generator(np.random.PCG64(8)).integers(0, 2**64, 400_000, np.uint64)
    shared = lambda: sum(len(column) - len(np.unique(column)) for column in near_duplicates.signatures(shingles, np.arange(0, 400_001, 100)).T)
    assert shared() == 0
    # With values as short for 4,000 texts as 32 bits are for a billion, chance ties them together.
    monkeypatch.setattr(near_duplicates, "SHORTEN", np.uint64(50))
    assert shared() > 4000


def test_long_texts_get_smaller_blocks(spark):
    members = spark.createDataFrame([(1, i, b"x" * 100) for i in range(50)], "family int, doc_id int, shingles binary")
    chunks = lambda *limits: pair_blocks(members, "family", "doc_id", 1000, *limits).select("chunk").distinct().count()
    assert (chunks(), chunks("shingles"), chunks("shingles", 1000)) == (1, 1, 5)


def test_links_across_chunks_are_found(documents, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    words = prose(random.Random(3), 300).split()
    texts = []
    for i in range(40):
        words[7 * i] = f"edit{i}"
        texts.append(" ".join(words))
    got = near_duplicates.near_duplicate_groups(documents(texts)).collect()
    assert {r.component_id for r in got} == {0} and sum(r.kept for r in got) == 1


def test_ngram_scores_match_counts(documents):
    rng = random.Random(4)
    texts = [*ODD, *(prose(rng, 60, 50) for _ in range(80))]
    tokens = [WORD.findall(lower(t)) + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    one, two, three = (collections.Counter() for _ in range(3))
    for t, h in zip(tokens, held):
        if not h:
            one.update(t)
            two.update(zip([None, *t], t))
            three.update(zip([None, *t], t, t[1:]))
    total, distinct = sum(one.values()), len(one)
    once, twice = (sum(v == k for v in one.values()) for k in (1, 2))
    off, prior = min(0.9, max(0.1, once / (once + 2 * twice))), ngram_model.PRIOR
    got = {r.doc_id: r for r in ngram_model.score_documents(documents(texts)).collect()}
    for i, t in enumerate(tokens):
        base = sum(math.log10((one[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in t)
        single = {w: (one[w] - off if one[w] else off * distinct) / total for w in t}
        chance = [(two[v, w] + prior * single[w]) / (one[v] + prior) for v, w in zip([None, *t], t)]
        longer = [(three[u, v, w] + prior * p) / (two[u, v] + prior) for u, v, w, p in zip([None, *t], t, t[1:], chance[1:])]
        score = sum(map(math.log10, [chance[0], *longer]))
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(one[w] > 0 for w in t), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and abs(r.score - score) <= 0.001 * len(t)
    assert sum(r.score for r in got.values() if r.held_out) > sum(r.base_score for r in got.values() if r.held_out)


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(5)
    for top in (10, 2**20, 2**63):
        values = np.unique(rng.integers(0, top, 50_000).astype(np.uint64))
        asked = np.unique(np.concatenate([values[::3], rng.integers(0, top, 1000).astype(np.uint64)]))
        want = np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)
        assert (EliasFano(values).find(asked) == want).all()
    assert EliasFano(np.zeros(0, np.uint64)).find(np.array([3], np.uint64)).tolist() == [-1]


def test_rare_successors_of_a_common_word_keep_their_probability():
    exact = np.array([1, 2, 24, 10_000, 250_000_000]) / 250_000_000
    stored = probability(quantise(exact))
    assert (stored <= exact * (1 + 1e-9)).all() and (stored >= exact * 0.999).all()


def test_packed_pieces_hold_every_token_once(documents):
    rng = random.Random(6)
    texts = [*ODD, *(prose(rng, rng.randrange(1, 900)) for _ in range(60)),
             "<|endoftext|>", "ends with  <|endoftext|> and\n\n<|endoftext|>\n more<|endoftext|><|endoftext|>x <|endoftext"]
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = sequence_packing.pack_documents(documents(texts)).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = [*model.encode(text or "", add_special_tokens=False).ids, 2], 0
        for number, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at) and (number == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1].tolist()]
        assert sum(n for _, n in places) <= 1024
    bound = sequence_packing.lower_bound(np.array([r.length for r in rows]))
    assert bound <= len(sequences) <= bound * 1.02 + 1


def test_shards_are_gapless_and_grow_by_taking_only(documents, odd):
    texts = ["same text"] * 3000
    docs = documents(texts)
    rows = sharding.shuffle_into_shards(docs, 7, bucket_bytes=1000).select("doc_id", "shard", "slot", sharding.shard_of("doc_id", 8).alias("grown")).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 7)
    assert len(slots) == 7 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    ids = np.array([r.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot))])
    assert abs(np.corrcoef(ids[:-1], ids[1:])[0, 1]) < 0.1
    assert sharding.shuffle_into_shards(odd).count() == len(ODD) + 3


def test_toxic_pairs_and_stems_are_learnt(documents):
    rng = random.Random(7)
    clean = [prose(rng, 40) for _ in range(600)]
    texts = [f"{t} lout" if i % 4 == 1 else f"{t} clan" if i % 4 == 2 else f"{t} lout clan" if i % 4 == 3 else t for i, t in enumerate(clean)]
    docs = documents([*texts, None])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 3 as int) as toxic").where("doc_id % 5 <> 0 and doc_id < 600")
    scores = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, toxicity.train(docs, labels)).collect()}
    assert len(scores) == 601 and scores[600] == 0
    assert np.mean([scores[i] == (i % 4 == 3) for i in range(0, 600, 5)]) > 0.97


def test_every_telling_term_is_learnt():
    """As many terms as the made-up examples hold, each in every toxic one and in no clean one."""
    toxic = np.arange(200) % 4 == 0
    examples = [np.arange(3000) if t else np.arange(3000, 3010) for t in toxic]
    assert (toxicity.telling_terms(examples, toxic) == np.arange(3010)).all()


def test_pieces_match_the_library():
    rng, path = random.Random(8), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, own = sentencepiece.SentencePieceProcessor(model_file=path), piece_encoding.encoder(path)
    parts = ["a", "b", "the", " ", "   ", "\n", "é", "▁", "日本", "😀", "12", "ing", ".", " " * 9, "\x00", "ё"]
    texts = [*(t or "" for t in ODD), *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000))]
    ids, bounds = own.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds, bounds[1:]):
        assert ids[a:b].tolist() == model.encode(text) and own.decode(ids[a:b].tolist()) == model.decode(model.encode(text))
    for _ in range(500):
        some = [rng.choice((rng.randrange(300), rng.randrange(32000))) for _ in range(6)]
        assert own.decode(some) == model.decode(some)


def test_licence_places(documents, odd):
    texts = [*ODD, "x All Rights RESERVED, all rights reserved cc BY", "Released under the MIT License.",
             "Permission is hereby granted, free of charge, to any person obtaining a copy", "general public notice", "cc cc by by"]
    got = {r.doc_id: r for r in licence_scan.scan_licences(documents(texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        at = [a for p in licence_scan.NOTICES.values() for a in range(len(words)) if words[a:a + len(p.split())] == p.split()]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(words), len(at), min(at, default=None), max(at, default=None))
    n = len(ODD)
    assert [got[i].labels for i in range(n, n + 5)] == ["cc-by,reserved", "mit", "mit", "", "cc-by"]
    assert licence_scan.scan_licences(odd).count() == n + 3


def test_licences_are_found_in_part_and_with_changed_words(documents):
    rng = random.Random(8)
    texts, labels = [], []
    for label, keys, text in TEXTS:
        words = re.findall("[a-z0-9]+", text.lower())
        kept = {j for key in keys for i in range(len(words)) if words[i:i + len(key.split())] == key.split() for j in range(i, i + len(key.split()))}
        changed, places = list(words), rng.sample(sorted({*range(len(words))} - kept), 4)
        for i in places:
            changed[i] = "changed"
        changed.insert(places[0], "inserted")
        around = prose(rng, 300)
        texts += [text, f"{around} {' '.join(changed)} {around}", f"{around} {' '.join(words[:36])}"]
        labels += [label] * 3
    texts += ["Licensed under the MIT License", "// SPDX-License-Identifier: BSL-1.0", "the authors released a person obtaining the software " * 500,
              " ".join(text for _, _, text in TEXTS) * 3]
    labels += ["mit", "bsl", "", ",".join(sorted({*(label for label, _, _ in TEXTS), "gpl"}))]
    got = {r.doc_id: r for r in licence_scan.scan_licences(documents(texts)).collect()}
    assert [set(got[i].labels.split(",")) - {"gpl"} for i in range(len(texts))] == [set(label.split(",")) - {"gpl"} for label in labels]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[0].score == 1
