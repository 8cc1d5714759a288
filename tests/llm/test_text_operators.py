"""Operators on texts, against plain versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from ratingflow.llm.leaks import leaked_items
from ratingflow.llm.license_rules import NAMES, PHRASES, SHORT_NAMES, TEXTS
from ratingflow.llm.licenses import PHRASE_RANK, license_statements, signature_rules, written_out
from ratingflow.llm.near_duplicates import near_duplicates
from ratingflow.llm.packing import best_fit, packed_documents
from ratingflow.llm.passages import shared_passages, without_repeats
from ratingflow.llm.pretokens import Pretokenizer
from ratingflow.llm.text_scores import text_scores
from ratingflow.llm.token_counts import token_counts
from ratingflow.llm.toxicity import toxicity_scores

SCHEMA = "doc_id int, text string, score string, shard string, n_words string, row string"
END_ID = 50256


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty, short, repeated, near-equal and very long texts, and odd characters."""
    rng = random.Random(4)
    base = words(rng, 120)
    near = base.split()
    near[60] = "changed"
    passage = words(rng, 70)
    return [None, "", " \t\n", "one", "One two", base, base, base.upper(), " ".join(near), words(rng, 30_000),
            f"{words(rng, 40)} {passage} {words(rng, 50)}", f"{words(rng, 90)} {passage} {words(rng, 20)}",
            "Σ ΟΔΟΣ İx don't '’s  two  <|endoftext|>\n\n12 3½ 中文 ", "same " * 300, *(words(rng, 80) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    texts = odd_texts()
    rows = [(k, t, "x", None, "y", "z") for k, t in enumerate(texts)]
    rows += [(None, texts[5], None, None, None, None), (3, "one", "x", None, "y", "z"), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> set:
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def groups(rows, n: int, percent: int) -> dict:
    """Lowest id that links reach, by comparing every pair."""
    ids = [r.doc_id for r in rows]
    sets = [shingles(r.text, n) for r in rows]
    low = list(range(len(rows)))

    def root(k):
        while low[k] != k:
            k = low[k]
        return k

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                low[max(root(i), root(j))] = min(root(i), root(j))
    least = defaultdict(list)
    for k, i in enumerate(ids):
        if i is not None:
            least[root(k)].append(i)
    return {k: min(least[root(k)], default=None) for k in range(len(rows))}


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = docs.collect()
    want = groups(rows, 4, 80)
    expected = Counter((r.doc_id, len(shingles(r.text, 4)), want[k], r.doc_id == want[k]) for k, r in enumerate(rows))
    got = near_duplicates(docs, width=4).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got) == expected
    assert near_duplicates(empty).count() == 0


def test_near_duplicates_join_a_crowded_group_through_its_members(spark):
    """Copies with many small changes: some are linked only through others."""
    rng = random.Random(9)
    base = words(rng, 150).split()
    rows = []
    for k in range(90):
        own = list(base)
        for place in rng.sample(range(150), rng.randint(1, 8)):
            own[place] = f"w{k}x{place}"
        rows.append((k, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id int, text string")
    want = groups(table.collect(), 5, 80)
    got = {r.doc_id: r.component_id for r in near_duplicates(table).collect()}
    assert got == {r[0]: want[k] for k, r in enumerate(rows)}


def test_shared_passages_are_found_and_cut(docs, empty):
    found = shared_passages(docs)
    rows = found.collect()
    assert {5, 6, 7, 8, 10, 11} == {r.doc_id for r in rows if r.doc_id is not None}
    assert [(r.first_word, r.n_words, r.removed) for r in rows if r.doc_id in (10, 11)].count((90, 70, True)) == 1
    out = without_repeats(docs, found)
    assert out.columns == docs.columns
    texts = {r.doc_id: r.text for r in out.collect()}
    before = odd_texts()
    assert texts[11].split() == before[11].split()[:90] + before[11].split()[160:]
    assert all(texts[k] == t for k, t in enumerate(before) if k not in (5, 6, 7, 8, 11))
    assert shared_passages(empty).count() == 0


def test_shared_passages_of_any_length_and_with_altered_words(spark):
    """Against the places where passages were put: exact ones are cut whole, altered ones nearly always found."""
    rng = random.Random(3)
    rows, put = [], []
    for n, altered in [(30, 0), (52, 0), (52, 1), (60, 1), (100, 2)]:
        for _ in range(30):
            passage = words(rng, n).split()
            other, before = list(passage), words(rng, rng.randint(0, 90)).split()
            for k in range(altered):
                other[(k + 1) * n // (altered + 1)] = f"altered{k}"
            rows.append((len(rows), " ".join([*words(rng, rng.randint(0, 90)).split(), *passage, words(rng, rng.randint(1, 90))])))
            put.append((len(rows), len(before), n, altered))
            rows.append((len(rows), " ".join([*before, *other, words(rng, rng.randint(1, 90))])))
    cut: dict = defaultdict(set)
    for r in shared_passages(spark.createDataFrame(rows, "doc_id int, text string")).where("removed").collect():
        cut[r.doc_id] |= set(range(r.first_word, r.first_word + r.n_words))
    exact = {doc: set(range(first, first + n)) for doc, first, n, altered in put if not altered}
    assert {doc: cut[doc] for doc in exact} == exact
    near = [(cut[doc], set(range(first, first + n))) for doc, first, n, altered in put if altered]
    assert all(found <= place for found, place in near)
    assert sum(len(found) >= 0.4 * len(place) for found, place in near) >= 0.9 * len(near)


def test_leaks_tolerate_replaced_words(spark, docs, empty):
    rng = random.Random(12)
    item, other = words(rng, 40).split(), words(rng, 40)
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    table = spark.createDataFrame(
        [(1, f"{words(rng, 30)} {' '.join(changed)} {words(rng, 9)}"), (2, words(rng, 300)), (3, None), (4, " ".join(item).upper())],
        "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, other), (9, None), (10, "too short")],
                                      "item_id int, text string")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_equal, r.n_words) for r in leaked_items(table, benchmark).collect()}
    assert got == {(1, 7): (30, sum(a == b for a, b in zip(item, changed)), 40), (4, 7): (0, 40, 40)}
    assert leaked_items(empty, benchmark).count() == leaked_items(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_in_what_is_left_of_an_item(spark):
    """Short quotations from long items, and documents whose shared passages were cut first."""
    rng = random.Random(21)
    items = [words(rng, 59) for _ in range(6)]
    rows = []
    for k, item in enumerate(items):
        own, n = item.split(), 8 + 3 * k
        first = rng.randint(0, 59 - n)
        rows.append((len(rows), f"{words(rng, 30)} {' '.join(own[first:first + n])} {words(rng, 30)}"))
        rows += [(len(rows) + i, f"{words(rng, 30)} {item} {words(rng, 30)}") for i in range(3)]
        rows.append((len(rows), words(rng, 90)))
    table = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    for texts in (table, without_repeats(table, shared_passages(table))):
        want = {(r.doc_id, k) for r in texts.collect() for k, item in enumerate(items)
                if shingles(r.text, 8) & shingles(item, 8)}
        assert {(r.doc_id, r.item_id) for r in leaked_items(texts, benchmark).collect()} == want
        assert len(want) >= 12


def test_license_statements(spark, docs, empty):
    table = spark.createDataFrame([
        (1, "Released UNDER the MIT License. Also: under-the mit license!"), (2, "Apache License, Version 2.0"),
        (3, "CC-BY-NC 4.0"), (4, "GNU General Public License, version 3"), (5, "nothing here"), (6, None),
        (7, "submit license")], "doc_id int, text string")
    got = {r.doc_id: r for r in license_statements(table).collect()}
    base = {k: [(s.first, s.label) for s in r.licenses if s.rank == PHRASE_RANK] for k, r in got.items()}
    assert base == {1: [(1, "mit"), (6, "mit")], 2: [(0, "apache-2")], 3: [(0, "cc-by-nc")], 4: [], 5: [], 6: [], 7: []}
    assert [got[k].n_words for k in range(1, 8)] == [10, 5, 5, 6, 2, 0, 2]
    assert not got[5].licenses and not got[7].licenses
    assert len(signature_rules()) > 200
    assert license_statements(docs).count() == docs.count() and license_statements(empty).count() == 0


def matches(pattern: str) -> list[str]:
    """Every text that a pattern of letters, groups, choices and optional parts stands for."""
    def texts(parts) -> list[str]:
        out = [""]
        for kind, value in parts:
            match str(kind):
                case "LITERAL":
                    own = [chr(value)]
                case "NOT_LITERAL":
                    own = ["x"]
                case "IN":
                    own = [chr(c) for how, v in value for c in (range(v[0], v[1] + 1) if str(how) == "RANGE" else [v])]
                case "SUBPATTERN":
                    own = texts(value[-1])
                case "BRANCH":
                    own = [t for branch in value[1] for t in texts(branch)]
                case "MAX_REPEAT":
                    own = ["", *texts(value[-1])]
                case "ASSERT_NOT":
                    own = [""]
            out = [a + b for a in out for b in own]
        return out

    return texts(re._parser.parse(pattern))


def test_license_rules_run_on_all_that_they_match(spark):
    for label, keywords, pattern in [*PHRASES, *TEXTS, *NAMES, *SHORT_NAMES]:
        assert all(set(keywords.split()) & set(text.split()) for text in matches(written_out(pattern))), (label, pattern)
    names = {"GPLv2": "gpl-2", "GPL3": "gpl-3", "GPLv3": "gpl-3", "LGPLv2.1": "lgpl-2", "LGPLv3": "lgpl-3",
             "AGPLv3": "agpl-3", "Apache2": "apache-2"}
    table = spark.createDataFrame([(k, f"Licensed under {k}") for k in names], "name string, text string")
    assert {r.name: [s.label for s in r.licenses] for r in license_statements(table).collect()} == {
        k: [label] for k, label in names.items()}


def test_license_labels(spark):
    # Notices as they stand in public licenses, and sentences made up around their names.
    wanted = {
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version": "gpl-2",
        "Licensed under the GPL": "gpl", "BSD License": "bsd", "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3", "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2", "SPDX-License-Identifier: ISC": "isc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\")": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products": "bsd-3",
        "Mozilla Public License 1.1": "mpl-1", "Mozilla Public License, v. 2.0": "mpl-2",
        "Eclipse Public License 1.0": "epl-1", "Eclipse Public License - v 2.0": "epl-2",
        "Artistic License 1.0": "artistic-1", "the Artistic License 2.0": "artistic-2",
        "Licensed under the Apache License": "apache", "Licensed under the Apache License, Version 1.1": "apache-1",
        "GNU Lesser General Public License v2.1": "lgpl-2", "GNU Affero General Public License v3.0": "agpl-3",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa", "CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
        "released under the MIT licence": "mit", "GNU General Public License": "gpl", "License: MIT": "mit",
        "a driver's license from MIT": "", "python and ruby under apache attack": "",
    }
    table = spark.createDataFrame(list(wanted), "string").toDF("text")
    got = {r.text: ",".join(sorted({s.label for s in r.licenses})) for r in license_statements(table).collect()}
    assert got == wanted


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pretokens_give_the_tokenizers_ids(name):
    rng = random.Random(2)
    parts = ["a", "B", "'", "'s", "'re", "'sup", " ", "  ", "\n", "1", "23", ".", "é", "Σ", "İ", "中", "😀", "　",
             "<|endoftext|>", "<|startoftext|>", "<|", "ß", "½", "̀", "\x85", "ힰ", "՘"]
    texts = odd_texts() + ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    own = Pretokenizer(tokenizer_path(name))
    want = [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]
    assert own.counts(texts).tolist() == [len(w) for w in want]
    own.forget()
    assert [list(x) for x in own.encoded(texts)] == want


def test_token_counts(docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    want = Counter((r.doc_id, len((r.text or "").encode()), len(plain.encode(r.text or "", add_special_tokens=False).ids))
                   for r in docs.collect())
    assert Counter(map(tuple, token_counts(docs, path).collect())) == want
    assert token_counts(empty, path).count() == 0


def test_packing_keeps_every_token(docs, empty):
    path, capacity = tokenizer_path("byte_bpe_50k.json"), 64
    plain = Tokenizer.from_file(path)
    rows = packed_documents(docs, path, END_ID, capacity, with_ids=True).collect()
    texts = Counter(tuple(plain.encode(r.text or "", add_special_tokens=False).ids) + (END_ID,) for r in docs.collect())
    own = defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4")) and len(r.ids) == r.length <= capacity
        own[r.doc_id].append(r)
    single = {k: sorted(v, key=lambda r: r.piece) for k, v in own.items() if k not in (None, 3)}
    assert all(tuple(i for r in v for i in r.ids) in texts for v in single.values())
    assert all(r.length == capacity for v in single.values() for r in v[1:])
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / capacity) + 1
    assert packed_documents(empty, path, END_ID).count() == 0


def test_the_pipeline_returns_token_ids(spark, docs):
    plain = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = docs.select("doc_id", "text").where("doc_id in (4, 12)")
    want = {r.doc_id: plain.encode(r.text, add_special_tokens=False).ids for r in texts.collect()}
    got = {r.doc_id: r.ids[:-1] for r in pack_sequences(spark, texts, "").collect()}
    assert got == want


def test_best_fit_equals_one_piece_at_a_time():
    rng = random.Random(3)
    lengths = [rng.randint(1, 50) for _ in range(2000)]
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fit = min((g for g in gaps if g >= n), default=None)
        if fit is None:
            gaps.append(50 - n)
        else:
            gaps[gaps.index(fit)] -= n
    flows = best_fit(Counter(lengths), 50)
    last = max(first + -(-(high - low) // each) for _, low, high, first, each, _ in flows)
    assert last == len(gaps)


def test_toxicity_scoring_holds_each_text_once(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id int, text string")
    sent, map_in_arrow = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda df, *args: sent.append(df.columns) or map_in_arrow(df, *args))
    assert toxicity_scores(docs, spark.createDataFrame([], "doc_id int, toxic int")).count() == 2
    assert sent == [["row"]]


def test_toxicity_scores_on_held_out_texts(spark, docs, empty):
    rng = random.Random(1)
    bad = ["vilex", "grobu", "nastor"]
    rows = []
    for k in range(900):
        own = words(rng, rng.randint(20, 200)).split()
        if k % 8 == 0:
            own[3:3] = rng.choices(bad, k=3)
        rows.append((k, " ".join(own)))
    table = spark.createDataFrame(rows, "doc_id int, text string")
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(0, 600)] + [(None, 1), (5000, 1), (7, None)],
                                   "doc_id int, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(table, labels).collect()}
    right = sum((got[k] >= 0.5) == (k % 8 == 0) for k in range(600, 900))
    assert right >= 290
    scored = toxicity_scores(docs, labels.limit(0))
    assert {r.score for r in scored.collect()} == {0.0} and set(scored.columns) == set(docs.columns)
    assert toxicity_scores(empty, labels).count() == 0


def test_text_scores(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    learn = "doc_id % 4 != 0"
    rows = docs.collect()
    tokens = [[*(r.text or "").encode().lower().split(), None] for r in rows]
    counts = Counter(t for r, own in zip(rows, tokens) if r.doc_id is not None and r.doc_id % 4 for t in own)
    n, v = sum(counts.values()), len(counts)
    want = sorted((r.doc_id is None, r.doc_id or 0, len(own), sum(counts[t] > 0 for t in own), n,
                   round(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in own), 6))
                  for r, own in zip(rows, tokens))
    got = text_scores(docs, F.expr(learn), path, END_ID).collect()
    assert want == sorted((r.doc_id is None, r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                          for r in got)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert text_scores(empty, F.expr(learn), path, END_ID).count() == 0


def test_text_scores_learn_what_follows_what_from_all_texts(spark):
    """Each text shows one pair of words, so a sample of one text can't tell usual order from reversed order."""
    names = ("red house old tree big river new road dark night cold water long day hot fire left hand high wall "
             "good friend young man small town white horse").split()
    pairs = list(zip(names[::2], names[1::2]))
    rows = [(k, " ".join(pairs[k % len(pairs)] * 30)) for k in range(300)]
    rows += [(1000 + k, " ".join(f"{a} {b}" for a, b in pairs[k:] + pairs[:k])) for k in range(10)]
    rows += [(2000 + k, " ".join(f"{b} {a}" for a, b in pairs[k:] + pairs[:k])) for k in range(10)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r.doc_id: r.score for r in text_scores(
        table, F.col("doc_id") < 1000, tokenizer_path("byte_bpe_50k.json"), END_ID, sample=1).collect()}
    assert all(got[1000 + k] > got[2000 + k] + 2 for k in range(10))


def test_text_scores_learn_longer_contexts_from_each_text(spark):
    """One text is put in another order that leaves all words and all neighbours as they are, which changes the scores."""
    rest = [(k, f"the red the old the red number {k}") for k in range(1, 200)]

    def scores(text: str) -> list[float]:
        table = spark.createDataFrame([(0, text), *rest], "doc_id int, text string").coalesce(1)
        got = text_scores(table, F.lit(True), tokenizer_path("byte_bpe_50k.json"), END_ID, sample=1)
        return [r.score for r in got.where("doc_id > 0").orderBy("doc_id").collect()]

    one, other = scores("the red the old " * 15_000), scores("the red " * 15_000 + "the old " * 15_000)
    assert len(one) == 199 and all(abs(a - b) > 0.01 for a, b in zip(one, other))


def test_counting_and_encoding_share_a_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    own, plain = Pretokenizer(path), Tokenizer.from_file(path)
    texts = ["Some words here.", "and some more words", None]
    want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    for _ in range(2):
        assert own.counts(texts).tolist() == [len(ids) for ids in want]
        assert [ids.tolist() for ids in own.encoded(texts)] == want
