"""Corpus operators against their libraries, brute force and hand-worked cases, odd rows included.

All texts, ids, toxic words and messages here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.llm import embedding_dedup, near_dedup, toxicity
from skyroute.llm.embedding_dedup import near_duplicates
from skyroute.llm.exact_dedup import chunks, exact_duplicates
from skyroute.llm.licenses import NOTICES, NoticeFinder, align, find_notices
from skyroute.llm.near_dedup import near_duplicate_texts
from skyroute.llm.piece_codec import encode_decode
from skyroute.llm.quality import score_quality
from skyroute.llm.quotes import link_replies
from skyroute.llm.source_mix import mix_sources, repeat_documents, source_targets
from skyroute.llm.token_counts import count_tokens, read_vocabulary, safe_parts, vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, k string, t string, node long"


def docs(spark, rows):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, "en", s, None, "x", "y", 3) for i, t, s in rows], SCHEMA)


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty, blank and very long texts, equal rows, and a row without any value."""
    text = prose(1)
    return docs(spark, [(1, text, "a"), (2, text, "a"), (2, text, "a"), (3, None, None), (4, "", "b"),
                        (5, "  \n ", "b"), (6, "word", "a"), (None, text, "a"), (None, None, None),
                        (7, "x" * 300_000, "b"), (8, prose(2, 40_000), "a"), (9, text.upper(), "c")])


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_token_counts_equal_the_library(spark, odd, empty):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(vocabulary_path())
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "bc", " ", "  ", "\n", "'s", "é", "中", "<|endoftext|>", "7", "."], k=40))
             for _ in range(300)]
    frame = docs(spark, [(i, t, "a") for i, t in enumerate(texts)]).unionByName(odd)
    got = count_tokens(frame, read_vocabulary(vocabulary_path()), carry=["doc_id", "text"]).collect()
    assert len(got) == len(texts) + odd.count()
    for r in got:
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(own.encode(text, add_special_tokens=False)))
    assert all("".join(safe_parts(t, 5)) == t for t in texts)
    assert count_tokens(empty, read_vocabulary(vocabulary_path())).count() == 0


def test_pieces_equal_the_library(spark, odd, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    frame = odd.where("doc_id != 2").unionByName(docs(spark, [(20, " a  b ", "a"), (21, "▁ \x00é😀", "a")]))
    texts = {r.doc_id: r.text or "" for r in frame.collect()}
    for r in encode_decode(frame, read_vocabulary(path)).collect():
        ids = own.encode(texts[r.doc_id])
        assert r.ids == " ".join(map(str, [*ids, own.eos_id()])) and r.n_tokens == len(ids) + 1
        assert r.decoded == own.decode(ids)
    assert encode_decode(empty, read_vocabulary(path)).count() == 0


def test_exact_duplicates(odd, empty):
    got = [tuple(r) for r in exact_duplicates(odd).collect()]
    by_id = {r[0]: r for r in got if r[0] is not None}
    assert len(got) == odd.count()
    assert by_id[1][1:4] == (9, 5, False) and by_id[9][3] and by_id[5][1:4] == (5, 1, True)
    assert by_id[3][1:4] == (4, 3, False) and by_id[4][4] == hashlib.sha256(b"").hexdigest()
    assert exact_duplicates(empty).count() == 0


def test_chunking_goes_on_after_an_unbroken_stretch(spark):
    text = "x" * 20_000 + ". " + "A sentence of some words. " * 400
    found = spark.createDataFrame([(text,)], "t string").select(chunks(F.col("t")).alias("c")).first().c
    assert "".join(found) == text and max(map(len, found)) <= 8_194 and len(found) > 8


def test_identifiers_that_collide_are_replaced(spark):
    frame = docs(spark, [(1, "one", "a"), (2, "two", "a"), (3, "ONE", "a")])
    same = exact_duplicates(frame, candidates=[lambda c: F.lit(0), lambda c: F.sha2(c, 256)])
    assert sorted((r.doc_id, r.keep_id) for r in same.collect()) == [(1, 3), (2, 2), (3, 3)]
    with pytest.raises(ValueError):
        exact_duplicates(frame, candidates=[lambda c: F.lit(0)])


def test_targets_are_dealt_by_weight_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert got == {"a": 200.0, "b": 200.0, None: 1400.0}


def test_mix_comes_near_its_targets(spark, odd, empty):
    frame = docs(spark, [(i, prose(i, 20 + i % 50), "abcd"[i % 4]) for i in range(800)])
    rows = mix_sources(frame).collect()
    taken, target = Counter(), {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size)
        taken[r.target, r.source_size] += r.taken
    assert all(0 <= t - n <= 70 for (t, _), n in taken.items())
    again = {r.doc_id: r.copies for r in mix_sources(frame.repartition(7)).collect()}
    assert again == {r.doc_id: r.copies for r in rows}
    repeated = repeat_documents(frame)
    assert repeated.columns == frame.columns and repeated.count() == sum(again.values())
    assert mix_sources(odd).count() == odd.count() and mix_sources(empty).count() == 0
    assert repeat_documents(empty).count() == 0


def brute_groups(texts):
    """Smallest id reachable by links, with every pair compared; all shingles here are rare or common alike."""
    sets = {i: Counter(zip(*(t.split()[n:] for n in range(5)))) for i, t in texts.items()}
    shared = Counter(s for c in sets.values() for s in c)
    depth = {s: round(255 * -np.log(max(n / len(sets), 1 / near_dedup.RARE)) / np.log(near_dedup.RARE)) / 255
             for s, n in shared.items()}
    weight = {s: 1 + near_dedup.IDF_RANGE * d for s, d in depth.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            both = sum(weight[s] * n for s, n in (sets[a] & sets[b]).items())
            either = sum(weight[s] * n for s, n in (sets[a] | sets[b]).items())
            if a < b and both >= near_dedup.SIMILARITY * either:
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    rng, texts = random.Random(5), {}
    for i in range(240):  # a large family of edited copies, and some on their own
        words = prose(0 if i % 3 else i, 100).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(100)] = f"edit{i}x{rng.random()}".replace(".", "")
        texts[i] = " ".join(words)
    frame = docs(spark, [(i, t, "a") for i, t in texts.items()])
    expected = brute_groups(texts)
    for rows in (512, 16):  # in one block, and in many
        got = {r.doc_id: r.group_id for r in near_duplicate_texts(frame, block_rows=rows).collect()}
        assert got == expected
    kept = {r.doc_id: r.kept for r in near_duplicate_texts(odd).collect() if r.doc_id is not None}
    assert kept == {1: True, 2: False, 3: True, 4: True, 5: True, 6: True, 7: True, 8: True, 9: False}
    assert near_duplicate_texts(empty).count() == 0


def borderline_family(size):
    """Made-up copies of one text, each with so many edits that only some of them are similar enough to link."""
    rng, texts = random.Random(size), {}
    for i in range(size):
        words = prose(0, 100).split()
        for at in rng.sample(range(100), 2):
            words[at] = f"edit{i}x{at}"
        texts[i] = " ".join(words)
    return texts


def test_links_grow_in_step_with_a_family_of_copies(spark, monkeypatch):
    stored, filed = [], []
    join, bucket = near_dedup.components, near_dedup._candidate_buckets

    def counted(links):
        stored.append(links.count())
        return join(links)

    def counted_buckets(texts):
        found = bucket(texts)
        filed.append(found.agg(F.sum(F.size("buckets"))).first()[0])
        return found

    monkeypatch.setattr(near_dedup, "components", counted)
    monkeypatch.setattr(near_dedup, "_candidate_buckets", counted_buckets)
    for size in (250, 2_000):
        texts = borderline_family(size)
        frame = docs(spark, [(i, t, "a") for i, t in texts.items()])
        got = {r.doc_id: r.group_id for r in near_duplicate_texts(frame, block_rows=128).collect()}
        assert stored[-1] <= filed[-1], size
        if size == 250:
            assert got == brute_groups(texts)


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 8))
    vectors = np.r_[base, base[:30] + rng.normal(size=(30, 8)) * 0.15, base[:5]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1),
           (104, vectors[0].tolist(), None), (None, vectors[0].tolist(), 0), (105, [1.0], 0), (106, [], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(units)) % 2
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    group = np.arange(len(units))
    for _ in units:
        group = np.minimum(group, np.where(linked, group[None], len(units)).min(axis=1))
    for settings in ({}, {"cell_rows": 10, "block_rows": 4}):
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicates(frame, **settings).collect()}
        assert all(got[i] == (linked[i].sum(), group[i], group[i] == i) for i in range(len(units)))
        assert all(got[i] == (0, i, True) for i, _, _ in odd)
    assert near_duplicates(frame.where("false")).count() == 0


def test_embeddings_are_sent_a_bounded_number_of_times(spark, monkeypatch):
    sent = []
    deal = embedding_dedup.by_block

    def counted(rows, key):
        sent.append(rows.count())
        return deal(rows, key)

    monkeypatch.setattr(embedding_dedup, "by_block", counted)
    vectors = np.random.default_rng(2).normal(size=(3_000, 16))
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>, label int").repartition(4)
    assert near_duplicates(frame, cell_rows=50).where("n_links = 0").count() > 2_900
    assert sent == [3_000]  # once each, into however many cells they fall


def test_toxicity_on_held_out_texts(spark, odd, empty):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = prose(i, 60).split()
        toxic = i % 4 == 0
        for _ in range(rng.randint(1, 6) if toxic else 0):
            words.insert(rng.randrange(60), rng.choice(["zzvile", "zzfoul", "qqnasty" + rng.choice("abc")]))
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    frame = docs(spark, rows)
    known = spark.createDataFrame(labels[:400] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_from_labels(frame, known)
    assert (np.diff(model.thresholds) > 0).all()
    got = {r.doc_id: r.kept for r in toxicity.score_toxicity(frame, model).collect()}
    assert np.mean([got[i] == (not t) for i, t in labels[400:]]) > 0.97
    assert all(r.kept for r in toxicity.score_toxicity(odd, model).collect())
    none = toxicity.fit_from_labels(empty, known)
    assert none.features == [] and toxicity.score_toxicity(empty, none).count() == 0


def test_quality_without_labels(spark, odd, empty):
    def text(i):
        words = prose(i, 60).split()
        return [" ".join(words) + ".", " ".join(w + "$$$" for w in words), " ".join(w for w in words for _ in "123456"),
                " ".join(words) + "!", " ".join(words).capitalize()][i % 5]

    frame = docs(spark, [(i, text(i), "a") for i in range(500)])
    got = {r.doc_id: r.kept for r in score_quality(frame).collect()}
    assert np.mean([got[i] == (i % 5 not in (1, 2)) for i in got]) > 0.97
    assert score_quality(odd).count() == odd.count() and score_quality(empty).count() == 0


def test_license_notices(spark, odd, empty):
    assert align("x a b y c".split(), "a b c".split()) == [(1, 0), (2, 1), (4, 2)]
    frame = docs(spark, [
        (1, "Some text. Licensed under the Apache License, Version 2.0. More. Released under the MIT License", "a"),
        (2, "licensed under the old apache license version 2.0", "a"), (3, "the license of a driver", "a"),
        (4, "Licensed under CC BY-NC 4.0.", "a")])
    got = sorted((r.doc_id, r.license, r.first_word) for r in find_notices(frame).collect())
    assert got == [(1, "Apache-2.0", 2), (1, "MIT", 11), (2, "Apache-2.0", 0), (4, "CC-BY-NC-4.0", 0)]
    assert find_notices(odd).count() == 0 and find_notices(empty).count() == 0


def test_every_kind_of_notice_is_found(spark):
    kinds = {
        "All rights reserved.": ["rights-reserved"], "Copyright (c) 2021 Acme": ["copyright"],
        "© 2020 Acme. All rights reserved.": ["copyright", "rights-reserved"],
        "the copyright law of 1976": [], "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: EUPL-1.2": ["SPDX-other"],
        "Distributed under the Mozilla Public License 2.0": ["MPL-2.0"], "Released under CC0 1.0": ["CC0-1.0"],
        "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted": ["ISC-text"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Released under the MIT License.": ["MIT"],
        "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"]}
    found = find_notices(docs(spark, [(i, f"Some text.\n{t}", "a") for i, t in enumerate(kinds)])).collect()
    for i, (text, names) in enumerate(kinds.items()):
        assert sorted(r.license for r in found if r.doc_id == i) == names, text


def test_sibling_licences_are_told_apart():
    finder = NoticeFinder(NOTICES)
    for text, names in {
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"], "Licensed under CC BY 3.0": ["CC-BY-3.0"],
        "Licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License": ["GPL"],
        "This work is licensed under the GNU Affero General Public License, version 3": ["AGPL-3.0"],
        "under the GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "This library is licensed under the GNU General Public License (GPL) version 3": ["GPL-3.0"],
        "Licensed under the Apache License, Version 1.1": ["Apache-1.1"],
        "Licensed under the Apache License, Version 2": ["Apache-2.0"],
        "Licensed under the Academic Free License, Version 2.0": [], "Released under the ISC License": ["ISC"],
        "Licensed under the MIT License or the Apache License, Version 2.0": ["MIT", "Apache-2.0"],
    }.items():
        assert [hit[0] for hit in finder.find(text)] == names, text


def test_replies_are_linked_through_their_quotes(spark):
    frame = spark.createDataFrame([
        (1, "Shall we meet?\nOn Monday perhaps."), (2, "Yes.\n> Shall we  meet?\n> On Monday perhaps."),
        (3, "Good.\n> Yes.\n>> Shall we meet?\n>> On Monday perhaps."), (4, "Noon?\n> On Monday perhaps."),
        (5, "Unrelated"), (6, None), (7, "> a quote of nobody"), (None, "Yes."),
    ], "message_id long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.body) for r in link_replies(frame).collect()}
    assert got[2] == (1, 1, 1, "Yes.") and got[3] == (2, 1, 2, "Good.") and got[4] == (1, 1, 1, "Noon?")
    assert got[5] == (None, 5, 0, "Unrelated") and got[6] == (None, 6, 0, "") and got[7][:3] == (None, 7, 0)
    assert got[None][:3] == (None, None, None) and link_replies(frame.where("false")).count() == 0


def test_replies_to_blank_and_missing_messages_stay_in_their_conversation(spark):
    # Made-up messages: 2 is blank, and the messages between 1 and 4 and between 0 and 5 are missing.
    frame = spark.createDataFrame([
        (0, "Who has the key?"), (1, "Shall we meet?"), (2, "\n> Shall we meet?"), (3, "Hello?\n> \n> > Shall we meet?"),
        (4, "Noon.\n> Lost words.\n> > Shall we meet?"), (5, "Fine.\n> > > Who has the key?"),
        (6, "Bye.\n> Fine.\n> > > > Who has the key?"),
    ], "message_id long, text string")
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth) for r in link_replies(frame).collect()}
    assert got == {0: (None, 0, 0), 1: (None, 1, 0), 2: (1, 1, 1), 3: (2, 1, 2), 4: (1, 1, 2), 5: (0, 0, 3), 6: (5, 0, 4)}
