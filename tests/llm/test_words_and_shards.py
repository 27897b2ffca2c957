"""Phrases, aligned tokenizers and shards against plain-Python versions, odd rows included.

All texts here are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from skyroute.llm.alignment import align_tokenizers
from skyroute.llm.phrases import Summary, mine_phrases
from skyroute.llm.sharding import difference, shard_documents
from skyroute.llm.token_counts import read_vocabulary, vocabulary_path

# Besides the documents' own columns, some whose names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, k string, t string, n long, slice string, size string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", "y", 3, "z", "s") for i, t, lang in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["New", "york", "City", "the", "of", "a", "sea", "Été", "x", "ÉTÉ", "中文", "zz"]
    ends = [" ", " ", "  ", "\t", ". ", ", ", "\n", "! ", " "]
    made = [(i, "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(1, 60))), rng.choice("ab"))
            for i in range(120)]
    return made + [(1000, None, "a"), (1001, "", None), (1002, " \n ", None), (None, "new york city " * 30, None),
                   (None, None, None), (1003, "x" * 5_000, "a"), (1004, "new york " * 3_000, "b"),
                   (1005, "tail <|endoftext|> ▁ <0x41> \x00", "a"), *[(1006, "same text here", "a")] * 40]


def all_phrases(rows, top):
    """Every phrase counted in one table, then scored by whole-number arithmetic."""
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            longer = max((f[p] for p in f if len(p) == 3 and phrase in (p[:2], p[1:])), default=0) \
                if len(phrase) == 2 and a >= 10 else 0
            if len(phrase) > 1 and a >= 10 and 100 * longer < 50 * a:
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                   for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(result)


def test_phrases_equal_a_full_count(spark, rows):
    frame = docs(spark, rows)
    for top, part_bytes in ((2_000, 1 << 24), (7, 10_000)):
        got = sorted(map(tuple, mine_phrases(frame, top=top, part_bytes=part_bytes).collect()))
        assert got == all_phrases(rows, top) and len(got) > 7
    assert mine_phrases(frame.where("false")).count() == 0


def test_summaries_keep_every_frequent_name():
    rng = np.random.default_rng(3)
    stream = np.concatenate([rng.integers(0, 5_000, 20_000), np.repeat([7_001, 7_002], 30)]).astype(np.uint32)
    rng.shuffle(stream)
    summary = Summary(len(stream) // 30 + 1)
    for chunk in np.array_split(stream, 40):
        names, counts = np.unique(chunk, return_counts=True)
        summary.merge(names, counts)
    assert len(summary.names) <= summary.capacity and 0 < summary.error < 30
    true = Counter(stream.tolist())
    held = dict(zip(summary.names.tolist(), summary.counts.tolist()))
    assert all(true[n] - summary.error <= held.get(n, 0) <= true[n] for n in true)


def test_scores_of_huge_counts_are_exact(spark):
    row = spark.sql("""select cast(a * a * 1000000 div (l * r) as long) from values
        (cast(900000000000001 as decimal(15)), cast(900000000000007 as decimal(15)),
         cast(900000000000011 as decimal(15))) as t(a, l, r)""").first()
    assert row[0] == 10**6 * 900000000000001**2 // (900000000000007 * 900000000000011)


def aligned_by_hand(rows):
    import sentencepiece
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(vocabulary_path())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    found, links = [], Counter()
    for _, text, _ in rows:
        spaced = (" " + text).encode() if text else b""
        encoded = a.encode(" " + text, add_special_tokens=False) if text else None
        pieces = b.encode(text) if text else []
        names = [b.id_to_piece(i) for i in pieces]
        spelled = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(pieces, names)]
        if not text or b"".join(spelled) != spaced:
            found.append((0, 0, [], ""))
            continue
        end, ends_a = 0, {}
        for at, token in enumerate(encoded.tokens):
            end += len(token)  # a byte-level token has one character for each byte
            ends_a[end] = at
        end, last, joined, groups = 0, (0, 0), [], []
        for at, s in enumerate(spelled):
            end += len(s)
            if end in ends_a:
                joined.append((encoded.ids[ends_a[end]], pieces[at]))
                groups.append(",".join(map(str, encoded.ids[last[0]:ends_a[end] + 1])) + "|"
                              + ",".join(map(str, pieces[last[1]:at + 1])))
                last = ends_a[end] + 1, at + 1
        links.update(joined)
        found.append((len(encoded.ids), len(pieces), joined, ";".join(groups)))
    highest = Counter()
    for (_, piece), n in links.items():
        highest[piece] = max(highest[piece], n)
    return [(na, nb, len(j), len(j), sum(links[p] == highest[p[1]] for p in j), sum(links[p] for p in j), g)
            for na, nb, j, g in found]


def test_aligned_tokens_equal_the_libraries(spark, rows):
    vocabulary, model = (read_vocabulary(vocabulary_path(n)) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    frame = docs(spark, rows)
    got = [tuple(r)[1:] for r in align_tokenizers(frame, vocabulary, model).collect()]
    assert sorted(got) == sorted(aligned_by_hand(rows))
    assert align_tokenizers(frame.where("false"), vocabulary, model).count() == 0


def test_differencing_balances_better_than_filling_the_emptiest():
    assert difference([], 3) == [] and sorted(difference([5, 5, 5], 3)) == [0, 1, 2]
    rng = random.Random(1)
    sizes = [rng.randint(1, 10_000) for _ in range(400)]
    sums, filled = Counter(), [0] * 24
    for size, shard in zip(sizes, difference(sizes, 24)):
        sums[shard] += size
    for size in sorted(sizes, reverse=True):
        filled[filled.index(min(filled))] += size
    assert sum(sums.values()) == sum(sizes) and len(sums) == 24
    assert max(sums.values()) - min(sums.values()) < max(filled) - min(filled)


def test_shards_are_equal_in_bytes_and_keep_equal_texts_together(spark, rows):
    frame = docs(spark, [r for r in rows if r[0] not in (1003, 1004)])
    for grains in (1_000, 5):  # nearly every group on its own, and most of them bundled
        got = shard_documents(frame, shards=4, grains=grains).collect()
        home, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
        for r in got:
            home[r.text_crc32].add(r.shard)
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert all(len(shards) == 1 for shards in home.values())
        assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values())
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        expected = Counter((r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode()))
                           for r in frame.collect())
        assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == expected
    again = shard_documents(frame.repartition(7), shards=4, grains=5).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert shard_documents(frame.where("false")).count() == 0


def test_a_group_larger_than_a_shard_stays_whole(spark):
    frame = docs(spark, [(i, "copied text" if i % 2 else f"text {i:05}", "a") for i in range(600)])
    got = shard_documents(frame, shards=4).collect()
    assert len({r.shard for r in got if r.doc_id % 2}) == 1 and len({r.shard for r in got}) == 4
