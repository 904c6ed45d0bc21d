"""Collocations, the filter report and byte-level tokens against plain statements of their results.

All rows are made up here.
"""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
import tiktoken

from wxframe.llm import bytebpe, filteraudit, phrases

SCHEMA = "doc_id long, lang string, text string, n string, size string, part string"  # the last three clash


def rows(texts, langs=("en", "de", None)):
    made = [(i, langs[i % len(langs)], t, "own", "own", "own") for i, t in enumerate(texts)]
    return made + [made[0], made[-1]] if made else made  # repeated rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["New", "york", "CITY", "of", "the", "é", "a\tb", "x1", "$5", "ß漢"] + [f"w{i}" for i in range(40)]
    weights = [9, 9, 8, 20, 30, 5, 3, 3, 2, 2] + [1] * 40
    made = []
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 12)):
            run = rng.choices(words, weights, k=rng.randint(1, 14))
            at = rng.randint(0, len(run))
            run[at:at] = rng.choice([["new", "york", "city", "hall", "steps"], ["hot", "dog"], []])
            parts.append(" ".join(run) + rng.choice(". , ; \n \r \x0b ! ... | :".split(" ")))
        made.append(" ".join(parts))
    return made + [made[0], made[0], made[1], None, "", " \n ", "word", "A" * 200, "tick tock " * 20_000]


def expected_collocations(docs, least, top):
    counts, totals = Counter(), Counter()
    for _, lang, text, *_ in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    good = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inner = {}
    for p, a in good.items():
        for i in range(1, len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) - 1:
                    key = (p[0], *p[i:j])
                    inner[key] = max(inner.get(key, 0), a)
    found = {}
    for (lang, *words), a in good.items():
        if inner.get((lang, *words), 0) >= a:
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    result = set()
    for lang, lines in found.items():
        for rank, (score, a, phrase, l, r) in enumerate(sorted(lines)[:top], 1):
            result.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return result


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_collocations_equal_a_full_count(spark, texts, tmp_path, share):
    docs = rows(texts)
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    counts = phrases.frequent_phrases(table, f"{tmp_path}/c", least=12, share=share)
    got = phrases.collocations(counts, least=12, top=50).collect()
    assert len(got) == len({tuple(r) for r in got}) > 60
    assert {tuple(r) for r in got} == expected_collocations(docs, 12, 50)
    assert len(os.listdir(f"{tmp_path}/c")) == (1 if share == 1 else 2)


def test_scores_are_exact_beyond_64_bits(spark):
    made = [("en", 0, "", 9_000_000_000_001), ("en", 1, "a", 3_000_000_007), ("en", 1, "b", 3_000_000_019), ("en", 2, "a b", 2_999_999_999)]
    got = phrases.collocations(spark.createDataFrame(made, "lang string, size int, phrase string, n long")).first()
    assert got.score == 1000 * 2_999_999_999 * 9_000_000_000_001 // (3_000_000_007 * 3_000_000_019)


def test_runs_of_words_add_up(spark, texts):
    table = spark.createDataFrame(rows(texts), SCHEMA).coalesce(1)
    anything = np.full(1 << 24, 255, np.uint8)
    some = {tuple(r) for r in phrases.count_phrases(table, anything, run=500).collect()}
    assert some == {tuple(r) for r in phrases.count_phrases(table, anything).collect()}
    assert list(phrases._blocks(b"ab.cd.ef", 2)) == [b"ab.", b"cd.", b"ef"]


def expected_audit(docs, labels):
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    first = {}
    for i, _, text, *_ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, lang, text, *_ in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        fails.append((lang or "", i, {f for f, failing in failed.items() if failing}))
    result = {}
    shapley = Counter()
    for part in {p for p, _, _ in fails}:
        for order in permutations("ABCDE"):
            left = [(i, f) for p, i, f in fails if p == part]
            for step, own in enumerate(order, 1):
                removed = [i for i, f in left if own in f]
                left = [(i, f) for i, f in left if own not in f]
                all_failing = [f for p, _, f in fails if p == part and own in f]
                shapley[part, own] += len(removed)
                result[part, "".join(order), step] = [
                    len(left), len(removed), len(all_failing) - len(removed), sum(f == {own} for f in all_failing),
                    sum(i in good for i in removed), sum(i in toxic for i in removed),
                ]
    return {(p, o, s, *v, shapley[p, o[s - 1]]) for (p, o, s), v in result.items()}


def test_filter_report_equals_running_every_order(spark, texts, tmp_path):
    docs = rows(texts * 3)
    labels = [(i, int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 300, 2)] + [(4, 1, None), (6, None, 1), (None, 1, 1)]
    table = spark.createDataFrame(docs, SCHEMA).repartition(3)
    report = filteraudit.filter_audit(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), str(tmp_path))
    got = report.collect()
    assert len(got) == 3 * 120 * 5
    assert {tuple(r) for r in got} == expected_audit(docs, labels)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    found = bytebpe.read_ranks(open(ranks, "rb").read())
    return tiktoken.Encoding("own", pat_str=bytebpe.SPLIT_PATTERN, mergeable_ranks=found, special_tokens={})


def test_byte_tokens_equal_the_library(spark, texts, ranks, library):
    rng = random.Random(8)
    odd = ["".join(rng.choices("aabbe thé'sé漢1\x1c\x85　\r\n", k=rng.randint(0, 80))) for _ in range(300)]
    docs = rows([*texts, *odd, "<|endoftext|>", "a" * 50_000, " " * 9999 + "x"])
    got = bytebpe.round_trip_digests(spark.createDataFrame(docs, SCHEMA).repartition(3), ranks).collect()
    digest = lambda raw: hashlib.sha256(raw).hexdigest()
    expected = []
    for i, _, text, *_ in docs:
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_ids_decode_to_bytes(spark, ranks, library):
    cut = library.encode_ordinary("漢字")[:1]
    table = spark.createDataFrame([(cut,), ([],), (None,)], "token_ids array<int>")
    got = [bytes(r.decoded) for r in bytebpe.with_decoded_bytes(table, ranks).collect()]
    assert got == [library.decode_bytes(cut), b"", b""]


def test_empty_tables(spark, ranks, tmp_path):
    none = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(phrases.frequent_phrases(none, f"{tmp_path}/c")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.filter_audit(none, labels, f"{tmp_path}/f").count() == 0
    assert bytebpe.round_trip_digests(none, ranks).count() == 0
