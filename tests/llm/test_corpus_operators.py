"""Each corpus operator against a plain statement of its result, on small rows made up here."""

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxframe.llm import (
    decontaminate,
    mixing,
    neardup,
    pagetext,
    pseudonyms,
    quality,
    repeats,
    suffixes,
    tokencount,
    tokenstore,
    urlfilter,
    wordencoder,
)

SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with added columns


def invented(seed=5, n=60):
    """Made-up documents: random words, copies, near copies, NULL, empty, short and repeated rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    sentence = lambda: " ".join(rng.choices(words, k=10)) + "."
    texts = [" ".join(sentence() for _ in range(rng.randint(6, 20))) for _ in range(n)]
    texts += [texts[0], texts[0], texts[1] + " and more", texts[2].upper(), None, "", " \n ", "one two", "x" * 5000]
    texts += [texts[3][:300] + "\n" + texts[4][-400:], "a a a " * 100]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "own") for i, t in enumerate(texts)]
    return rows + [rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_two_stage_order_equals_plain_sort():
    rng = random.Random(1)
    for _ in range(100):
        raw = bytes(rng.choices(b"ab\x00\xff", k=rng.randint(1, 60)))
        got = suffixes.suffix_array(np.frombuffer(raw, np.uint8), 100).tolist()
        assert got == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_copies_are_not_sorted_again(monkeypatch):
    sizes, sort = [], np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: (sizes.append(len(keys[0])), sort(keys))[1])
    text = bytes(random.Random(2).choices(range(97, 123), k=1000))
    raw = (text + b"0" + text + b"1") * 5
    got = suffixes.suffix_array(np.frombuffer(raw, np.uint8), 200)
    assert len({raw[i : i + 200] for i in got.tolist()}) == 1 + sum(raw[a : a + 200] != raw[b : b + 200] for a, b in zip(got, got[1:]))
    assert sum(sizes) < len(raw)


def test_repeated_strings(docs, none, tmp_path):
    rows = [(i, (t or "").encode()) for i, t, *_ in invented()]
    seen = collections.Counter(t[a : a + 200] for _, t in rows for a in range(len(t) - 199))
    want = []
    for i, t in rows:
        gone = {b for a in range(len(t) - 199) if seen[t[a : a + 200]] > 1 for b in range(a, a + 200)}
        want.append((i, len(t), len(gone), bytes(c for b, c in enumerate(t) if b not in gone)))
    got = repeats.without_repeats(docs, f"{tmp_path}/a").collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)
    assert repeats.without_repeats(none, f"{tmp_path}/b").count() == 0


def test_near_duplicates_equal_brute_force(docs, none, tmp_path):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[a : a + 5]) for a in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in invented()}
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    got = neardup.near_duplicates(docs, f"{tmp_path}/a").collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (i, len(sets[i]), root[i]) for i, *_ in invented()
    )
    left = neardup.keep_distinct(docs, f"{tmp_path}/b")
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in root if root[i] == i)
    assert left.columns == docs.columns
    assert neardup.near_duplicates(none, f"{tmp_path}/c").count() == 0


def test_near_copies_split_over_cells(spark, tmp_path):
    rng = random.Random(3)
    base = [f"w{rng.random()}" for _ in range(200)]
    rows = []
    for i in range(40):
        words = list(base)
        words[i * 5] = "changed"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = neardup.near_duplicates(docs, f"{tmp_path}/a", cell_docs=7, cell_shingles=1500).collect()
    assert {r.component_id for r in got} == {0}


def test_pipeline_drops_near_copies_from_a_similarity_of_80_percent(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    rows = [(1, " ".join(words)), (2, " ".join(words[:-10] + [f"x{i}" for i in range(10)])), (3, " ".join(words[:-12] + [f"y{i}" for i in range(12)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # 90 and 88 of 110 and 112 are shared
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").orderBy("doc_id").collect()] == [1, 3]
    for percent in (80, 85):
        hashes = neardup.band_rows(percent / 100, 1e-4)
        assert (1 - (percent / 100) ** hashes) ** (neardup.HASHES // hashes) <= 1e-4


def test_benchmark_passages(spark, docs, none):
    texts = [t for _, t, *_ in invented()]
    items = [(1, " ".join(texts[6].split()[5:30])), (2, "One, TWO"), (3, None), (4, "?!"), (None, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for chars in (10, 10**9):  # one pass an item, and all in one
        got = {r.doc_id: r for r in decontaminate.contamination(docs, benchmark, pass_chars=chars).collect()}
        assert (got[6].n_hit, got[6].n_items) == (25, 1)
        assert (got[7].n_hit, got[7].n_items) == (got[7].n_words, 0)
        assert next(r.n_hit for r in got.values() if r.text == "one two") == 2
        assert not got[8].contaminated
    assert decontaminate.keep_uncontaminated(docs, benchmark).columns == docs.columns
    assert decontaminate.contamination(none, benchmark).count() == 0
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_counts_and_votes(spark, docs, none, tmp_path):
    got = {r.doc_id: r for r in quality.judged(docs, f"{tmp_path}/a").collect()}
    for i, text, *_ in invented():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        again = {a + k for a in range(len(words) - 2) if windows[tuple(words[a : a + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    junk = [(1000 + i, "### $$$ word*** " * 3 + invented(i)[0][1].replace(" ", "### "), None, None) for i in range(20)]
    both = docs.union(spark.createDataFrame(junk, SCHEMA))
    kept = {r.doc_id for r in quality.keep_sound(both, f"{tmp_path}/b").collect()}
    assert set(range(60)) <= kept and max(kept) < 1000
    assert quality.keep_sound(none, f"{tmp_path}/c").count() == 0


def test_mix_comes_near_its_targets(docs, none):
    got = mixing.mix_sizes(docs).collect()
    assert len(got) == len(invented()) and all(0 <= r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sizes(docs.repartition(7)).collect()))
    assert mixing.mix_sizes(none).count() == 0 and mixing.mix(docs).columns == docs.columns


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(50):
        votes, seats = [rng.randint(1, 500) for _ in range(6)], rng.randint(0, 40)
        quotients = sorted(((v / (2 * k + 1), -i) for i, v in enumerate(votes) for k in range(seats)), reverse=True)
        want = collections.Counter(-i for _, i in quotients[:seats])
        got = mixing.sainte_lague(np.array(votes), seats)
        assert got.sum() == seats
        assert sorted(votes[i] / (2 * want[i] + 1) for i in range(6)) == pytest.approx(
            sorted(v / (2 * g + 1) for v, g in zip(votes, got))
        )


def test_token_counts_equal_the_library(docs, none):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for r in tokencount.with_token_counts(docs, path).collect():
        assert r.n_tokens == len(library.encode(r.text or ""))
    count = tokencount.Counter(tokencount.merge_rules(open(path, "rb").read()))
    for text in ("a  b ", " ", "\n\n a", "▁x", "日本 🎉", "<s> </s>", "\r\n\tx();", "\x00"):
        assert count(text) == len(library.encode(text)), text
    assert tokencount.with_token_counts(none, path).count() == 0


def test_token_files_round_trip(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    tokenstore.write_store(docs, f"{tmp_path}/a", path, end_id=2, docs_per_shard=20, block_bytes=2000)
    got, start = sorted(tokenstore.store_summary(spark, f"{tmp_path}/a").collect(), key=lambda r: (r.doc_id, r.start)), 0
    for r, (i, text, *_) in zip(got, sorted(invented(), key=lambda r: r[0]), strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    one = tokenstore.read_documents(spark, f"{tmp_path}/a", [7]).first()
    assert one.ids == [*library.encode(invented()[7][1], add_special_tokens=False).ids, 2]
    tokenstore.write_store(none, f"{tmp_path}/b", path)
    assert tokenstore.store_summary(spark, f"{tmp_path}/b").count() == 0


def test_encoder_keeps_words_that_come_back():
    encoder, learned = wordencoder.WordEncoder(open(tokenizer("word_bpe_49k.json")).read()), []

    def learn(words):
        learned.extend(words)
        encoder.memo.update(dict.fromkeys(words, b"\0\0"))

    encoder._learn = learn
    words = ["".join(w) for w in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=4)][:240_000]
    halves = [" ".join(words[:120_000]), " ".join(words[120_000:])]
    for text in halves * 2:
        list(encoder.encode([text]))
    assert len(learned) == len(words)


def test_dictionary_sample_spreads_over_the_table(spark):
    docs = spark.range(0, 4000, 1, 8).selectExpr("id as doc_id", "concat(id, repeat(' x', 15000)) as text")
    texts = tokenstore._sample(docs, 100)
    quarters = collections.Counter(int(t.split()[0]) // 1000 for t in texts)
    assert len(texts) == 100 and min(quarters[i] for i in range(4)) >= 10
    assert min(map(len, texts)) > 30_000


def test_pseudonyms_keep_format_and_links(spark, none):
    # All personal data below is invented for this test.
    texts = ["card 4539148803436467 on 2021-03-04, ann.b@mail.example", "again 4539 1488 0343 6467!", None, "", "no 2021-13-45, order 4539148803436468"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d, e = [r.text for r in pseudonyms.pseudonymised(docs, "key").orderBy("doc_id").collect()]
    card = re.search(r"\d{16}", a)[0]
    assert card != "4539148803436467" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert re.search(r"again (.*)!", b)[1].replace(" ", "") == card and "ann.b@" not in a
    assert (c, d, e) == (None, "", "no 2021-13-45, order 4539148803436468")
    shuffled = {pseudonyms.permuted(i, 7, 11, b"k", "t") for i in range(77)}
    assert shuffled == set(range(77))
    assert pseudonyms.pseudonymised(none, "key").count() == 0


def test_numbers_next_to_other_groups_are_replaced():
    # All personal data below is invented for this test.
    card, account = "4539 1488 0343 6467", "AT61 1904 3002 3457 3201"
    for text, number, kind in [
        (f"{card} 12/27", card, "card"),
        (f"12 {card}", card, "card"),
        (f"01 {card} 12", card, "card"),
        (f"{account} BIC OPSKATWW", account, "iban"),
        ("call 0049 151 2345 6789 now", "0049 151 2345 6789", "phone"),
        ("call +49 151 2345 6789 2021", "+49 151 2345 6789", "phone"),
        ("id 12345 123-45-6789", "123-45-6789", "ssn"),
        ("call 030.123.456.78", "030.123.456.78", "phone"),
        ("1234567890 192.168.0.1", "192.168.0.1", "ip"),
    ]:
        before, after = text.split(number)
        got, counts = pseudonyms.replaced(text, b"key")
        assert got.startswith(before) and got.endswith(after) and len(counts) == 1 and counts[kind] == 1, (text, got)
        new = got[len(before) : len(got) - len(after)]
        assert new != number and pseudonyms.pseudonym(kind, new, b"key"), (text, got)
    for text in ("order 4539 1488 0343 6468", "order 4539 1488 0343 6468 12/27", "AT61 1904 3002 3457 3202", "0000-00-00", "300.1.22.333"):
        assert pseudonyms.replaced(text, b"key") == (text, {})


def test_url_rules_and_host_list(spark, tmp_path):
    urls = ["http://A.Example.ORG/en/12?x", "http://b.com/de/", "http://b.com", None, "b.com/de/", "https://casino.net/", "x://y.org"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = {"org/": "allow", "example.org/en/1": "block", "com/de/": "block"}
    want = [("example.org/en/1", "block"), ("com/de/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "block"), (None, "allow")]
    for limit in (1, 1 << 20):  # by join, and by cascade
        got = urlfilter.judge_urls(pages, rules, f"{tmp_path}/{limit}", max_bytes=limit).orderBy("page_id").collect()
        assert [(r.rule, r.verdict) for r in got] == want
    assert urlfilter.judge_urls(pages.limit(0), rules, f"{tmp_path}/0").count() == 0


def test_own_columns_survive_clashes_with_intermediate_names(spark, tmp_path):
    names = ["other_id", "text_digest", "mixed_id", "mixed_copies", "matches_found", "quality_stats", "page_host", "HOST_TEXTS", "judged", "keys_asked"]
    text = " ".join(f"word{i}" for i in range(60)) + "."
    one = spark.createDataFrame([(1, text, "s", "http://a.org/x", "<p>x")], "doc_id long, text string, source string, url string, html string")
    docs = one.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    benchmark = spark.createDataFrame([(1, "nothing of it")], "item_id long, text string")
    for done in (
        neardup.keep_distinct(docs, f"{tmp_path}/a"),
        mixing.mix(docs),
        decontaminate.keep_uncontaminated(docs, benchmark),
        decontaminate.contamination(docs, benchmark),
        quality.keep_sound(docs, f"{tmp_path}/b"),
        pagetext.main_texts(docs, f"{tmp_path}/c"),
        urlfilter.judge_urls(docs, {"org/": "allow"}, f"{tmp_path}/d"),
    ):
        row = done.first()
        assert [row[n] for n in names] == list(range(len(names)))


def test_cascade_equals_its_list(spark, tmp_path):
    keys = spark.range(20_000).select(urlfilter.hash_pair(F.col("id").cast("string")).alias("k"), (F.col("id") % 7 == 0).alias("listed"))
    keys = keys.select("k.x", "k.y", "listed").repartition(5)
    cascade = urlfilter.build_cascade(keys, f"{tmp_path}/a")
    x, y, listed = (np.array(c) for c in zip(*keys.collect()))
    assert len(cascade.levels) > 1 and (cascade.listed(x, y) == listed).all()


def test_plain_numbers_are_no_phone_numbers():
    for text in ("price 1200 3400 EUR", "2020 2021 2022", "rows 10 200 3000", "112-555-0100"):
        assert pseudonyms.replaced(text, b"key") == (text, {})
    for text in ("212-555-0100", "+1 (212) 555-0100", "(212) 555-0100", "0151 234 5678"):  # invented
        assert pseudonyms.replaced(text, b"key")[1] == {"phone": 1}, text


def test_labels_of_an_article_stay_and_comments_go():
    rows = "<table><tr><td>Price<td>{0} EUR<tr><td>Weight<td>{0} kg</table><ul><li>Salt<li>Spice {0}</ul>"
    for html in ("<article><p>Article {0}" + rows + "</article>", "<div><p>Article {0}" + rows.split("<ul>")[0] + "</div>"):
        pages = [pagetext.blocks(html.format(i)) for i in range(3000)]
        wrapper = pagetext.page_wrapper(pages[0])
        for page in pages[1:]:
            wrapper = pagetext.both(wrapper, pagetext.page_wrapper(page))
        known = set(pagetext.host_texts(wrapper))
        assert pagetext.article(pages[7], known).startswith("Article 7\nPrice\n7 EUR\nWeight\n7 kg")
    for mark in ("comment-body", "comments-wrapper", "reader-comments", "related-articles", "nav-wrapper", "sidebar-content"):
        assert [t for p, t, _ in pagetext.blocks(f"<p>A<div class='{mark}'><p>B</div>") if "!" not in p] == ["A"], mark
    page = "<article class='post sidebar-right'><p>A</article><article class=comment><p>B</article>"
    assert [t for p, t, _ in pagetext.blocks(page) if "!" not in p] == ["A"]


def test_page_text(spark, tmp_path):
    # An invented page with everything that isn't the article.
    page = (
        "<html><head><title>t</title></head><body><header>Site</header><div class='cookie-notice'>Cookies</div><div class=text>"
        "<h1>A &amp; b</h1><p>{} and some <b>bo</b>ld text<p>Second\n line<script>x('</p>')</script></div>"
        "<form><p>Mail<input></form><section id=comments><p>Nice</section><footer>f</footer>"
    )
    rows = [(1, "http://a.x/1", page.format("one")), (2, "http://a.x/2", page.format("two")), (3, None, None), (4, "u", "")]
    rows.append((5, "http://b.x", "<nav>n</nav><article><header><h1>T</h1></header><p>x<br>y</article>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [r.text for r in pagetext.main_texts(pages, f"{tmp_path}/a").orderBy("page_id").collect()]
    assert got == ["A & b\none and some bold text\nSecond line", "A & b\ntwo and some bold text\nSecond line", "", "", "T\nx y"]
    assert pagetext.main_texts(pages.limit(0), f"{tmp_path}/b").count() == 0


def test_only_whole_names_mark_text_as_outside():
    page = (
        "<article><h2 id='related-work'>A</h2><h2 id='search'>B</h2><section id='social-history'><p>C</p></section>"
        "<div class='post cookie-notice'>D</div><div id=sidebar-left>E</div><div data-id='comments'>F</div></article>"
    )
    assert [text for path, text, _ in pagetext.blocks(page) if "!" not in path] == ["A", "B", "C", "F"]


def test_wrapper_tells_host_texts_from_articles():
    menu = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"
    plain = menu + "<div><h1>Title {0}</h1><section><p>Some long text of page {0}</section><ol><li><a href=x>Source {0}</a></ol></div><div>Hint</div>"
    marked = menu + "<article><p>Article {0} with text<p>Please register</article><div>Other {0}</div>"
    pages = [pagetext.blocks(p.format(i)) for i in range(4) for p in (plain, marked)]
    wrapper = pagetext.page_wrapper(pages[0])
    for page in pages[1:]:
        wrapper = pagetext.both(wrapper, pagetext.page_wrapper(page))
    known = set(pagetext.host_texts(wrapper))
    assert pagetext.article(pages[0], known) == "Title 0\nSome long text of page 0\nSource 0"
    assert pagetext.article(pages[1], known) == "Article 0 with text"
    copies = pagetext.page_wrapper(pages[0])
    for _ in range(3):
        copies = pagetext.both(copies, pagetext.page_wrapper(pages[0]))
    assert "Some long text of page 0" in pagetext.article(pages[0], set(pagetext.host_texts(copies)))
