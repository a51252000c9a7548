"""Text operators on small tables that the tests build, odd rows included."""

import hashlib
import os
import re
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from typica.llm import components, htmltext, imatch, langid, packing, pieces, quality, simhash, tokenstore, toxicity, warc
from typica.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, bits string"
# Invented sentences; null, empty, repeated and very long texts, and columns whose names operators use too.
LINES = ["The river rose over the old stone bridge at night.", "Die Katze schläft auf dem warmen Dach des Hauses.", "Read more on our site!"]
TEXTS = [None, "", " \n ", "12 34", LINES[0], LINES[0], "\n".join(LINES), " ".join(LINES) * 3000, "one two", "a b c a b c a b c"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", 1, 2, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_components_equal_union_find(spark):
    links = [(int(a), int(b)) for a, b in np.random.default_rng(3).integers(0, 300, (220, 2))] + [(i, i + 1) for i in range(400, 440)]
    root = {x: x for pair in links for x in pair}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {k: v for k, v in root.items() if any(k in p and p[0] != p[1] for p in links)}


@pytest.mark.parametrize("crowded", [256, 3])
def test_simhash_links_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    bits = {int(c) ^ sum(1 << int(b) for b in rng.integers(0, 63, k)) for c in rng.integers(-2**62, 2**62, 6) for k in (0, 1, 1, 2, 2, 3, 4) for _ in range(6)}
    links = spark.createDataFrame([(b,) for b in bits], "bits long")
    root = {b: b for b in bits}
    near = [(a, b) for a, b in combinations(bits, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    for _ in range(12):
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    found = dict(components.connected_components(simhash.links(links)).collect())
    assert {b: found.get(b, b) for b in bits} == root


def test_near_duplicates_of_odd_texts(docs, none):
    rows = by_id(simhash.near_duplicates(docs))
    assert [rows[i]["component_id"] for i in (0, 1, 2)] == [0, 0, 0] and rows[0]["fingerprint"] == "0" * 16
    assert rows[4]["component_id"] == rows[5]["component_id"] == 4
    assert rows[8]["fingerprint"] == f"{xxhash.xxh64_intdigest('one two', 42):016x}"
    assert simhash.near_duplicates(none).count() == 0


def test_quality_counts_equal_plain_python(docs, none):
    rows = by_id(quality.apply_rules(docs, "source"))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {j for at, w in enumerate(windows) if times[w] > 1 for j in (at, at + 1, at + 2)}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert rows[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert quality.apply_rules(none, "source").count() == 0


def test_boilerplate_lines_go_but_copied_articles_stay(spark):
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}" for i in range(676)]
    article = lambda i: "\n".join(" ".join(words[(i * 37 + k * 60 + j * 7) % 676] for j in range(40)) for k in range(3))
    rows = [(i, f"{article(i)}\nsubscribe to our letter", "a") for i in range(40)] + [(100 + i, article(99), "a") for i in range(60)]
    rows.append((200, "\n".join(["subscribe to our letter"]), "a"))
    got = by_id(quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, host string"), "host"))
    assert all(got[i]["clean_text"] == article(i) and got[i]["kept"] for i in range(40))
    assert all(got[100 + i]["kept"] for i in range(60)) and not got[200]["kept"]


@pytest.mark.parametrize("block_lines, own_lines", [(10, 3), (10, 1), (5, 8)])
def test_shared_blocks_go_but_edited_copies_stay(spark, block_lines, own_lines):
    # Invented words; a fifth of the host's documents share a block, and another fifth are copies of one article with a word changed.
    rng = np.random.default_rng(7)
    line = lambda: " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(12))
    block, article = [line() for _ in range(block_lines)], [line() for _ in range(20)]
    own = {i: [line() for _ in range(own_lines)] for i in range(800)}
    rows = [(i, "\n".join(own[i] + (block if i < 200 else [])), "a") for i in own]
    for i in range(1000, 1200):
        words = "\n".join(article).split(" ")
        words[rng.integers(len(words))] = line()[:6]
        rows.append((i, " ".join(words), "a"))
    got = by_id(quality.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, host string"), "host"))
    assert all(got[i]["clean_text"] == "\n".join(own[i]) for i in own)
    assert all(got[i]["clean_text"] == text for i, text, _ in rows if i >= 1000)


def test_languages(spark, docs, none):
    english = "the people of this town have always known that the water would come back"
    german = "die leute in dieser stadt haben immer gewusst dass das wasser wieder kommt"
    model = langid.fit(spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("x" * 30, None)], "text string, lang string"))
    rows = by_id(langid.identify(docs, model))
    assert [rows[i]["lang_pred"] for i in range(5)] == ["und"] * 4 + ["en"] and all(0 <= r["score"] <= 1 for r in rows.values())
    assert langid.identify(none, model).count() == 0 and by_id(langid.identify(docs, langid.fit(none)))[4]["lang_pred"] == "und"


def test_copies_count_once_in_a_language_sample(spark):
    # Invented texts; every one has more copies than the sample has rows.
    texts = [f"the {word} of this town came back" for word in ("people", "water", "winter", "baker")]
    model = langid.fit(spark.createDataFrame([(t, "en") for t in texts for _ in range(70)], "text string, lang string"))
    assert all(model.samples[0].count(t) == 1 for t in texts)


def test_token_store_and_packing(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    where = run_dir(spark, "test-ids")
    tokenstore.write_ids(docs, where, path, end_id=2)
    stored = sorted(tokenstore.read_ids(spark, where).collect())
    assert [r["start"] for r in stored] == np.cumsum([0] + [len(r["ids"]) for r in stored])[:-1].tolist()
    assert stored[0]["ids"] == [2] and all(r["ids"][-1] == 2 for r in stored)
    placed = packing.pack(packing.token_pieces(docs, path, 1, 256), 256).orderBy("sequence_id", "offset").collect()
    assert sum(r["length"] for r in placed) == sum(len(r["ids"]) for r in stored)
    filled = Counter()
    for r in placed:
        assert filled[r["sequence_id"]] == r["offset"]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256
    assert packing.pack(packing.token_pieces(none, path, 1, 256), 256).count() == 0
    with pytest.raises(Exception, match="can't be packed"):
        packing.pack(spark.createDataFrame([(0,)], "length int"), 8).collect()


PAGE = """<html><head><title>T</title></head><body><nav><ul><li><a href=x>Home</a></ul></nav><div class="ad banner">Buy!</div>
<div class="post post-{0}"><h1>Title &amp; more</h1><p>First   part of the <b>text</b>, {0}.<p>Second part<script>var a="</p>"</script>
<div class="comments"><p>I disagree with all of this and say so at some length.</div></div><aside>Related</aside><footer>(c)</footer>"""


def test_page_text(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i), "old") for i in range(5)] + [(5, None, None, ""), (6, "x", "", ""), (7, "https://a.example/z", "<p>Only a line", "")]
    got = {r["page_id"]: r["text"] for r in htmltext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got[3] == "Title & more\nFirst part of the text, 3.\nSecond part"
    assert got[5] == got[6] == "" and got[7] == "Only a line"


def test_page_text_holds_the_whole_article(spark):
    # Invented pages: a heading and a lead beside an inner container, sections of unequal size, and a page with little text on its host's usual path.
    body = "<p>" + "The long part of the article goes on. " * 9
    inner = "<body><main><article><h1><a href=x>Title</a></h1><p>Lead.</p><div class=content>{}</div><ul><li><a href=y>More like this</a></ul></article>" \
            "<article class=teaser><p>Another story.</article></main>".format(body)
    parts = f"<body><article><section class=intro><p>A short start.</section><section class=text>{body}</section><section class=end><p>The end.</section></article>"
    usual = f"<body><div class=page><div class=a>{body}</div></div>"
    rare = f"<body><div class=page><div class=a><p>{'Few words. ' * 12}</div><div class=b><p>{'Others here. ' * 12}</div><div class=c><p>{'And here too. ' * 12}</div></div>"
    rows = [(i, f"https://{host}.example/{i}", page) for i, (host, page) in enumerate([("a", inner)] * 3 + [("b", parts)] * 3 + [("c", usual)] * 5 + [("c", rare)])]
    got = {r["page_id"]: r["text"] for r in htmltext.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    long = " ".join(body[3:].split())
    assert got[0] == f"Title\nLead.\n{long}"
    assert got[3] == f"A short start.\n{long}\nThe end."
    assert got[6] == long and got[11].count("\n") == 2


def page_text(source):
    page = htmltext.Page(source)
    return page.text([page.best_path()])


# Invented markup around one long paragraph, and what belongs to the article beside it.
LONG = "<p>" + "The long part of the article goes on. " * 9
LAYOUTS = {
    f'<body><article class="post comments-open">{LONG}</article><footer>(c)</footer>': [],
    f'<body><div class="content no-sidebar">{LONG}</div>': [],
    f'<body><form action=x><div>{LONG}</div><input name=q></form>': [],
    f'<body><div class="sidebar-right"><article>{LONG}</article></div>': [],
    f'<article>{LONG}<p class="advert">Buy!<p>After it.<ul><li class=ad>Buy more!<li>An item.</ul><p class="cookie-notice">We use them.</p></article>':
        ["After it.", "An item."],
    f'<article>{LONG}<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</article>': ["So x=2 holds."],
    f'<article>{LONG}</article><div class=comments>{LONG * 4}</div>': [],
}


@pytest.mark.parametrize("source", LAYOUTS)
def test_page_layouts(source):
    assert page_text(source) == "\n".join([" ".join(LONG[3:].split()), *LAYOUTS[source]])


def test_a_paragraph_of_one_link_stays():
    assert page_text(f"<article><p><a href=x>All of it a link</a><div class=content>{LONG}</div></article>").startswith("All of it a link\n")


@pytest.mark.parametrize("source", ["<div>x" * 20000, "<a " * 50000, "<textarea>" * 20000, "<article>" * 20000, "<div>" * 9000 + "</p>" * 9000, "<!--" * 20000])
def test_broken_pages_take_no_longer_than_their_length(source):
    start = time.process_time()
    page_text(source)
    assert time.process_time() - start < 5


def test_unseen_scripts_match_no_language(spark):
    # Made-up Chinese: random pairs of 2000 characters.  Russian is in no sample.
    rng = np.random.default_rng(3)
    pairs = ["".join(map(chr, 0x4E00 + rng.integers(0, 2000, 2))) for _ in range(400)]
    chinese = lambda: "".join(pairs[i] for i in rng.integers(0, 400, 300))
    english = "the people of this town have always known that the water would come back"
    model = langid.fit(spark.createDataFrame([(chinese(), "zh") for _ in range(40)] + [(english, "en"), ("ja", "xx")], "text string, lang string"))
    counts, sizes = model.phrases([chinese(), "весною в час небывало жаркого заката в москве", english])
    rates = counts / sizes[:, None]
    assert model.languages == ["en", "xx", "zh"] and rates[0].argmin() == 2 and rates[0, 2] < 0.6 and rates[1].min() > 0.7 and rates[2, 0] < 0.1


def test_phrases_equal_plain_longest_matches():
    sample, text = "abracadabra", "abra cadxabrac"
    alphabet = langid.Alphabet([sample])
    model = langid.LanguageModel(["a"], [sample], [langid.phrase_table(alphabet.symbols(sample)[0])])
    phrases, now = 1, ""
    for c in text:
        now += c
        if now not in sample:
            phrases, now = phrases + 1, c if c in sample else ""
    assert model.phrases([text])[0][0, 0] == phrases


def test_stored_digests_equal_a_plain_encoding(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, where, start = Tokenizer.from_file(path), run_dir(spark, "test-digests"), 0
    tokenstore.write_ids(docs, where, path, end_id=2)
    rows = by_id(tokenstore.read_digests(spark, where))
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(rows[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    tokenstore.write_ids(none, f"{where}-none", path, end_id=2)
    assert tokenstore.read_digests(spark, f"{where}-none").count() == 0


def test_archives_and_index(spark):
    page = "<p>" + "same payload " * 20
    rows = [(3, "http://b.example/x y", page), (1, "http://www.a.example/?q=1", page), (2, None, None), (4, "http://a.example/", "é\r\n\r\nWARC/1.1\r\n"), (5, "http://c.example/", "é\r\n\r\nWARC/1.1\r\n")]
    where = run_dir(spark, "test-warc")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{where}/archives")
    warc.build_index(spark, f"{where}/archives", f"{where}/index")
    got = {r["page_id"]: r for r in warc.captures(spark, f"{where}/index").collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    for i, _, html in rows:
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    for i, url, html in rows:
        own = [r for r in warc.find(spark, f"{where}/index", url).collect() if r["page_id"] == i] if url else []
        assert not url or warc.read_payload(spark, own[0]) == (None if i == 3 else html.encode())
    assert warc.find(spark, f"{where}/index", "http://nowhere.example/").count() == 0


def test_toxicity_reads_disguised_words(spark, docs, none):
    # Invented documents around mild insults.
    plain = "we walked along the river number{} and talked about the weather"
    rows = [(f"{plain.format(chr(97 + i) * 2)} you {('idiot', 'moron')[i % 2]} {chr(97 + i)}", 1) for i in range(26)]
    rows += [(f"{plain.format(chr(97 + i % 26) + chr(97 + i // 26))} you friend {i}", 0) for i in range(260)] + [(None, 1), ("x", None)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table)
    for text in ("You 1d10t!", "what a m o r o n", "idiooooot", "m 0 r 0 n", "you i d 1 o t !!", "a m-0-r-0-n", "i  d  i  o  t", "y o u  i d i 0 t",
                 "1 d 1 0 t"):
        assert model.score(text) > 0.5, text
    assert model.score("") < 0.3 and model.score("we talked about the 3rd river") < 0.3
    assert model.score("1 0 1 0 7 | 4 | 5 - 1 + 3") < 0.3
    assert toxicity.score(docs, model).count() == len(TEXTS) and toxicity.score(none, model).count() == 0


def test_fingerprints_of_texts_and_edits(docs, none):
    rows = by_id(imatch.edited_likeness(docs))
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[4]["near_next"] == 1.0
    assert all(0 <= r[c] <= 1 for r in rows.values() for c in ("near_edited", "near_next"))
    assert imatch.edited_likeness(none).count() == 0


def test_archives_are_bounded_by_size(spark, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", {200: 4, 2000: 2, 1 << 62: 1})
    pages = [(i, f"http://a.example/{i}", f"{i} " + "x" * size) for i, size in enumerate([10] * 6 + [1500] * 4 + [9000] * 3)]
    path = run_dir(spark, "sized")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), f"{path}/archives")
    warc.build_index(spark, f"{path}/archives", f"{path}/index")
    found = warc.captures(spark, f"{path}/index").collect()
    assert {r["page_id"]: r["payload_bytes"] for r in found} == {i: len(html) for i, _, html in pages}
    assert sorted(Counter(r["file"] for r in found).values()) == [1, 1, 1, 2, 2, 2, 4]


def test_no_pages_give_an_empty_index(spark):
    path = run_dir(spark, "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{path}/archives")
    warc.build_index(spark, f"{path}/archives", f"{path}/index")
    assert warc.captures(spark, f"{path}/index").count() == 0


def test_quality_keeps_columns_named_like_its_own_steps(spark):
    rows = spark.createDataFrame([(1, "a b", "s", "w", 5, "h")], "doc_id long, text string, source string, _words string, _SORTED int, _host string")
    judged = quality.apply_rules(rows, host="_host").first()
    assert (judged["_words"], judged["_SORTED"], judged["_host"], judged["n_words"]) == ("w", 5, "h", 2)


@pytest.mark.parametrize("text", ["语" * 100_000, "ab" * 50_000, "a1" * 50_000, "aaab" * 25_000, "a " * 50_000])
def test_long_unspaced_texts_are_scored_in_linear_time(text):
    letters = np.zeros((len(toxicity.LETTERS),) * 3)
    model = toxicity.ToxicityModel({" idiot ": 0.9}, 0.05, letters)
    start = time.perf_counter()
    assert model.score(text) == pytest.approx(0.05)
    assert time.perf_counter() - start < 10


def test_pieces_of_a_table_equal_those_of_each_text_alone(spark):
    texts = [None, "", "one  two\nthree", "one  two\nthree", "▁ marks ▁▁", "中文 café", "x" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("ids", F.lit("clash"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in pieces.encode_and_decode(docs, path, with_ids=True).collect()}
    alone = pieces.PieceTokenizer.from_file(path)
    for at, text in enumerate(texts):
        ids = alone.encode(text or "")
        assert found[at]["ids"] == np.frombuffer(ids, "<u4").tolist()
        assert (found[at]["n_pieces"], found[at]["ids_crc32"], found[at]["restored"]) == (len(ids) // 4, zlib.crc32(ids), True)
    assert pieces.encode_and_decode(docs.limit(0), path).count() == 0


def test_near_duplicates_are_found_without_broadcasts(spark, no_broadcast):
    # Made-up texts: every third repeats its predecessor, so there are links, copies and single documents.
    texts = [" ".join(f"w{(i - (i % 3 == 2)) * 7 + j}" for j in range(40)) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups == {i: i - (i % 3 == 2) for i in range(90)}
    assert {r["doc_id"] for r in simhash.one_of_each(docs).collect()} == set(groups.values())
