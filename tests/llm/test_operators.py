"""Each operator against a brute-force version or an exact round trip, on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripyard.llm import (
    byte_bpe,
    html_text,
    license_scan,
    near_dedup,
    ngram_lm,
    packing,
    pii,
    quality_rules,
    topk_search,
    warc,
)
from tripyard.llm.monotone import MonotoneList
from tripyard.llm.shingles import shingle_sets

WORDS = "the of and river stone light carries under every morning small boats across harbour while gulls call".split()


def prose(seed: int, length: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{rng.integers(30)}" for i in rng.integers(0, len(WORDS), length))


# Made-up personal data and texts: nulls, empty and very long ones, repeats, marks and other scripts.
TEXTS = [
    None, "", " \n\t ", "one", "It's we'LL  go.\n\nNow, then", "日本語のテキスト" * 30, "a" * 3000, "é" * 700, "🙂🙂 ok",
    "write to ann.b_c@mail.example.org or x@y@z.com, call +1 (826) 555-4081; 10.0.0.1 256.1.1.1 4111 1111 1111 1111",
    "Released under the MIT License. GNU General Public License, general public", prose(1, 5000), prose(2, 200), prose(2, 200),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)] + [(None, "no id", "x", 0), (3, "one", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, row long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false")


def test_bpe_equals_the_library_and_round_trips(spark, docs, none):
    content = byte_bpe.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PIECES, mergeable_ranks=byte_bpe.Ranks(content).ranks, special_tokens={})
    encoded = docs.select("text", byte_bpe.encode(spark, F.col("text"), content).alias("tokens"))
    for row in encoded.select("*", byte_bpe.decode(spark, F.col("tokens"), content).alias("bytes")).collect():
        assert row.tokens == library.encode_ordinary(row.text or "")
        assert bytes(row.bytes) == (row.text or "").encode()
    assert none.select(byte_bpe.encode(spark, F.col("text"), content)).collect() == []
    lists = spark.sql("SELECT * FROM VALUES (null), (array(null, 104, null)), (array()), (array(104, 104)) AS t(ids)")
    decoded = [bytes(row[0]) for row in lists.coalesce(1).select(byte_bpe.decode(spark, F.col("ids").cast("array<int>"), content)).collect()]
    token = bytes(byte_bpe.Ranks(content).tokens[104].as_py())
    assert decoded == [b"", token, b"", token * 2]


def test_word_by_word_tokens_equal_whole_texts():
    """Random texts of letters that change when lower-cased or normalized, marks and joined full stops."""
    content = packing.read_tokenizer()
    letters = np.array([*"aZßİIıçÉ\u0958\ufb1d\u0f4d\u0307\u0301日7_-'", *".,.,    \n"])
    rng = np.random.default_rng(5)
    texts = ["BELEDİYESİ. Son", *("".join(rng.choice(letters, 40)) for _ in range(3000))]
    expected = Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)
    found = packing.WordTokens(content).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [one.ids for one in expected]


def test_tokenizer_forgets_only_words_not_in_use(monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 4)
    tokens = packing.WordTokens(packing.read_tokenizer())
    first = tokens.encode(["one two three"])
    again = tokens.encode(["three four five"])
    assert set(tokens.known) == {"three", "four", "five"}
    assert first[0].endswith(tokens.known["three"]) and again[0].startswith(tokens.known["three"])
    kept = tokens.known["three"]
    tokens.encode(["three six seven"])
    assert tokens.known["three"] is kept


def test_packing_takes_any_column_name(docs):
    named = docs.select(F.col("doc_id").alias("the id"), F.col("text").alias("the text"))
    pieces = packing.pack(named, packing.read_tokenizer(), "the id", "the text")
    assert pieces.select("`the id`").distinct().count() == docs.select("doc_id").distinct().count()


def test_packing_keeps_every_token_once(docs, none):
    content = packing.read_tokenizer()
    pieces = packing.pack(docs, content, window=256).toPandas()
    model = Tokenizer.from_str(content)
    expected = Counter(tuple(model.encode(t.text or "", add_special_tokens=False).ids + [2]) for t in docs.collect())
    unique = pieces[~pieces.doc_id.isin([3]) & pieces.doc_id.notna()].sort_values(["doc_id", "start"])
    for _, own in unique.groupby("doc_id"):
        tokens = tuple(np.frombuffer(b"".join(own.token_bytes), "<u4").tolist())
        assert expected[tokens] and set(own.doc_tokens) == {len(tokens)}
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        size = int(own.length.sum())
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and size <= 256 and size & (size - 1) == 0
    assert pieces.length.sum() == sum(len(tokens) * n for tokens, n in expected.items())
    assert packing.pack(none, content).collect() == []


def test_packing_chooses_the_least_sum_of_squares():
    rng, packer = np.random.default_rng(1), packing.Packer(64)
    for key in range(500):
        size = int(rng.integers(1, 64))
        choices = []
        for level in range(65 - size):
            if level == 0 or packer.levels[level]:
                after = packer.levels.copy()
                after[level] -= level > 0
                after[level + size] += 1
                choices.append((int((after[:64] ** 2).sum()), -level))
        assert packer._best_level(size) == -min(choices)[1]
        packer.add(key, np.zeros(size, "<u4"))


def grouped(rows: list[tuple], size: int) -> list[tuple]:
    """(id, set size, smallest id of the group) by comparing all pairs."""
    sets = [set(s.tolist()) for part in shingle_sets([t and t.encode() for _, t in rows], size) for s in part]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)]


def edited(base: list[str], rng: np.random.Generator, edits: int) -> str:
    words = list(base)
    for at in rng.integers(0, len(words), edits):
        words[at] = f"new{rng.integers(1_000_000)}"
    return " ".join(words)


def test_near_duplicates_equal_all_pairs(spark, none):
    rng = np.random.default_rng(5)
    base = prose(9, 150).split()
    # copies whose similarity to each other lies around the threshold, so that no single one links them all
    rows = [(1000 - i, edited(base, rng, int(rng.integers(0, 12)))) for i in range(160)]
    rows += [(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id at all here"), (None, None), (-7, prose(2, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"class": F.lit(1), "row": F.lit(2)})
    found = near_dedup.near_duplicates(docs, shingle_words=4).select("doc.doc_id", "n_shingles", "component_id", "first_copy").collect()
    assert sorted(map(str, (tuple(r)[:3] for r in found))) == sorted(map(str, grouped(rows, 4)))
    with_words = [r for r in found if r.n_shingles and r.component_id is not None]
    assert Counter(r.component_id for r in with_words if r.first_copy) == Counter({r.component_id for r in with_words})
    assert near_dedup.near_duplicates(none).collect() == []


def test_licence_phrases_stand_word_for_word(docs, none):
    for row in license_scan.find_spans(docs).join(docs.where("doc_id != 3"), "doc_id").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row.text or "").lower())
        expected = [
            (k, i) for k, p in enumerate(license_scan.PHRASES) for i in range(len(words)) if words[i : i + len(p.text.split())] == p.text.split()
        ]
        assert [(s.template, s.first_word) for s in row.spans if s.template < 3] == expected and row.n_words == len(words)
    assert license_scan.find_spans(none).collect() == []


def test_altered_licence_notice_is_found(spark):
    notice = next(t for t in license_scan.NOTICES if t.notice)
    text = "x " + notice.text.replace("free of charge", "entirely without charge")
    (row,) = license_scan.find_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.spans) == 1 and 0.6 < row.spans[0].share < 1


def test_main_text_leaves_out_what_stands_around():
    # a made-up page
    page = """<html><head><title>t</title><script>if (a<b) "</p><!--"</script></head><body><header>Site, name</header>
    <div id="cookie-notice">We use cookies, ok?</div><nav><a href=/>Home</a></nav><article><h1>Head &amp; line</h1>
    <p>First,  <b>bold</b>
    text<p x="1>2">Second &lt;p&gt;, more</p><form>Name</form><div class="comments"><p>Nice, really, very nice, yes</p></div>
    </article><aside>Side</aside><footer>Foot</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst, bold text\n\nSecond <p>, more"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p></p>") == ""
    assert html_text.main_text("<div><p>" * 2000 + "deep") == "deep"


def test_main_text_keeps_all_parts_of_nested_articles():
    # made-up pages
    long = "A long part, with commas, and more, " * 40
    parts = f"""<div>Intro</div><section><h2>Short</h2><p>Brief.</p></section><ul><li>Item</li><li><a href=/s>Source</a></li></ul>
    <section><div><p>{long}</p><p>{long}</p></div></section><section><p>End.</p></section>"""
    texts = ["Intro", "Short", "Brief.", "Item", "Source", long.strip(), long.strip(), "End."]
    article = f"<article><header><h1>Headline</h1></header>{parts}</article>"
    around = "<div><a href=/>Home</a> <a href=/n>News</a></div>"
    for page in (article, f"<main>{article}</main>", f"<div>{article}</div><div><article><p>Second</p></article></div>"):
        second = ["Second"] * ("Second" in page)
        assert html_text.main_text(f"<body>{around}{page}{around}</body>").split("\n\n") == ["Headline", *texts, *second]
    assert html_text.main_text(f"<body>{around}{parts}{around}</body>").split("\n\n") == texts
    assert html_text.main_text(f"<div><p>{long}</p></div><h2>Sources</h2><ul><li><a>One</a><li><a>Two</a></ul>").endswith("Sources\n\nOne\n\nTwo")


def test_main_text_keeps_parts_named_like_what_stands_around():
    # a made-up page
    parts = """<h2 id="related-work">Related work</h2><p id="share">Others, too.</p><h2 class="comments" id="comments">Comments</h2>
    <section id="search-algorithms"><h3>Search</h3><p>Trees <span class="search">find</span> things.</p></section>
    <div id="navigation"><p>Stars, <a href=/m>maps</a> and a compass.</p></div><p title="hidden gems" aria-hidden="false">Gems.</p>"""
    texts = ["Related work", "Others, too.", "Comments", "Search", "Trees find things.", "Stars, maps and a compass.", "Gems."]
    around = """<div id="related"><ul><li><a href=/1>One more</a></li></ul></div><div class="share-buttons">Share this</div>
    <div class="post-comments" id="comments"><p>Nice, really</p></div><h2 hidden>Hidden</h2><p class="ad">Buy, now</p>"""
    assert html_text.main_text(f"<article>{parts}{around}</article>").split("\n\n") == texts
    section = "<section id='search-algorithms'><h1>Search</h1><p>Trees find things.</p></section><div id='sidebar'>Side</div>"
    assert html_text.main_text(f"<body>{section}</body>") == "Search\n\nTrees find things."


def test_topk_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i // 2 if i < 8 else i, rng.integers(-3, 4, 6).tolist()) for i in range(400)] + [(500, None), (None, [1] * 6), (600, [2, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    found = topk_search.search(vectors, F.col("vec_id") % 50 == 0, k=7).collect()
    usable = [(i, np.array(v + [0] * (6 - len(v)))) for i, v in rows if i is not None and v is not None]
    expected = []
    for at, (i, query) in enumerate(usable):
        if i % 50 == 0:
            others = sorted((-int(query @ v), j) for k, (j, v) in enumerate(usable) if k != at)[:7]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(others, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    odd = spark.createDataFrame([([0.5, None],), ([float("nan")],), ([float("inf")],), (None,), ([-0.0001],)], "v array<float>")
    assert [r[0] for r in odd.select(topk_search.whole_numbers(F.col("v"))).collect()] == [None, None, None, None, [-1]]


def test_quality_verdict_does_not_depend_on_the_order(docs, none):
    orders = [range(len(quality_rules.RULES)), range(len(quality_rules.RULES))[::-1]]
    a, b = ({r.row for r in docs.where(quality_rules.first_failure(F.col("text"), o).isNull()).collect()} for o in orders)
    assert a == b == {11, 12, 13}
    assert quality_rules.passing(none).collect() == []


def test_order_of_rules_fits_the_whole_table(spark, none):
    good = prose(6, 40)
    rows = [(good,)] * 600 + [(good.replace(" ", "!! "),)] * 3000  # sorted by source, and only the second one shouts
    order = quality_rules.sampled_order(spark.createDataFrame(rows, "text string"))
    assert quality_rules.RULES[order[0]].name == "exclamations" and sorted(order) == list(range(len(quality_rules.RULES)))
    assert quality_rules.sampled_order(none) == tuple(range(len(quality_rules.RULES)))


def test_repeated_windows_are_counted_like_by_hand():
    words = (prose(4, 30) + " " + prose(5, 12) + " x " + prose(5, 12) + " y").split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    again = {w for w, n in Counter(windows).items() if n > 1}
    expected = {i + k for i, w in enumerate(windows) if w in again for k in range(8)}
    assert quality_rules.Measures(" ".join(words).encode()).n_repeat_words == len(expected) == 24


def test_base_scores_equal_counting(docs, none):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = ngram_lm.score(docs, ~held_out).collect()
    rows = [(r.doc_id, [*((r.text or "").encode().lower().split()), b""]) for r in docs.collect()]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = Counter(w for i, words in rows if not held(i) for w in words)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (str(i), held(i), len(ws), sum(w in counts for w in ws), total, round(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in ws), 3))
        for i, ws in rows
    )
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 3)) for r in found) == expected
    assert all(r.score <= 0 for r in found)
    assert ngram_lm.score(none, held_out).collect() == []


def test_monotone_list_finds_what_it_holds():
    values = np.unique(np.random.default_rng(0).integers(0, 2**62, 10_000, dtype=np.uint64))
    wanted = np.sort(np.concatenate([values[::3], values[::7] + np.uint64(1)]))
    found = MonotoneList(values).find(wanted)
    assert ((found >= 0) == np.isin(wanted, values)).all() and (values[found[found >= 0]] == wanted[found >= 0]).all()


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def strict(text: str) -> list[tuple]:
    find = lambda pattern: [(m[0], *m.span()) for m in re.finditer(pattern, text)]
    digits = lambda value: re.sub("[^0-9]", "", value)
    return (
        [("email", a, b) for _, a, b in find(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")]
        + [("ip", a, b) for v, a, b in find(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if max(map(int, v.split("."))) < 256]
        + [("card", a, b) for v, a, b in find(r"[0-9]([ -]?[0-9])+") if 16 <= len(digits(v)) <= 19 and luhn(digits(v))]
        + [("phone", a, b) for v, a, b in find(r"\+[0-9][ ().0-9-]+[0-9]") if 8 <= len(digits(v)) <= 15]
    )


def test_personal_data_is_found_and_redacted(docs, none):
    spans = F.concat("strict_spans", "added_spans")
    for row in pii.with_spans(docs).select("doc.text", "strict_spans", pii.redact(F.col("doc.text"), spans).alias("clean")).collect():
        assert [(s.kind, s.start, s.end) for s in row.strict_spans] == strict(row.text or "")
        assert strict(row.clean or "") == [] and (row.strict_spans or row.clean == row.text)
    assert pii.with_spans(none).collect() == []


@pytest.mark.parametrize("n_phones", [5, 400])
def test_national_phone_numbers_are_found_however_common(spark, n_phones):
    # made-up numbers and addresses
    formats = ["({a}) 555-{b}", "{a}-555-{b}", "030 {b}{a}", "01 23 45 67 {c}", "phone number: {a}555{b}", "Konto {a}{b}{b}"]
    numbers = [f.format(a=200 + i, b=1000 + i, c=10 + i % 90) for i in range(n_phones) for f in formats]
    found = [f"Ask at {number}, please" for number in numbers] + [f"write to jörg{i}@bücher.example" for i in range(n_phones)]
    plain = [f"order {7_000_000_000 + i}, hotel {1_000_000 + i}, on 2031-01-{10 + i % 20}" for i in range(200)]
    rows = [(text, True) for text in [*found, "call +1 (826) 555-4081", "ann@mail.example.org"]] + [(text, False) for text in plain]
    docs = spark.createDataFrame(rows, "text string, personal boolean")
    for row in pii.with_spans(docs).select("doc.*", F.concat("strict_spans", "added_spans").alias("spans")).collect():
        assert len(row.spans) == row.personal, row


def test_archives_return_every_page(spark, tmp_path):
    # made-up payloads, one of which looks like an archive record itself
    rows = [(3, "http://b.example/x", "same"), (2, "http://a.example/", "same"), (2, "http://a.example/", "same"), (5, None, None)]
    rows += [(6, "https://www.a.example/z?q=1", ""), (7, "http://[bad", "é\r\n\r\nWARC/1.1\r\n\r\n"), (None, "http://c.example", "same")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{tmp_path}/archives")
    found = warc.capture_index(spark, f"{tmp_path}/archives").collect()
    first = {"same": 2, "": 5, rows[5][2]: 7}
    expected = []
    for page, _, html in rows:
        payload, original = (html or "").encode(), first[html or ""]
        kind = ("response", None) if page == original else ("revisit", original)
        expected.append((page, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), *kind))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)


def test_formulas_and_embedded_text_are_kept(spark):
    page = "<article><p>Let x <math><mi>y</mi><annotation>tex</annotation></math> z be.</p><p><object>A plain figure.</object></p></article>"
    rows = spark.createDataFrame([(page,)], "html string").select(html_text.extract_text(F.col("html"))).collect()
    assert rows[0][0] == "Let x y z be.\n\nA plain figure."


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    """Columns whose names the stages might use themselves do no harm, and each decision takes effect."""
    import corpus_pipeline

    clean = [prose(seed, 120) for seed in range(20, 26)]
    texts = [*clean, clean[0], clean[1] + " again", "too short", None, clean[5][:-3] + " write to ann@example.org"]
    rows = [(i, text, len(text or ""), "r", "d") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _redacted string, doc string")
    found = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}").columns == docs.columns
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        found.append({row.doc_id: row.text for row in docs.collect()})
    good, single, redacted = found
    assert set(good) == {0, 1, 2, 3, 4, 5, 6, 7, 10}
    assert len(single) == 6 and {2, 3, 4} < set(single)
    assert not any("@" in text for text in redacted.values()) and redacted[3] == clean[3]
    pieces = corpus_pipeline.STAGES[3][1](spark, docs, "")
    assert {row.doc_id for row in pieces.collect()} == set(single)


def test_archives_keep_pages_where_they_were_read(spark, tmp_path):
    pages = spark.range(50).selectExpr("id AS page_id", "'http://a.example/' AS url", "concat('made-up page ', id % 40) AS html")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archives")
    found = warc.capture_index(spark, f"{tmp_path}/archives").collect()
    assert [r.page_id for r in sorted(found, key=lambda r: r.record_offset)] == list(range(50))
    assert {r.page_id: r.refers_to for r in found if r.refers_to is not None} == {i: i - 40 for i in range(40, 50)}


def test_known_pieces_encode_texts_at_once():
    own, known = byte_bpe.Ranks(byte_bpe.read_ranks()), byte_bpe.KnownPieces()
    texts = [["it", "'s", " unbelievable"], [], [" étude", "it"], [" unbelievable"]]
    for pieces in (["it", "'s"], [" unbelievable", " étude"]):
        known.add(own.encode_pieces(piece.encode() for piece in pieces))
    ids, counts = known.encode(texts)
    one_by_one = [[i for piece in text for i in own.encode_pieces([piece.encode()])[piece.encode()]] for text in texts]
    assert ids.tolist() == sum(one_by_one, []) and counts.tolist() == [len(text) for text in one_by_one]
