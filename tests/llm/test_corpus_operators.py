"""Corpus operators against plain single-machine versions, over small texts made up for the tests."""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2

from reelhouse.llm import decontamination, exact_dedup, html_extraction, jobs, language_id, line_dedup, piece_coding, sharding, simhash, substring_dedup, token_counts
from reelhouse.llm.batches import WORD, hashed_words, split_words
from reelhouse.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
lower = lambda t: (t or "").encode().lower().decode()
sha = lambda t: hashlib.sha256(t.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    """Sentences with shared lines, passages and copies, and odd texts: null, empty, blank, one letter, very long."""
    r = random.Random(7)
    words = ["the", "of", "Zeit", "niño", "élan", "b", "data", "spark", "river", "on", "Zug", "x9"]
    passage = " ".join(r.choice(words) for _ in range(50))
    out = [None, "", " ", "\n\n", "a", "A", "to " * 400, "word", passage, passage, "x" * 5000]
    for i in range(60):
        lines = [" ".join(r.choice(words) for _ in range(r.randrange(1, 60))) for _ in range(r.randrange(1, 6))]
        if i % 4 == 0:
            lines.insert(r.randrange(len(lines)), " All rights reserved by the Makers.\t")
        if i % 5 == 0:
            lines.append(passage[r.randrange(40) :])
        out.append("\n".join(lines))
    return out + out[20:30] + [t.upper() for t in out[30:35] if t]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, "en" if i % 2 else None, "s" if i % 3 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_dedup_groups_equal_texts(spark, docs, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[lower(t)].append(i * 3)
    want = {i: (max(ids), len(ids), i == max(ids), sha(t)) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.exact_dedup(docs, keys_per_bucket=20).collect()} == want
    assert exact_dedup.exact_dedup(empty(spark)).count() == 0
    old = spark.createDataFrame([(900, "NEW"), (5, "old")], "doc_id long, text string")
    new = spark.createDataFrame([(7, "new"), (8, "Old"), (None, "lone")], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_dedup(new, old).collect()} == {
        (900, 900, True), (7, 900, False), (5, 8, False), (8, 8, True), (None, None, True)
    }


def test_perfect_hash_gives_each_key_its_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    assert sorted(exact_dedup.find_slots(exact_dedup.build_levels(keys), keys)) == list(range(5000))


def test_common_lines_stay_in_one_document(spark, docs, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    where = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            where[key(line)].add(i * 3)
    gone = {k: max(ids) for k, ids in where.items() if len(k) >= 20 and len(ids) >= 3}
    assert gone
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), i * 3) == i * 3]
        want[i * 3] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    found = line_dedup.drop_common_lines(docs)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in found.collect()} == want
    assert found.columns[:5] == docs.columns and line_dedup.drop_common_lines(empty(spark)).count() == 0


def test_words_are_split_and_hashed_as_utf8():
    spaces = "".join(map(chr, [*range(0x21), 0x7F, 0x85, 0xA0, 0x2003, 0x2028, 0x3000, 0xFEFF]))  # only some of them part words
    texts = [None, "", " \n", "élan  niño\tZeit élan", "x".join(spaces), f" {spaces}end "]
    words = [WORD.findall(t or "") for t in texts]
    assert split_words(pa.array(texts)) == [[w.encode() for w in found] for found in words]
    hashes, counts = hashed_words(pa.array(texts))
    assert hashes.tolist() == [xxhash.xxh3_64_intdigest(w) for found in words for w in found]
    assert counts.tolist() == [len(found) for found in words]


@pytest.mark.parametrize("window,group_words", [(35, 4_000_000), (35, 100), (5, 4_000_000), (5, 60)])
def test_repeated_windows_are_removed(spark, docs, texts, window, group_words):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    want = {}
    for n, w in enumerate(words):
        covered = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        want[n * 3] = (len(w), len(covered), sha(" ".join(x for j, x in enumerate(w) if j not in covered)))
    found = substring_dedup.drop_repeats(docs, window, group_words)
    assert {r.doc_id: tuple(r[1:4]) for r in found.collect()} == want
    assert substring_dedup.drop_repeats(empty(spark), window).count() == 0


def test_rows_without_id_or_with_a_repeated_one_lose_only_their_own_repeats(spark):
    shared = " ".join(f"w{i}" for i in range(40))
    texts = [(None, f"start {shared} end"), (None, "another text"), (7, f"{shared} tail"), (7, "quite short"), (7, None), (None, None)]
    want = Counter({(None, "start end"): 1, (None, "another text"): 1, (7, "tail"): 1, (7, "quite short"): 1, (7, ""): 1, (None, ""): 1})
    for group_words in (4_000_000, 10):
        found = substring_dedup.drop_repeats(spark.createDataFrame(texts, "doc_id long, text string"), group_words=group_words)
        assert Counter((r.doc_id, r.kept_text) for r in found.collect()) == want


@pytest.mark.parametrize("prefix_words", [16, 24])
def test_equal_windows_meet_under_longer_prefixes(prefix_words):
    r = np.random.default_rng(3)
    shared = r.integers(0, 9, 50).astype(np.uint64)
    texts = [np.concatenate([r.integers(0, 9, n).astype(np.uint64), shared, r.integers(0, 9, n).astype(np.uint64)]) for n in (3, 20, 41)]
    found = substring_dedup.stretches(np.concatenate(texts), np.array([len(t) for t in texts]), 35, prefix_words)
    filed = defaultdict(set)
    for text, start, windows, prefix in zip(*(found[k].tolist() for k in ("text", "start", "windows", "prefix"))):
        for i in range(start, start + windows):
            filed[texts[text][i : i + 35].tobytes()].add(prefix)
    assert sum(found["windows"]) == sum(len(t) - 34 for t in texts)
    assert all(len(prefixes) == 1 for prefixes in filed.values())


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    grams = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(g), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_all_linked(spark, docs, texts):
    prints = [_fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i * 3: (f"{prints[i]:016x}", label[i] * 3) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(docs)
    assert {r.doc_id for r in kept.collect()} == {3 * x for x in label} and kept.columns == docs.columns
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_one_row_of_a_repeated_id_stays(spark):
    rows = [(1, "one two three"), (1, "one two three"), (1, "One two  three"), (2, "one two three"), (3, "else"), (4, "a b"), (4, "c d"), (None, "x"), (None, "x")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert left.schema["doc_id"].dataType.typeName() == "integer"
    assert sorted((r.doc_id or 0, r.text.lower().split()[0]) for r in left.collect()) == [(0, "x"), (0, "x"), (1, "one"), (3, "else"), (4, "a"), (4, "c")]


def test_links_within_the_radius_need_no_shared_neighbours(spark):
    r = random.Random(3)
    prints = [r.getrandbits(64) for _ in range(20)]
    for p in list(prints):
        a, b = r.sample(range(64), 2)
        prints += [p ^ 1 << a ^ 1 << b, p ^ 7 << 20]
    rows = [(i, simhash._signed(p)) for i, p in enumerate(dict.fromkeys(prints))]
    links = simhash.near_links(spark.createDataFrame(rows, "node long, fingerprint long"))
    found = {tuple(x) for x in components(links).collect()}
    assert {(20 + 2 * i, i) for i in range(20)} <= found and not any(a % 2 for a, _ in found if a > 20)


def test_components_of_a_long_chain(spark):
    r = random.Random(1)
    names = r.sample(range(1000), 300)
    links = [(a, b) for a, b in zip(names[:200], names[1:200])] + [(names[i], names[250]) for i in range(251, 300)] + [(5000, None)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{n: min(names[:200]) for n in names[:200]}, **{n: min(names[250:]) for n in names[250:]}}


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        old, row = row, [i]
        for j, d in enumerate(text, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (c != d)))
    return min(row)


def test_benchmark_items_are_found_with_errors(spark):
    r = random.Random(5)
    say = lambda n: "".join(r.choice("abc de") for _ in range(n))
    items = [(i, say(r.randrange(24, 90)).strip()) for i in range(12)] + [(99, None), (98, "a b"), (97, "")]
    rows = [(-1, None), (-2, ""), (None, items[0][1].upper())]
    for n in range(60):
        item = list(items[n % 12][1])
        for _ in range(n % 7):
            at = r.randrange(len(item))
            item[at : at + 1] = r.choice(["", "z", "zz"])
        rows.append((n, say(30) + "\n" + "".join(item) + "  " + say(30) if n % 5 else say(200)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = decontamination.clean
    want = {(d, i) for d, t in rows for i, x in items if len(clean(x)) >= 20 and _distance(clean(x), clean(t)) <= int(len(clean(x)) * 0.05)}
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(x.doc_id, x.item_id) for x in found} == want and len(found) == len(want)
    left = decontamination.drop_contaminated(docs, benchmark)
    assert {x.doc_id for x in left.collect()} == {d for d, _ in rows} - {d for d, _ in want}
    assert decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_at_word_borders(spark):
    items = spark.createDataFrame([(1, "Who wrote  Emma?"), (2, "art 7"), (3, "?!"), (4, " "), (5, "谁写了红楼梦")], "item_id long, text string")
    texts = ["Quiz: who wrote emma?Austen", "who wrote Emma", "part 7, art 70, art 7.", "part 7 ?! art 71", "请问谁写了红楼梦呢", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in decontamination.contaminated(docs, items).collect()} == {(0, 1, 6, 21, 0), (2, 2, 16, 21, 0), (4, 5, 2, 8, 0)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {1, 3, 5}


def _unigram(model):
    """The same pieces as a unigram model with a few made-up scores, so that many segmentations tie."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for i, p in enumerate(proto.pieces):
        if p.type == p.NORMAL:
            p.score = -3.0 - i % 9
    return proto.SerializeToString()


@pytest.mark.parametrize("kind", [bytes, _unigram])
def test_ids_and_counts_equal_the_library(spark, docs, texts, kind):
    model = kind(jobs.read_model())
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = spark.createDataFrame([(-1, "漢字 🙂\x00\t▁ <s>  "), (-2, "   x   y\n\n" + "é" * 99)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(odd)
    rows = piece_coding.decode(piece_coding.encode(both, model), model).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert r.token_ids == library.encode(r.text or "") and r.decoded == library.decode(r.token_ids)
        assert r.decoded == (r.text or "").replace("▁", " ")
    checked = {r.doc_id: (r.token_ids, r.restored) for r in piece_coding.encode_checked(both, model).collect()}
    assert checked == {r.doc_id: (r.token_ids, r.decoded == (r.text or "")) for r in rows}
    counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(both, model).collect()}
    assert counts == {r.doc_id: len(r.token_ids) for r in rows}
    assert piece_coding.encode_checked(empty(spark), model).count() == 0


def test_languages_of_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("length(text) > 200")
    model = language_id.fit_text_model(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1")
    found = language_id.identify(language_id.document_records(held), model).join(held.select("doc_id", "lang"), "doc_id").toPandas()
    assert (found.language == found.lang).mean() > 0.9 and found.accepted.all()


def test_rare_languages_are_known_from_few_documents(spark):
    rows = [(i, f"the river and the house {i}", "en") for i in range(3000)] + [(5000 + i, "der Fluss und das Haus", "de") for i in range(3)] + [(6000, "12", "xx")]
    model = language_id.fit_text_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_rows=10)
    assert model.languages == ["de", "en"]
    assert model.scores(["das Haus und der Fluss"])[0].argmax() == 0


def test_language_evidence_decides_short_pages(spark):
    text = {"en": "the river and the town", "de": "der Fluss und die Stadt"}
    train = spark.createDataFrame([(i, text[k], k) for i, k in enumerate(["en", "de"] * 20)], "doc_id long, text string, lang string")
    pages = [(i, f"http://a.example.org/{k}/{i}", f'<html lang="{k}"><p>{text[k]}</p>') for i, k in enumerate(["de"] * 30 + ["en"] * 5)]
    pages += [(100, "http://a.example.org/de/", '<html lang="de"><p>1 q</p>'), (101, None, None), (102, "http://a.example.org/de/1", "<p>12</p>")]
    records = language_id.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: (r.language, r.accepted) for r in language_id.identify(records, language_id.fit_text_model(train)).collect()}
    assert found[0] == found[100] == ("de", True) and found[34] == ("en", True) and found[101] == found[102] == ("und", False)


def test_only_documents_without_language_go(spark, docs, texts):
    left = language_id.keep_identified(docs.withColumn("lang", docs.source))
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i * 3 for i, t in enumerate(texts) if t and re.search("[a-zA-Zéñ]", t)}


def test_main_text_of_pages(spark):
    article = "<article><h1>Cats &amp; dogs</h1><p>One<b> two<br>three<p>Four\n  five&nbsp;<div class='share-links'>Tweet</div></article>"
    page = f"<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body><nav>Menu</nav>{article}<footer>(c)</footer>"
    want = "Cats & dogs\nOne two three\nFour five"
    assert html_extraction.main_text(page) == want
    unmarked = [(i, "http://h.example/x", f"<body><div class=top>Our shop</div><div><p>Story {i} told</p></div><p>Call us</p>") for i in range(8)]
    rows = [(50, "http://b.example/", page), (51, None, None), (52, "http://b.example/", ""), *unmarked]
    found = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {50: want, 51: "", 52: "", **{i: f"Story {i} told" for i in range(8)}}
    assert all(r.n_chars == len(r.text) for r in found)


@pytest.mark.parametrize(
    "page",
    [
        "<script>for(i=0;i<n;i++){a()}</script><article>TEXT</article>",
        "<article>TEXT<script>if(a<b){c('</p>')}</SCRIPT ></article><style>p>a{}</style>",
        '<body class="single right-sidebar"><article>TEXT</article><div class=sidebar>Us</div>',
        '<div class="content with-sidebar"><article class=share-on>TEXT</article><div class=comments><article class=comment>So many many more words of a reader than in the text</article></div></div>',
        '<article data-id="banner" title="a > b" alt=\'class="menu"\'>TEXT</article><nav>Menu</nav>',
        "<form><div class='has-sidebar'>TEXT<p>" + "and more " * 20 + "</div><nav><a href=/>Home</a></nav></form>",
        "<article>TEXT<svg><title>Logo</title><text>Logo</text></svg><select><option>One</select></article>",
    ],
)
def test_texts_survive_scripts_and_misleading_names(page):
    found = html_extraction.main_text(page.replace("TEXT", "<p>Before</p><p>After</p>"))
    assert found == "Before\nAfter" + ("\n" + "and more " * 20).rstrip() * ("and more" in page)


@pytest.mark.parametrize("piece", ['<a href="x ', "<a href='x\">", '<a b="c"<', '="', "<", "</", "<title>", "<script>", "<!--", "<a ="])
def test_broken_markup_takes_linear_time(piece):
    began = time.process_time()
    html_extraction.main_text("<article>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 5


def test_pages_give_back_the_articles_they_were_made_from(spark):
    """Articles made up for the test, in sites that each have their own template."""
    r = random.Random(9)
    word = lambda: r.choice(["sun", "Rain &", "<", "wind\u00a0north", "10 > 9", "über", "sea"]) + str(r.randrange(99))
    escape = lambda t: t.replace("&", "&amp;").replace("<", "&lt;") if r.random() < 0.5 else t.replace("&", "&#38;").replace("<", "&#x3c;").replace(">", "&gt;")
    want, pages = {}, []
    for site in range(3):
        tag = ["article", "main", "div class=story"][site]
        for i in range(12):
            blocks = [" ".join(word() for _ in range(r.randrange(3, 40))) for _ in range(r.randrange(1, 5))]
            inside = "".join(f"<{t}>{escape(b).replace(' ', r.choice([' ', chr(10), ' <b></b> ']))}</{t}>" for b in blocks for t in [r.choice(["p", "h2", "li", "blockquote"])])
            page = f"<html><head><title>T{i}</title></head><body><header>Site {site}</header><nav><a href=/>Home</a></nav><{tag}>{inside}</{tag.split()[0]}><div class=comments>Nice {i}</div><footer>(c) {i}</footer>"
            pages.append((100 * site + i, f"http://s{site}.example/{i}", page))
            want[100 * site + i] = "\n".join(" ".join(b.split()) for b in blocks)
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 AS host", "2 AS noise", "3 AS text")
    assert {row.page_id: row.text for row in html_extraction.extract_text(frame).collect()} == want
    assert html_extraction.extract_text(frame.limit(0)).count() == 0


@pytest.mark.parametrize("start", ["<body>", "<body><p>", "<p>", "<div>", "", "</head><body>"])
def test_the_end_of_the_head_may_be_left_out(start):
    page = f"<html><head><meta charset=utf-8><title>T</title>\n<link rel=icon href=i>{start}One story"
    assert html_extraction.main_text(page) == html_extraction.main_text(page + "<p>") == "One story"


def test_cards_marked_as_articles_are_templates(spark):
    card = "<div><article class=card><p>Read our guide</p></article></div>"
    pages = [(i, "http://h.example/x", f"<body><article><p>Story {i}</p></article>{card}") for i in range(8)]
    pages += [(20 + i, "http://copies.example/x", "<body><article><p>One story</p></article>") for i in range(8)]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{i: f"Story {i}" for i in range(8)}, **{20 + i: "One story" for i in range(8)}}


@pytest.mark.parametrize("foot", ["Call us", "Page {i}", "Seen by reader{i}x last week"])
def test_articles_that_many_pages_copy_are_kept(spark, foot):
    top, copied = "<body><div class=top>Our shop</div>", " ".join(f"word{k}" for k in range(30))
    stories = [copied if i < 80 else " ".join(f"own{i}x{k}" for k in range(30)) for i in range(100)]
    pages = [(i, "http://h.example/x", f"{top}<div class=text><p>{s}</p></div><div class=low>{foot.format(i=i)}</div>") for i, s in enumerate(stories)]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    low = lambda i: "" if foot == "Call us" else "\n" + foot.format(i=i)
    assert {r.page_id: r.text for r in found} == {i: s + low(i) for i, s in enumerate(stories)}


@pytest.mark.parametrize("tag", ["main", "article"])
def test_repeated_branches_inside_articles_go(spark, tag):
    more = "<div class=more><p>Try our course today</p></div><ul class=list><li><a href=/a>Cats</a><li><a href=/b>Dogs</a></ul>"
    stories = ["A tale that others copy" if i < 15 else f"Story {i} told here" for i in range(30)]
    pages = [(i, "http://h.example/x", f"<body><{tag}><h1>Title of {s}</h1><p>{s}</p>{more}</{tag}>") for i, s in enumerate(stories)]
    found = html_extraction.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title of {s}\n{s}" for i, s in enumerate(stories)}


@pytest.mark.parametrize("tag", ["b", "div", "nav", "ul><li", "article"])
def test_deeply_nested_pages_keep_their_words(tag):
    inside = "".join(f"<{tag}>w{i} " for i in range(3000))
    want = [] if tag == "nav" else [f"w{i}" for i in range(3000)]
    assert html_extraction.main_text(f"<article>first{inside}</article>").split() == ["first" + ("w0" if tag == "b" else ""), *want[tag == "b":]]
    assert html_extraction.branches(f"<body>{inside}")


def test_shards_hold_whole_groups(spark, docs, texts):
    rows = sharding.shard_documents(docs, shards=7, rows_per_cell=3).toPandas()
    text = {i * 3: t or "" for i, t in enumerate(texts)}
    assert len(rows) == len(texts) and all(s == len(text[d].encode()) + 8 for d, s in zip(rows.doc_id, rows["size"]))
    assert rows.assign(t=rows.doc_id.map(text)).groupby("t").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in rows.groupby("shard"))
    assert rows.groupby("shard")["size"].sum().max() <= max(rows["size"].sum() / 7 + 5008, 5008)
    assert sharding.shard_documents(empty(spark)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_capacity_is_the_smallest_feasible(spark, seed):
    r = random.Random(seed)
    sizes = [r.choice([8, r.randrange(8, 500), r.randrange(8, 10**7)]) for _ in range(60)]
    ends = np.cumsum(sizes).tolist()

    def fits(capacity):
        shards, held = 1, 0
        for s in sizes:
            if held + s > capacity:
                shards, held = shards + 1, 0
            held += s
        return shards <= 5

    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    capacity, cuts = sharding.minimax_cuts(spark.createDataFrame([(e,) for e in ends], "end long"), ends[-1], 5)
    assert capacity == low and cuts[-1] == ends[-1] and max(np.diff([0, *cuts])) <= low


def test_capacity_settles_soon_beside_one_large_group(spark, monkeypatch):
    looks = []
    look = sharding.GroupEnds.look
    monkeypatch.setattr(sharding.GroupEnds, "look", lambda self, zones: looks.append(1) or look(self, zones))
    r = random.Random(1)
    sizes = [int(r.lognormvariate(7, 2)) + 8 for _ in range(50_000)]
    sizes[20_000] = sum(sizes) // 20
    ends = np.cumsum([0, *sizes])

    def fits(capacity):
        last = 0
        for _ in range(24):
            last = ends[np.searchsorted(ends, last + capacity, "right") - 1]
        return last == ends[-1]

    low, high = max(sizes), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    frame = spark.createDataFrame([(e,) for e in ends[1:].tolist()], "end long").repartition(8)
    assert sharding.minimax_cuts(frame, int(ends[-1]), 24, max(sizes))[0] == low
    assert len(looks) <= 20
