"""Corpus operators against brute force, on small rows with nulls, empty texts and repeats."""

import math
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybrief.llm import (
    decontaminate,
    hilbert_shards,
    kneser_ney,
    licenses,
    main_text,
    nearest_vectors,
    packing,
    simhash_dedup,
    token_counts,
    toxicity,
)
from tests.llm.texts import ODD, frame, made_up_texts

@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_encoding_whole_texts(spark, tokenizer):
    texts = [*ODD, *made_up_texts(20), "word " * 1500]
    encoder = Tokenizer.from_file(tokenizer)
    got = {r.doc_id: r for r in token_counts.count_tokens(frame(spark, texts), tokenizer).collect()}
    for i, text in enumerate(texts):
        n = len(encoder.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 1024)
    assert token_counts.count_tokens(frame(spark, texts).limit(0), tokenizer).count() == 0


def test_packing_keeps_every_token_once_and_fills_sequences(spark, tokenizer):
    texts = [*ODD, *made_up_texts(40), "to be or not " * 1200]
    encoder = Tokenizer.from_file(tokenizer)
    pieces = packing.pack(frame(spark, texts), tokenizer).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids, at = [*encoder.encode(text or "", add_special_tokens=False).ids, packing.END_ID], 0
        for p in sorted(by_doc[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.asarray(ids[at : at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for seats in by_sequence.values():
        at = 0
        for p in sorted(seats, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.SEQUENCE
    assert len(by_sequence) <= math.ceil(sum(p.length for p in pieces) / packing.SEQUENCE) + 2


def test_shards_are_even_gapless_and_close_in_metadata(spark):
    docs = frame(spark, [*ODD, *made_up_texts(100)]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 4))
    got = hilbert_shards.assign_shards(docs).collect()
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert len(got) == 109 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {6, 7} and set(slots) == set(range(16))
    assert hilbert_shards.assign_shards(docs.limit(0)).count() == 0


def test_curve_visits_each_cell_once_and_moves_one_step(spark):
    cells = spark.range(512).selectExpr("int(id % 8) x", "int(id div 8 % 8) y", "int(id div 64) z").withColumns({"a": F.col("x"), "b": F.col("y"), "c": F.col("z")})
    rows = sorted((r.at, r.a, r.b, r.c) for r in hilbert_shards.with_curve_index(cells, ["x", "y", "z"], 3, "at").collect())
    assert [r[0] for r in rows] == list(range(512))
    assert all(sum(abs(p - q) for p, q in zip(a[1:], b[1:], strict=True)) == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_near_duplicates_equal_all_pairs(spark):
    base = made_up_texts(12, seed=5)
    texts = [*ODD, *base, *[t + " extra" for t in base], *[t.upper() for t in base], *[base[0] + f" {i}" for i in range(40)]]
    got = simhash_dedup.near_duplicates(frame(spark, texts)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    assert {r.doc_id: r.component_id for r in got} == {i: find(i) for i in prints}
    assert prints[0] == prints[1] == prints[2] == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [*rng.normal(size=(300, 16)).round(3).tolist(), *[[1.0] * 16] * 30]
    odd = [None, [0.0] * 16, [math.nan] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *odd])], "vec_id bigint, embedding array<double>, id int")
    got = defaultdict(list)
    for r in nearest_vectors.nearest(df, df.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, round(r.score, 9)))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(vectors), 10):
        scores = unit @ unit[q]
        best = sorted((-round(s, 9), i) for i, s in enumerate(scores) if i != q)[:5]
        hits += len({i for _, i in best} & {i for i, _ in got[q]})
        assert len(got[q]) == 5
    assert hits >= 0.9 * 5 * len(range(0, len(vectors), 10))
    assert [i for i, _ in got[310]] == [300, 301, 302, 303, 304]


def test_language_model_sums_to_one_and_beats_unigrams(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "CHUNK_TOKENS", 300)
    texts = [None, "", *[t + " the end of it" for t in made_up_texts(60)]]
    words = sorted({w for t in texts for w in (t or "").split()}) + ["unseenword"]
    probes = [f"{w}" for w in words]
    docs = frame(spark, [*texts, *probes])
    got = {r.doc_id: r for r in kneser_ney.score_texts(docs, F.col("doc_id") < len(texts)).collect()}
    counts = Counter(w for t in texts for w in [*(t or "").split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate([*texts, *probes]):
        tokens = [*(text or "").split(), "\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert got[i].base_score == pytest.approx(base) and got[i].n_tokens == len(tokens)
        assert got[i].n_known == sum(w in counts for w in tokens) and got[i].train_tokens == total
    assert sum(got[i].score - got[i].base_score for i in range(len(texts))) > 0
    assert all(r.score < 0 for r in got.values())
    # Each probe is one word, then the end: over all words, and an empty text, this can't exceed one.
    assert sum(10 ** got[len(texts) + i].score for i in range(len(words))) + 10 ** got[0].score <= 1 + 1e-9


def test_disguised_abuse_is_restored_and_scored(spark):
    # Made-up mild abuse and labels.
    texts = [t + (" you rotten muppet" if i % 4 == 0 else "") for i, t in enumerate(made_up_texts(400))]
    docs = frame(spark, texts)
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    probes = ["you r0tten muppet", "m u p p e t, r0tten", "rrrotten m.u.p.p.e.t", "a b c", "", None, texts[1]]
    got = [r[0] for r in frame(spark, probes).orderBy("doc_id").select(model.column(F.col("text"))).collect()]
    assert min(got[:3]) > 0.5 > max(got[3:])


def test_abuse_broken_up_by_spaces_is_scored(spark):
    # Abuse and its disguises are made up for the test.
    texts = [t + (" you rotten muppet" if i % 4 == 0 else " so it is a big one for you and me") for i, t in enumerate(made_up_texts(80))]
    docs = frame(spark, texts)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    broken = ["m u p p e t.", "what a m u p p e t", "y o u m u p p e t", "mup pet", "y o u  r o t t e n\nm u p p e t !!"]
    plain = ["so it is a big one", "you and me", "m u p", "a b c d e f g"]
    got = [r[0] for r in frame(spark, broken + plain).orderBy("doc_id").select(model.column(F.col("text"))).collect()]
    assert min(got[: len(broken)]) > 0.5 > max(got[len(broken) :])


def test_clean_words_that_begin_like_abuse_are_left_alone(spark):
    # Mild abuse and its labels are made up for the test.
    abuse = "idiot pathetic stupid worthless clown loser moron disgusting".split()
    texts = [t + " you" + (f" {abuse[i % 8]} {abuse[i // 8 % 8]}" if i % 2 else "") for i, t in enumerate(made_up_texts(320))]
    docs = frame(spark, texts)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert set(model.weights) == set(abuse)
    clean = (
        "pathology pathway pathogen pathos idiom idiomatic idiosyncrasy stupendous stupor stupefy worthwhile worthy worth "
        "cloud clove lose closer morose morocco disguise disgorge".split()
    )
    probes = [f"The {word} was described at length in the report." for word in clean] + [" ".join(clean)]
    caught = ["what idiots", "clownish", "disgu sting!", "pa thetic", "1d10t", "s t u p i d"]
    got = [r[0] for r in frame(spark, probes + caught).orderBy("doc_id").select(model.column(F.col("text"))).collect()]
    assert max(got[: len(probes)]) < 0.5 < min(got[len(probes) :])


def test_article_is_kept_and_the_rest_dropped(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Menu item</a></nav>"
        "<div class='ad'>Buy now, cheap.</div><article><h1>A  heading &amp; more</h1><p>First long paragraph, with a comma.<br>And more"
        "<p>Second <b>paragraph</b>, also with text.</article><section id=comments><p>I disagree, strongly.</p></section><footer>(c)</footer>"
    )
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p")], "page_id bigint, url string, html string")
    got = {r.page_id: r for r in main_text.extract_main_text(df).collect()}
    assert got[1].text == "A heading & more\nFirst long paragraph, with a comma. And more\nSecond paragraph, also with text."
    assert (got[2].text, got[3].text, got[4].text, got[2].n_chars) == ("", "", "", 0)


def test_short_blocks_of_an_article_are_kept():
    long = "<p>" + "A long, made-up sentence of the article; it goes on, and on. " * 7 + "</p>"
    page = (
        "<body><nav>Menu</nav><article><header><h1>Headline</h1></header><div>" + long * 3 + "</div><ul><li>Item</li></ul>"
        "<table><tr><td>Cell</td></tr></table><div class='share'>Share this</div></article><footer>Imprint</footer></body>"
    )
    lines = main_text.main_text(page).split("\n")
    assert (lines[0], lines[-2:], len(lines)) == ("Headline", ["Item", "Cell"], 6)
    plain = main_text.main_text(page.replace("article>", "div>").replace("header>", "div>")).split("\n")
    assert plain == lines


def test_names_around_an_article_do_not_drop_it():
    inner = "<div class='post-header'><h1>Headline</h1></div><p>Some text, made up.</p><div class='sidebar'>Adverts</div>"
    for page in (
        f"<body class='has-sidebar'><article>{inner}</article></body>",
        f"<body class='sidebar'><main class='content with-sidebar'>{inner}</main></body>",
        f"<body><div class='widget'><article class='social'>{inner}</article></div></body>",
    ):
        assert main_text.main_text(page) == "Headline\nSome text, made up."


def test_headings_and_sections_named_like_asides_are_kept():
    rest = "<p>Long paragraphs, with several marks, carry the article. They go on, and on, for a while.</p>" * 3
    page = (
        '<body><article><h1>Title</h1><h2 id="share-prices">Shares</h2><h2 id="menu">Menu</h2>'
        '<section id="related-work"><p>Earlier work.</p></section><div class="social-policy"><p>Policy.</p></div>'
        '<p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p>' + rest
        + '<div class="related-posts"><p>More posts.</p></div><div class="comments"><p>First!</p></div>'
        '<div class="share-buttons"><p>Share.</p></div></article></body>'
    )
    lines = main_text.main_text(page).split("\n")
    assert lines[:6] == ["Title", "Shares", "Menu", "Earlier work.", "Policy.", "Let x=1 hold."] and len(lines) == 9


def test_deeply_nested_and_unclosed_pages_take_little_time():
    started = time.process_time()
    for page in ("<div>some words, here" * 5000, "<div class='a'>" * 5000 + "words", "<p title=\"a" * 5000, "</div>" * 50_000):
        main_text.main_text(page)
    assert main_text.main_text("<article>" + "<section>text, more text." * 5000).count("\n") == 4999
    assert time.process_time() - started < 10


def test_text_after_a_less_than_sign_is_kept():
    assert main_text.main_text("<p>If a < b, then b > a. <a hre") == "If a < b, then b > a."
    assert main_text.main_text("1 < 2 and 2 <3") == "1 < 2 and 2 <3"


def test_license_phrases_and_notices(spark):
    texts = [None, "", "The MIT License, and the mit  license", "permission is granted hereby, free of charge, to any person obtaining a copy of software", "x limit license"]
    got = {r.doc_id: r for r in licenses.scan_licenses(frame(spark, texts)).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (7, 2, 1, 5, "mit")
    assert got[3].labels == "mit-grant" and 0.8 <= got[3].score < 1 and got[3].n_base == 0
    assert all((got[i].labels, got[i].first_word, got[i].score) == ("", None, 0) for i in (0, 1, 4))


def test_benchmark_passages_are_found_inside_texts(spark):
    texts = made_up_texts(30, seed=9)
    items = [" ".join(t.split()[:40]) for t in texts if len(t.split()) > 40][:5]
    near = items[1].split()
    near[1] = "changed"
    docs = frame(spark, [None, "", "few words", f"before it {items[0].upper()} and after", " ".join(near), *made_up_texts(20, seed=77)])
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "short")], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(docs, benchmark).collect()}
    assert set(got) == {(3, 0), (4, 1)}
    assert got[3, 0].similarity == 1 and got[3, 0].first_word == 2 and 0.8 <= got[4, 1].similarity < 1
