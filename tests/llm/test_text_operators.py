"""Operators that look at one text at a time, and those that learn from all. Texts are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer as Library

from carecadence.llm import bpe, jobs, language, packing
from carecadence.llm.extract import block_tree, labelled_blocks, main_text
from carecadence.llm.licenses import with_licenses
from carecadence.llm.quality import ABSTAIN, BAD, GOOD, learn, repeated_words, text_stats, with_quality

DOCS = "doc_id long, text string, lang string, quality string"


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefgh"])
def test_repeated_words_equals_brute_force(alphabet):
    draw = random.Random(7)
    for _ in range(60):
        words = [draw.choice(alphabet) for _ in range(draw.randrange(40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert repeated_words(np.array([ord(w) for w in words], dtype=np.int64)) == len(covered)


def test_text_stats():
    stats = text_stats("Ab #c\nx y\n\nx y\n \nx y")
    assert stats[:4] == (8, 10, 1, 2)
    assert text_stats(None) == text_stats("") == (0,) * 9


def test_rules_that_agree_with_others_gain_weight():
    votes = np.array([[BAD, BAD, GOOD], [GOOD, GOOD, BAD], [GOOD, GOOD, ABSTAIN]])
    weights = learn(votes, np.array([100, 100, 1000]))
    assert weights[0] > weights[2]
    assert learn(np.zeros((0, 3), dtype=int), np.zeros(0, dtype=int)).shape == (3,)


def test_quality_keeps_prose_and_passes_other_columns(spark):
    prose = " ".join(f"word{i} and some more" for i in range(60)) + "."
    rows = [(1, prose, "en", "own"), (2, "### $$$ " * 40, "en", None), (3, None, None, None), (4, "", None, None), (1, prose, "en", "own")]
    got = with_quality(spark.createDataFrame(rows, DOCS), into="found").select("doc_id", "quality", "found.kept").collect()
    assert sorted(map(tuple, got), key=str) == [(1, "own", True), (1, "own", True), (2, None, False), (3, None, False), (4, None, False)]
    assert with_quality(spark.createDataFrame([], DOCS)).count() == 0


def test_language_spans_and_scripts(spark):
    english, russian = "the cat and the dog were there with this thing", "это был очень хороший день для всех людей"
    rows = [(i, t, lang, None) for i, (t, lang) in enumerate([(english, "en"), (russian, "ru"), ("que el perro está aquí con una casa", "es")] * 4)]
    model = language.train(spark.createDataFrame([*rows, (99, None, "en", None), (98, "x", None, None)], DOCS))
    assert model.languages == ["en", "es", "ru"]
    asked = spark.createDataFrame([(1, f"{english} {russian} {russian}"), (2, None), (3, "12 + 7"), (4, "dog " * 30_000)], "id long, text string")
    got = {r.id: r.found for r in asked.select("id", language.predictor(model).alias("found")).collect()}
    assert got[1].lang_pred == "ru" and [s.lang for s in got[1].spans] == ["en", "ru"]
    assert got[1].spans[1].start == len(english) + 1
    assert (got[2].lang_pred, got[2].score, got[3].lang_pred) == ("und", 0.0, "und")
    assert (got[4].lang_pred, got[4].score) == ("en", 1.0)
    nothing = language.train(spark.createDataFrame([], DOCS))
    assert asked.select(language.predictor(nothing).lang_pred).distinct().collect()[0][0] == "und"


def test_language_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    model = language.train(docs.filter(~language.held_out()))
    asked = docs.filter(language.held_out()).select("lang", language.predictor(model).lang_pred.alias("found"))
    right, total = asked.agg(F.sum((F.col("lang") == F.col("found")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total > 0


def test_main_text():
    rows, labels = labelled_blocks()
    assert (block_tree().predict(rows) == labels).all()
    page = (
        '<html><body><nav><a href="/">Home</a></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies here</div>'
        "<article><h1>T&amp;C</h1><p>One\n <b>two</b>&nbsp;three<p>Four<script>var x = '</p>'</script>"
        '<div class="ad">Buy now</div></article><section id="comments"><p>I do not agree with this at all</p></section>'
    )
    assert main_text(page) == "T&C\n\nOne two three\n\nFour"
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_after_empty_and_unclosed_elements():
    long = "The harbour was quiet all morning and the boats stayed where they were until the rain had passed."
    for tag in ('<svg class="nav icon"/>', "<svg/>", "<button class='share'>", "<title-bar></title-bar>", "<select>", "<iframe src=a />"):
        page = f"<article><p>{long}</p>{tag}<p>{long} End.</p></article>"
        assert main_text(page) == f"{long}\n\n{long} End.", tag
    buttons = f"<article><button><p>{long}</p><button>Share</button><script src=/a/>no()</script><p>{long}</p></article>"
    assert main_text(buttons) == f"{long}\n\n{long}"
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math>"
    assert main_text(f"<article><p>{long} So {formula} holds.</p></article>") == f"{long} So x=2 holds."



def test_main_text_in_a_wrapper_named_after_its_surroundings():
    side = "<div class='sidebar'><p>Other stories of the week that were read by many.</p></div>"
    for before, after in (
        ("<div class='content has-sidebar'><article>", "</article>"),
        ("<form><main class='no-comments'>", "</main>"),
        ("<article class='post share-enabled'>", "</article>"),
    ):
        assert main_text(f"{before}<p>One two three.</p><p>Four.</p><div class='share'>Send</div>{after}{side}") == "One two three.\n\nFour."
    assert main_text("<aside><article><p>One two three.</p></article></aside>") == ""


@pytest.mark.parametrize("links", [4, 12, 40])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_link_bars_and_owner_lines_are_no_article_text(links, tag):
    bar = "<div>" + " ".join(f"<a href='/{i}'>Topic {i}</a>" for i in range(links)) + "</div>"
    said = ["Rain fell all morning, and the boats stayed where they were.", "All rights reserved." if tag == "article" else "Short one.", "The crews drank coffee and argued about the forecast."]
    article = "".join(f"<p>{text}</p>" for text in said)
    page = f"{bar}<{tag}>{article}</{tag}>{bar}<div>© 2024 Harbour News</div>"
    assert main_text(page) == "\n\n".join(said)


@pytest.mark.parametrize("side", ["<div id='comments'>", "<div class='sidebar'>", "<section class='related'><div>"])
@pytest.mark.parametrize("wrapper", ["<div>", "<div class='has-sidebar'>"])
def test_comments_and_teasers_marked_up_as_articles_go(side, wrapper):
    article = "<p>Rain fell all morning, and the boats stayed where they were.</p>"
    comment = f"{side}<article><p>I was there too.</p></article></div>"
    text = "Rain fell all morning, and the boats stayed where they were."
    assert main_text(f"{wrapper}<article>{article}</article>{comment}</div>") == text
    assert main_text(f"<div class='post'>{article}</div>{comment}") == text



def test_licenses(spark):
    rows = [
        (1, "Licensed under CC BY-NC 4.0. ALL RIGHTS  reserved; cc,by", None, None),
        (2, "general public (license) ééé cc", None, None), (3, None, None, None), (4, "rights reserved all", None, None),
        (5, "w " * 20_000 + "Licensed under the Apache License, Version 2.0", None, None),
    ]
    found = with_licenses(spark.createDataFrame(rows, DOCS)).select("doc_id", "licenses.*").collect()
    got = {r[0]: tuple(r)[1:7] for r in found}
    assert got[1] == (12, 3, 2, 10, "cc-by,reserved", "cc-by,cc-by-nc,reserved")
    assert got[2] == (5, 1, 0, 0, "gpl", "gpl")
    assert got[3] == (0, 0, None, None, "", "") and got[4] == (3, 0, None, None, "", "")
    assert got[5] == (20_008, 0, None, None, "", "apache")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own, library = bpe.tokenizer(path), Library.from_file(path)
    draw = random.Random(5)
    parts = ["a", "th", "e", " ", "  ", "\n", "é", "É", "1", "'s", "!", "日", "😀", "<|endoftext|>", "Σ", "İ", " ", "ing"]
    texts = ["", "x" * 5000, *("".join(draw.choice(parts) for _ in range(draw.randrange(50))) for _ in range(1500))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, dtype=np.uint32)) == library.decode(ids, skip_special_tokens=False)


def test_packing(spark):
    draw = random.Random(3)
    for count in (0, 1, 7, 300):
        sizes = [draw.randrange(1, packing.PIECE + 1) for _ in range(count)]
        parts = packing.deal(sizes)
        assert sorted(i for part in parts for i in part) == list(range(count))
        assert all(sum(sizes[i] for i in part) <= packing.SEQUENCE for part in parts)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = {1: "hello world " * 3000, 2: "", 3: None, 4: "short", 5: "x y z " * 900}
    docs = spark.createDataFrame([(i, t, None, None) for i, t in texts.items()], DOCS)
    pieces = packing.packed(docs, path).collect()
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == [*Library.from_file(path).encode(text or "", add_special_tokens=False).ids, 1]
        assert {p.doc_tokens for p in own} == {len(ids)}
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= packing.SEQUENCE
    assert packing.packed(docs.filter("doc_id < 0"), path).count() == 0


def test_encoded_columns(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "Hello"), (2, None)], "id long, text string").select("id", bpe.encoded("text", path).alias("ids"))
    got = dict(docs.select("id", F.sha2(bpe.decoded("ids", path).cast("binary"), 256)).collect())
    assert got == {1: hashlib.sha256(b"hello</w>").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}


def test_token_digests_encode_and_decode_in_one_process(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {1: "Hello, Wörld", 2: None, 3: "a  b\n"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digests = jobs.token_digests(spark, str(tmp_path))
    assert digests._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    library = Library.from_file(path)
    for row in digests.collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        plain = library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def test_tokenizer_remembers_a_hundred_thousand_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = bpe.Tokenizer(path)
    words = [f"w{i}" for i in range(100_000)]  # made up for the test
    own.encode(" ".join(words))
    assert own.memory.keys() == set(words)


@pytest.mark.parametrize("text", ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "ab" * 500_000], ids=["spaces", "lines", "letters"])
def test_million_letters_without_a_word_border(spark, text):
    byte_level = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.packed(spark.createDataFrame([(1, text)], "doc_id long, text string"), byte_level)
    ids = b"".join(r.ids for r in pieces.orderBy("start").collect())
    assert np.frombuffer(ids, dtype="<u4").tolist() == [*Library.from_file(byte_level).encode(text, add_special_tokens=False).ids, 1]
    word_ends = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = Library.from_file(word_ends)
    model.no_truncation()
    assert bpe.tokenizer(word_ends).encode(text).tolist() == model.encode(text, add_special_tokens=False).ids
