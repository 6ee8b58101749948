"""Operators that compare rows with each other. Rows are made up."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from carecadence.llm import near
from carecadence.llm.archive import read_archive, write_archive
from carecadence.llm.near import near_duplicates
from carecadence.llm.repeats import COVER, PERIOD, Chunk, Stretches, without_repeats
from carecadence.llm.topk import top_k
from corpus_pipeline import drop_near_duplicates, drop_repeated_passages


def test_top_k_equals_brute_force(spark):
    draw = random.Random(2)
    rows = [(i, [draw.choice([0.0, 0.5, -1.25, 3.0]) for _ in range(3)], "x") for i in range(60)]
    rows += [(100, None, "x"), (101, [1.0, None, 1.0], "x"), (102, [float("nan")] * 3, "x"), (103, [1.0], "x"), rows[5]]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    got = {tuple(r) for r in top_k(vectors, F.col("vec_id") % 20 == 0, k=4).collect()}
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v, _ in rows[:60]}
    want = set()
    for q in (0, 20, 40):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert got == want
    assert top_k(vectors.filter("false"), F.lit(True)).count() == 0


def test_every_difference_is_covered():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_copied_texts_are_compared_by_stretches():
    draw = random.Random(5)
    text = bytes(draw.randrange(97, 123) for _ in range(20_000))
    chunk = Chunk(np.array([len(text)] * 2), memoryview(text * 2))
    strings = np.zeros(2 * len(text), dtype=bool)
    strings[chunk.starts()] = True
    stretches = Stretches(chunk, strings)
    assert strings.sum() == 2 * (len(text) - 49) == stretches.size.sum()
    # The copy asks nothing of its own, and a question covers about 16 strings.
    assert 10 * len(stretches.blocks) < len(text)
    assert stretches.strings(np.ones(len(stretches.run), dtype=bool), len(strings)) == np.packbits(strings).tobytes()


def test_texts_with_nothing_in_common_stay_whole(spark):
    texts = ["".join(map(chr, range(a, a + 60))) for a in (33, 200)]
    got = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == dict(enumerate(texts))


def test_repeats_equal_brute_force(spark):
    draw = random.Random(4)
    passages = ["".join(draw.choice("abcdé ") for _ in range(draw.randrange(30, 120))) for _ in range(12)]
    texts = {i: "".join(draw.choice(passages) for _ in range(draw.randrange(6))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "a" * 70_000, 53: "a" * 60}
    docs = spark.createDataFrame([(t, i, "x") for i, t in texts.items()], "text string, doc_id long, kept string")
    first: dict[bytes, int] = {}
    coded = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(coded):
        for k in range(len(coded[i]) - 49):
            first.setdefault(coded[i][k : k + 50], i)
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, text in coded.items():
        gone = np.zeros(len(text), dtype=bool)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = np.frombuffer(text, dtype=np.uint8)[~gone].tobytes()
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), int(gone.sum()), kept)
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    assert without_repeats(docs.filter("false")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    big = "ä" * 300_000
    rows = [(1, "u", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "u\n", None), (4, "u", ""), (5, "u", big), (6, "u", "b")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, first int")
    folder = f"file://{tmp_path}/archive"
    index = write_archive(pages, folder)
    read = {r.page_id: r for r in read_archive(index, folder).collect()}
    assert {i: r.refers_to for i, r in read.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: None}
    assert {i: r.payload_bytes for i, r in read.items()} == {i: len((h or "").encode()) for i, _, h in rows}
    assert bytes(read[5].payload).decode() == big and read[2].payload is None
    assert [r.page_id for r in read_archive(index.filter("page_id = 6"), folder).collect()] == [6]
    assert write_archive(pages.filter("false"), folder).count() == 0


def _jaccard(one: list[str], other: list[str]) -> float:
    a, b = (Counter(tuple(t[i : i + 5]) for i in range(len(t) - 4)) for t in (one, other))
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    draw = random.Random(1)
    one = [str(draw.randrange(50)) for _ in range(300)] * 2
    other = [w if draw.random() > 0.02 else "new" for w in one]
    shares = []
    for i in range(30):
        signs = near.Bags([[w + str(i) for w in text] for text in (one, other)]).signatures()
        shares.append((signs[0] == signs[1]).mean())
    assert abs(np.mean(shares) - _jaccard(one, other)) < 0.03


def test_near_duplicates(spark):
    draw = random.Random(9)
    text = [f"w{draw.randrange(500)}" for _ in range(200)]
    edits = [[*text[:i], "new", *text[i + 1 :]] for i in range(20, 180, 20)]
    rows = [(10 + i, " ".join(e)) for i, e in enumerate(edits)] + [(5, " ".join(text)), (6, "\n".join(text))]
    rows += [(30, "short text"), (31, "short  text"), (32, "other text"), (33, None), (34, ""), (35, " ".join(text[:100]))]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, class_id int")
    got = dict(near_duplicates(docs).collect())
    assert {got[i] for i, _ in rows[:10]} == {5}
    assert {i: got[i] for i in range(30, 36)} == {30: 30, 31: 30, 32: 32, 33: 33, 34: 34, 35: 35}
    assert near_duplicates(docs.filter("false")).count() == 0


def test_near_duplicates_in_a_family_close_to_the_limit(spark):
    """Texts that are all nearly similar enough hide the few pairs that are."""
    draw = random.Random(4)
    texts = []
    for pair in range(150):
        places = draw.sample(range(0, 400, 5), 10)
        for half in (places[2:6], places[6:]):
            text = [f"w{i}" for i in range(400)]
            for place in (*places[:2], *half):
                text[place] = f"new{pair}-{place}"
            texts.append(text)
    shingles = [{tuple(t[i : i + 5]) for i in range(396)} for t in texts]
    classes = list(range(len(texts)))
    for a, b in itertools.combinations(classes[:], 2):
        if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b]):
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    assert 100 < len(set(classes)) <= 150
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert dict(near_duplicates(docs).collect()) == dict(enumerate(classes))


def test_pipeline_stages_with_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(1, one, "x"), (1, one, "x"), (None, two, "y"), (None, two, "z"), (None, three, "v"), (1, three, "w")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, source string, n_chars long")
    kept = drop_near_duplicates(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(one, 1), (two, None), (three, 1)]
    cut = drop_repeated_passages(spark, docs, "").collect()
    assert sorted(r.source for r in cut) == ["v", "w", "x", "x", "y", "z"]
    assert sorted(r.text for r in cut) == ["", "", "", one, two, three]
    assert {r.source: r.text for r in cut}["w"] == three
