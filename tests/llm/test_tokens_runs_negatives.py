"""Token ids, word runs and hard negatives against other libraries and brute force, on
small rows made up here."""

import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from landfall.llm import byte_bpe, hard_negatives, jobs, word_runs

ALPHABET = "aabbee  \n\t'sthé漢字ก🙂12.,-=_ "
ODD_TEXTS = [None, "", " ", " \n\t ", "a", "x" * 3000, "漢字かな" * 300, "=" * 700 + "a", "<|endoftext|>", "aé b " * 9000, "a", "a"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i if i < 9 else None, t, "en") for i, t in enumerate(ODD_TEXTS)] + [(1, "again", None), (1, "again", None)]
    # extra columns named like those that the operators make
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumns({c: F.lit(1) for c in ("tokens", "runs", "decoded")})


def test_token_ids_equal_the_public_library(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PORTION", 40)  # so that texts are cut into portions
    monkeypatch.setattr(byte_bpe, "LONGEST_ROW", 64)
    bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.rank, special_tokens={})
    rng = random.Random(1)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(ALPHABET, k=rng.randint(0, 90))) for _ in range(1500)]
    texts += ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 200))) for _ in range(300)]
    ids, counts = bpe.encode(texts)
    own = np.split(ids, np.cumsum(counts)[:-1])
    assert [x.tolist() for x in own] == [library.encode_ordinary(t) for t in texts]
    assert [byte_bpe.decoder(byte_bpe.read_ranks()).join(x).decode() for x in own] == texts


def test_tokens_of_odd_rows_decode_to_their_texts(odd_docs):
    tokens = byte_bpe.encode_texts(odd_docs)
    found = byte_bpe.decode_tokens(tokens.withColumn("text", F.lit("kept"))).collect()
    expected = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    assert sorted(((r["doc_id"], r["decoded"].decode()) for r in found), key=str) == sorted(expected, key=str)
    assert all(r["text"] == "kept" for r in found)
    assert byte_bpe.decode_tokens(byte_bpe.encode_texts(odd_docs.limit(0))).collect() == []


def all_runs(words, min_words, min_repeats):
    """Every stretch with each period, tried one by one."""
    found = set()
    for p in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            n = j - i + p
            shorter = any(all(words[k] == words[k + q] for k in range(i, i + n - q)) for q in range(1, p))
            if j > i and n >= max(min_words, min_repeats * p) and not shorter:
                found.add((i, p, n))
            i = j + 1
    return sorted(found)


@pytest.mark.parametrize("min_words, min_repeats", [(6, 4), (5, 3), (4, 2), (9, 4)])
def test_word_runs_match_brute_force(min_words, min_repeats):
    rng = random.Random(min_words)
    texts = []
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 60):
            words += rng.choices("abc", k=rng.randint(1, 5)) if rng.random() < 0.5 else rng.choices("ab", k=rng.randint(1, 5)) * rng.randint(2, 7)
        texts.append(words)
    found, kept = word_runs.collapse_texts([" ".join(t).encode() for t in texts], min_words, min_repeats)
    for words, runs, rest in zip(texts, found, kept):
        expected = all_runs(words, min_words, min_repeats)
        assert [(r["start"], r["period"], r["length"]) for r in runs] == expected
        dropped = {i for start, p, n in expected for i in range(start + p, start + n)}
        assert rest == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_word_runs_of_odd_rows(odd_docs):
    found = {r["doc_id"]: r for r in word_runs.collapse_runs(odd_docs).collect() if r["doc_id"] is not None}
    assert word_runs.collapse_runs(odd_docs).count() == odd_docs.count()
    assert all(found[i]["runs"] == [] for i in range(9))
    assert found[0]["collapsed"] == found[3]["collapsed"] == ""
    assert word_runs.collapse_runs(odd_docs.limit(0)).collect() == []
    long_run = word_runs.collapse_runs(odd_docs.filter("length(text) = 45000")).first()
    assert [tuple(r) for r in long_run["runs"]] == [(0, 18000, 2)] and long_run["collapsed"] == "aé b"


def test_run_report_names_the_run_with_most_repeats(spark):
    docs = spark.createDataFrame([(1, "x " + "a b " * 4 + "c " * 9), (2, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in jobs.word_run_report(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 9, 9, 1, 9000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None) and rows[2]["runs_sha256"] == rows[2]["collapsed_sha256"]


def vector_rows(rng, n, width, scale):
    rows = []
    for i in range(n):
        vector = [rng.gauss(0, 1) * scale for _ in range(width)]
        rows.append((i, vector if i % 5 else [scale] * width, i % 3))  # a fifth are the same vector
    return rows


def brute_negatives(rows, positives, negatives):
    found = []
    whole = {i: [int(np.floor(x * 256)) for x in v] for i, v, _ in rows}
    label = {i: own for i, _, own in rows}
    for a in (i for i in whole if i % 10 == 0):
        score = {i: sum(x * y for x, y in zip(whole[a], v)) for i, v in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:positives]:
            fit = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(fit[:negatives])]
    return sorted(found)


@pytest.mark.parametrize("scale", [0.1, 40.0, 300_000.0])  # scores beyond 2**24 and 2**53 too
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ROWS", 70)  # so that there are several cells and blocks
    monkeypatch.setattr(hard_negatives, "ANCHORS", 12)
    monkeypatch.setattr(hard_negatives, "SHARE", 3)
    rows = vector_rows(random.Random(3), 240, 10, scale)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("low", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 3, 4)


def test_hard_negatives_leave_odd_vectors_out(spark):
    nan, many = float("nan"), [[0.1 * i + 0.1] * 2 for i in range(8)]
    good = [(i, v, i % 2) for i, v in enumerate(many)]
    odd = [(10, None, 1), (20, [0.5, None], 0), (30, [nan, 0.5], 0), (40, [float("inf"), 1.0], 1), (50, [], 0), (60, [0.5, 0.5], None), (None, [0.5, 0.5], 0)]
    schema = "vec_id long, embedding array<float>, label int"
    mine = lambda rows: sorted(map(tuple, hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") % 10 == 0).collect()))
    expected = mine(good)
    assert expected and mine(good + odd) == mine(good + good[:3]) == expected
    assert mine(odd) == [] and mine([]) == []
