"""Resampling, whitening and quality rules against plain versions on small tables."""
# Every text and vector in this module is made up for the test, the broken and shouting ones included.

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from salesmart.llm import jobs, quality_rules, resampling, whitening

DOC = "doc_id long, text string, score double, row string, n_words long"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    random.seed(11)
    word = ["".join(random.choices("abcdeéß7", k=random.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(random.choices(word, k=random.choice([1, 2, 19, 20, 60, 300]))) for _ in range(50)]
    texts += [None, "", "  \n ", "!!", "x", "a\x00b c", texts[3], texts[4].upper(), "a" * 5000, "\n".join([texts[5]] * 4), "汉字 😀 " * 60, " ".join(word * 40)]
    return [(i, t, 7.5, "own", 3) for i, t in enumerate(texts)]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def plain_ranks(docs, target, buckets=10_000):
    found, wanted = {d: features(t) for d, t in docs}, [features(t) for t in target]

    def count(all_features):
        return collections.Counter(zlib.crc32(f.encode()) % buckets for _, fs in all_features for f in fs)

    s, t = count(found.values()), count(wanted)
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets)))) for b in range(buckets)]
    scores = {}
    for d, (_, fs) in found.items():
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in fs) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"7:{d}".encode()).hexdigest()[:8], 16)
        scores[d] = (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    long_enough = sorted((d for d in found if found[d][0] >= 20), key=lambda d: (-scores[d][2], d))
    rank = {d: i for i, d in enumerate(long_enough[: 25 * len(long_enough) // 100], 1)}
    return {d: (*scores[d], rank.get(d)) for d in scores}


def test_importance_matches_a_plain_version(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, DOC).repartition(3)
    target = [rows[5][1], "a b", None, ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    expected = plain_ranks([r[:2] for r in rows], target)
    for held in (resampling._MOST_WORDS, 7):  # a text longer than what is held at a time changes nothing
        monkeypatch.setattr(resampling, "_MOST_WORDS", held)
        found = resampling.importance_ranks(docs, items).collect()
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found} == expected
    drawn = resampling.resample(docs, items)
    assert drawn.columns == docs.columns
    assert {tuple(r) for r in drawn.collect()} == {r for r in rows if expected[r[0]][3]}


def test_ids_that_repeat_or_are_null_draw_each_row_for_itself(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (None, text)] * 2, "doc_id long, text string")
    found = resampling.importance_ranks(docs, docs.limit(0), percent=50).collect()
    assert len(found) == 8 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4]


def test_whitening_matches_a_dense_decomposition(spark):
    rng = np.random.default_rng(3)
    values = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12))).astype(np.float32)
    odd = [None, [], [1.0] * 5, [None] + [1.0] * 11, [math.nan] * 12, [math.inf] * 12, [3e38] * 12]
    vectors = [(i, v.tolist()) for i, v in enumerate(values)] + [(None, values[0].tolist()), (5, values[5].tolist())]
    frame = spark.createDataFrame(vectors + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<float>").repartition(4)
    fitted = whitening.Whitening.fit(frame)
    x = np.floor(1024 * np.array([v for _, v in vectors])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    eigenvalues, columns = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fitted.n == n and np.allclose(fitted.eigenvalues, eigenvalues[::-1][:8], rtol=1e-12)
    expected = ((x - sums / n) @ columns[:, ::-1] / np.sqrt(eigenvalues[::-1]))[:, :8]
    result = fitted.transform(frame)
    found = {r.vec_id: r for r in result.collect()}
    assert set(found) == {v for v, _ in vectors} and result.count() == n
    for i, (vec_id, _) in enumerate(vectors[:300]):
        assert found[vec_id].deviation == int(((n * x[i] - sums) ** 2).sum())
        assert np.allclose(np.abs(found[vec_id].whitened), np.abs(expected[i]), atol=1e-9)
    assert whitening.identity_error(result) < 1e-9


def test_components_of_awkward_covariances():
    rng = np.random.default_rng(5)
    turn, _ = np.linalg.qr(rng.standard_normal((60, 60)))
    spread = np.sort(rng.uniform(1, 100, 60))[::-1]
    equal = np.array([9.0] * 25 + [4.0] * 35)
    for values, wanted in ((spread, 60), (spread, 3), (equal, 30), (np.append(spread[:5], np.zeros(55)), 8)):
        matrix = (turn * values) @ turn.T
        found, vectors = whitening.top_eigenpairs((matrix + matrix.T) / 2, wanted)
        assert np.allclose(found, values[values > 0][:wanted], rtol=1e-10)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-9)
        assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-8)
    shifted = np.diag([3.0, -1.0, 2.0]) + np.array([[0, 9, 0], [9, 0, 0], [0, 0, 0]])
    assert whitening.positive_eigenvalues(shifted) == (np.linalg.eigvalsh(shifted) > 0).sum()


def test_text_measures_match_a_plain_version(spark, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed

    texts = [*(r[1] for r in rows), "#a <b> *c* $ | & %", "one line\n\none line\n \none line\r\n", "a b c d e f g h " * 2 + "z", "x " * 9, "    \x0b\x0c\x1c"]
    docs = spark.createDataFrame([(i, t, 0.5, "q", 1) for i, t in enumerate(texts)], "doc_id long, text string, quality double, words string, n_words long")
    found = quality_rules.quality_verdicts(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found} == {i: plain(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in found if r.base_failed)


def test_rules_agree_with_labels_they_never_saw(spark, tables_root):
    folder = os.path.join(tables_root, "sf0.01")
    labels = jobs.table(spark, folder, "labels").selectExpr("doc_id", "quality as label")
    judged = jobs.text_quality(spark, folder).join(labels, "doc_id")
    found = collections.Counter((r.label, r.kept) for r in judged.where("not base_failed").collect())
    assert found[1, True] >= 0.98 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.9 * (found[0, True] + found[0, False])


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert resampling.importance_ranks(docs, docs).isEmpty() and resampling.resample(docs, docs).isEmpty()
    assert quality_rules.quality_verdicts(docs).isEmpty()
    fitted = whitening.Whitening.fit(vectors)
    assert fitted.n == 0 and fitted.transform(vectors).isEmpty() and whitening.identity_error(fitted.transform(vectors)) == 0


def test_vectors_without_variance_have_no_components(spark):
    vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id long, embedding array<double>")
    fitted = whitening.Whitening.fit(vectors)
    assert [r.whitened for r in fitted.transform(vectors).collect()] == [[]] * 4
