"""Repeated lines, whitening and hard negatives against brute force."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import hard_negatives, line_dedup, whitening
from quarry.llm.vectors import whole_vectors

SPACE = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def _without_repeated(texts):
    """What is left of each (id, text), worked out plainly."""
    holders = defaultdict(list)
    for i, (_, text) in enumerate(texts):
        for key in {_key(line) for line in (text or "").split("\n")}:
            holders[key].append(i)
    out = []
    for i, text in texts:
        lines = (text or "").split("\n")
        left = []
        for line in lines:
            rows = holders[_key(line)]
            ids = [texts[r][0] if texts[r][0] is not None else -(2**63) for r in rows]
            drop = len(_key(line)) >= 40 and len(rows) >= 5 and (i if i is not None else -(2**63)) != max(ids)
            if not drop:
                left.append(line)
        out.append((i, len(lines), len(lines) - len(left), "\n".join(left)))
    return out


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(3)
    common = [f"A line of text, number {i:03d}, of which there are many copies{'É' * (i % 3)}" for i in range(60)]
    common += ["x" * 39, "É" * 40, "é" * 40, "  "]
    texts = [(None, common[0]), (None, None), (3, ""), (3, "\n\n"), (4, "\n".join(common * 300))]
    for i in range(10, 300):
        lines = [rng.choice(common) for _ in range(rng.randrange(4))] + [f"own line {i} " * 6] * 2
        lines = [rng.choice(["", " ", "\t\r"]) + (line.upper() if rng.random() < 0.2 else line) for line in lines]
        texts.append((i, "\n".join(lines)))
    texts += [texts[20]] * 3  # repeated rows
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as n_lines", "'a' as dropped", "2 as `row`")
    made = line_dedup.drop_repeated_lines(docs)
    assert made.columns == ["doc_id", "text", "dropped", "row", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in made.collect()]
    assert sorted(got, key=repr) == sorted(_without_repeated(texts), key=repr)
    assert sum(g[2] for g in got) > 100
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_query_of_repeated_lines(spark, sf0001):
    rows = line_dedup.deduplicated_documents(spark, sf0001).collect()
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    expected = {(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in _without_repeated(texts)}
    assert {tuple(r) for r in rows} == expected


def test_places_of_a_perfect_hash_have_no_gap():
    high, low = np.random.default_rng(1).integers(0, 2**64, (2, 5000), dtype=np.uint64)
    made = line_dedup.PerfectHash.build(high, low)
    assert sorted(made.places(high, low)) == list(range(5000))
    assert sum(made.sizes) < 4 * 5000


@pytest.fixture()
def odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(v) for v in rng.standard_normal(12) * np.arange(1, 13)], i % 3) for i in range(400)]
    rows += [(500 + i, rows[7][1], i % 3) for i in range(200)]  # one very common vector
    rows += [rows[8], rows[8]]  # repeated rows
    rows += [(900, None, 1), (901, [], 1), (902, [1.0] * 5, 1), (903, [None] + [1.0] * 11, 1), (904, [float("nan")] * 12, 0)]
    rows += [(905, [0.0] * 12, 2), (906, [float("inf")] * 12, 2), (907, [1.0] * 12, None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "'old' as deviation", "1 as x")


def test_whitening_equals_a_full_decomposition(odd_vectors):
    rows = whole_vectors(odd_vectors, 64, 1_000_000)
    model = whitening.fit_whitening(rows, 5)
    made = whitening.whiten(rows, model).orderBy("vec_id").collect()
    x = np.array([r.x for r in made])
    assert len(made) == 604
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    assert (model.count, model.sums) == (n, sums.tolist())
    assert [r.deviation for r in made] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    centred = fit - 1_000_000 - (sums - n * 1_000_000) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (x - 1_000_000 - (sums - n * 1_000_000) / n) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = np.array([r.whitened for r in made])
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-9
    assert np.allclose(model.values / model.trace, values[::-1][:5] / values.sum())
    assert model.identity_error < 1e-10


def test_whitening_without_spread(spark, odd_vectors):
    assert whitening.fit_whitening(whole_vectors(odd_vectors.limit(0), 64)) is None
    same = whole_vectors(odd_vectors.filter("vec_id between 500 and 600"), 64)
    model = whitening.fit_whitening(same)
    assert model.count == 1 and not len(model.values)
    assert {(r.deviation, len(r.whitened)) for r in whitening.whiten(same, model).collect()} == {(0, 0)}
    flat = spark.createDataFrame([(i, [i, 2 * i, 0]) for i in range(9)], "vec_id long, x array<long>")
    assert len(whitening.fit_whitening(flat).values) == 1


@pytest.mark.parametrize("spectrum", [np.ones(40), np.arange(1.0, 41.0), 0.5 ** np.arange(40.0), np.r_[1e6, np.ones(39) + np.arange(39) * 1e-7]])
def test_leading_eigenpairs_are_certified(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    made = turn * spectrum @ turn.T
    values, axes = whitening.leading_eigenpairs(lambda q: made @ q, 40, 4)
    assert np.allclose(values, np.sort(spectrum)[::-1][:4])
    assert np.abs(made @ axes - axes * values).max() < 1e-12 * spectrum.max()


def _mined(rows, anchors):
    out = set()
    for a, label, x in anchors:
        scored = [(-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(s, i) for s, i, other in scored if other != label and 80 * p >= 100 * s >= 100 * p]
            out |= {(a, positive, rank + 1, i, -p, -s) for rank, (s, i) in enumerate(fits[:5])}
    return out


def test_hard_negatives_equal_brute_force(odd_vectors, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_SEARCHES", 7)
    rows = whole_vectors(odd_vectors, 256)
    kept = [(r.vec_id, r.label, np.array(r.x)) for r in rows.dropna(subset=["label"]).collect()]
    got = hard_negatives.hard_negatives(rows, rows.filter("vec_id % 9 = 0")).collect()
    anchors = {k[0]: k for k in kept if k[0] % 9 == 0}.values()
    assert {tuple(r) for r in got} == _mined(kept, anchors)
    assert len(got) > 300
    assert hard_negatives.hard_negatives(rows, rows.limit(0)).count() == 0


def test_summaries_bound_inner_products():
    a, b = np.random.default_rng(6).integers(-99, 99, (2, 50, 13))
    for parts in hard_negatives.SEGMENTS:
        (mean, spread), (means, spreads) = (hard_negatives.summaries(x, parts) for x in (a, b))
        assert (np.abs(a @ b.T - mean @ means.T) <= spread @ spreads.T + 1e-6).all()
