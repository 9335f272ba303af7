"""Near duplicates, repeated passages and similar vectors against brute force."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from catlens.llm import near_duplicates, nearest, passages, similar_vectors
from catlens.llm.graph import components


def words(r, n):
    return [f"w{x}" for x in r.integers(0, 5000, n)]


def test_groups_equal_brute_force(spark):
    r = np.random.default_rng(1)
    texts = []
    for _ in range(12):
        base = words(r, 150)
        for _ in range(8):
            copy = list(base)
            for k in r.integers(0, 150, r.integers(0, 4)):
                copy[k] = "changed"
            texts.append(" ".join(copy))
    texts += ["", None, "", "!!!", "!!!", "two words", "Two words.", "long " * 5000]
    texts += [" ".join([once] * n) for once in (" ".join(words(r, 60)) for _ in range(5)) for n in (1, 2)]  # less than 0.8 alike by weight
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, kept int").repartition(4)
    flat = near_duplicates.document_frequencies(docs)
    sets = [near_duplicates.weighted_set(t, flat) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if texts[a] and (texts[a] == texts[b] or near_duplicates.similarity(sets[a], sets[b]) >= 0.8):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.group(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: r.group_id for r in rows if r.doc_id is not None} == dict(enumerate(group))
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows if r.doc_id is not None)


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    r = np.random.default_rng(9)
    base, texts = words(r, 100), []
    for k in range(90):
        copy = list(base)
        for at in r.choice(100, k % 9, replace=False):
            copy[at] = f"new{r.integers(10)}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    weighted = [near_duplicates.weighted_set(t, near_duplicates.document_frequencies(docs)) for t in texts]
    alike = near_duplicates.similarities(weighted[:40], weighted[40:])
    assert np.allclose(alike, [[near_duplicates.similarity(a, b) for b in weighted[40:]] for a in weighted[:40]], atol=1e-5)
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if near_duplicates.similarity(weighted[a], weighted[b]) >= 0.8:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert {r.doc_id: r.group_id for r in near_duplicates.group(docs).collect()} == dict(enumerate(group))
    assert near_duplicates.group(docs.limit(0)).collect() == []


def test_linked_texts_are_not_searched_again(spark, monkeypatch):
    r, seen = np.random.default_rng(4), []
    bases = [words(r, 100) for _ in range(5)]
    texts = [" ".join([*base, f"end{k}"]) for base in bases for k in range(6)]  # one link to a leader joins each of them
    monkeypatch.setattr(near_duplicates, "components", lambda edges: seen.append(edges.count()) or components(edges))
    found = near_duplicates.group(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {x.doc_id: x.group_id for x in found} == {i: i // 6 * 6 for i in range(30)}
    assert seen[0] >= 25 and sum(seen[1:]) == 0


def test_draws_agree_as_often_as_sets_are_similar():
    r, agreed, similar = np.random.default_rng(2), [], []
    for _ in range(60):
        x = np.unique(r.integers(1, 2**63, 300).astype(np.uint64))
        w = r.choice([0.5, 1, 2], len(x)).astype(np.float32)
        a, b = (x[40:], w[40:]), (x[:-40], w[:-40])
        agreed.append((near_duplicates.draws(*a) == near_duplicates.draws(*b)).mean())
        similar.append(near_duplicates.similarity(a, b))
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.04


def test_packed_sets_stay_sets():
    one = np.array([5, 1 << 33, (1 << 33) + 7, 1 << 40], np.uint64), np.array([1, 0.75, 1, 2], np.float32)
    shingle, weight = near_duplicates.unpacked(*near_duplicates.packed(one))
    assert (shingle.tolist(), weight.tolist()) == ([0, 2, 256], [1, 1.75, 2])
    assert near_duplicates.similarity((shingle, weight), (shingle[1:], weight[1:])) == 3.75 / 4.75
    none = near_duplicates.unpacked(*near_duplicates.packed((one[0][:0], one[1][:0])))
    assert [len(x) for x in none] == [0, 0]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(60, 61), (61, 60), (70, 70)], "a long, b long")
    assert {(r.node, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(51)} | {(60, 60), (61, 60)}


def test_removed_bytes_equal_brute_force(spark):
    r = np.random.default_rng(3)
    word = lambda n: " ".join(words(r, n))
    shared, edge = word(80), word(60)[:200]
    texts = [word(50) + shared + word(40), shared + word(10), "é" + edge + "x", word(20) + edge, edge[:199], "ab " * 300,
             word(100), "same " + word(70), None, "", edge[1:] + "!"]
    texts.append(texts[7])
    counts = {}
    raw = [(t or "").encode() for t in texts]
    for x in raw:
        for i in range(len(x) - 199):
            counts[x[i : i + 200]] = counts.get(x[i : i + 200], 0) + 1
    rows = {r.doc_id: r for r in passages.remove_repeats(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()}
    for i, x in enumerate(raw):
        gone = np.zeros(len(x) + 1, int)
        for k in range(len(x) - 199):
            if counts[x[k : k + 200]] > 1:
                gone[k : k + 200] = 1
        assert rows[i].kept == bytes(b for b, g in zip(x, gone, strict=False) if not g)
        assert rows[i].n_spans == int((np.diff(gone, prepend=0) == 1).sum())
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(x), gone.sum())


def test_suffixes_are_in_order():
    r = np.random.default_rng(4)
    data = r.integers(97, 99, 3000).astype(np.uint8)
    start = r.integers(0, 2800, 200)
    group = np.sort(r.integers(0, 5, 200))
    order = passages.suffix_order(passages.Hashed(data), start, start + 150, group)
    key = [(group[i], data[start[i] : start[i] + 150].tobytes()) for i in order]
    assert key == sorted(key)


def vectors(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(400, 16))
    x[200:300] = x[:100] + r.normal(size=(100, 16)) * 0.05
    x[300:320] = x[0]
    rows = [(i, v.tolist(), int(i % 200 % 3)) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0], 1), (904, x[5].tolist(), None), (905, [None] * 16, 1)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


def test_links_equal_brute_force(spark):
    x, table = vectors(spark)
    label = np.arange(400) % 200 % 3
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    links, component = linked.sum(1) - 1, np.arange(400)
    while (lower := np.where(linked, component, 400).min(1)).tolist() != component.tolist():
        component = lower
    rows = {r.vec_id: r for r in similar_vectors.link(table).collect()}
    assert len(rows) == 406
    assert [rows[i].n_links for i in range(400)] == links.tolist()
    assert [rows[i].component_id for i in range(400)] == component.tolist()
    assert [rows[i].kept for i in range(400)] == (component == np.arange(400)).tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(900, 906))


def test_vectors_are_compared_within_each_length(spark):
    held = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]), (4, [1.0, 0.0]), (5, [1.0, 0.01]), (5, [1.0, 0.01]), (6, [0.0, 1.0]), (7, [2.0])]
    table = spark.createDataFrame([(*x, 1, "own") for x in held], "vec_id long, embedding array<double>, label int, vec string")
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in similar_vectors.link(table).collect()) == [
        (1, 1, 1), (2, 1, 1), (3, 0, 3), (4, 2, 4), (5, 2, 4), (5, 2, 4), (6, 0, 6), (7, 0, 7)]
    found = nearest.search(table.dropDuplicates(["vec_id"]), F.col("vec_id").isin(1, 4, 7), k=2)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == [(1, 1, 2), (1, 2, 3), (4, 1, 5), (4, 2, 6)]


def test_neighbours_mostly_equal_brute_force(spark):
    x, table = vectors(spark)
    rows = nearest.search(table, F.col("vec_id") % 20 == 0).collect()
    # row 904 repeats row 5 and takes part: a label is not needed here
    x, ids = np.vstack([x, x[5]]), [*range(400), 904]
    hits = 0
    for q in range(0, 400, 20):
        d = np.sqrt(((x - x[q]) ** 2).sum(1))
        best = sorted((d[k], i) for k, i in enumerate(ids) if i != q)[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11))
        hits += len({i for _, i in best} & {i for _, i, _ in own})
    assert hits >= 0.9 * 200


def test_neighbours_are_found_beside_many_copies(spark):
    r = np.random.default_rng(1)
    x = r.normal(size=(5000, 64))
    x[:1667] = x[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for row in nearest.search(table, F.col("vec_id") % 50 == 49, fitted_on=2048).where("query_id >= 1667").collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    hits = 0
    for q, own in found.items():
        d = ((x - x[q]) ** 2).sum(1)
        d[q] = np.inf
        last = np.sort(d)[9]
        hits += sum(d[i] <= last for i in own)
    assert len(found) == 67
    assert hits >= 0.9 * 10 * len(found)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    none = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert near_duplicates.group(docs).count() == 0
    assert passages.remove_repeats(docs).count() == 0
    assert similar_vectors.link(none).count() == 0
    assert nearest.search(none, F.lit(True)).count() == 0
