"""Vector codes, phrases and linked documents against plain Python versions, on rows made up here."""

import hashlib
import os
import tracemalloc

import duckdb
import models
import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import jobs, phrases, set_links, shingle_join, vector_codes

rng = np.random.default_rng(7)


def _edited(words, share):
    words = np.array(words, dtype=object)
    changed = rng.random(len(words)) < share
    words[changed] = [f"x{k}" for k in rng.integers(0, 40, changed.sum())]
    return " ".join(words)


def _near_copies():
    """Groups of copies, edited so that many pairs lie near the threshold."""
    texts = []
    for group in range(6):
        original = [f"w{k}" for k in rng.integers(0, 300, int(rng.integers(5, 150)))]
        texts += [_edited(original, rng.choice([0, 0.01, 0.02, 0.04, 0.08])) for _ in range(40)]
    passage = " ".join(f"w{k}" for k in rng.integers(0, 300, 60))
    texts += [passage + " " + " ".join(f"y{k}" for k in rng.integers(0, 900, 9)) for _ in range(30)]
    return texts + ["", None, " \n", "One", "one", "one two three", "ONE two three four", "é È 中"]


def test_linked_documents_equal_all_pairs(spark):
    docs = [(int(i), t) for i, t in zip(rng.permutation(1000), _near_copies())]
    rows = [(i, t, -1, "n") for i, t in docs]
    df = spark.createDataFrame(rows, "doc_id long, text string, node long, size string")
    found = {r[0]: tuple(r)[1:] for r in shingle_join.similar_documents(df).collect()}
    assert found == models.shingle_components(docs)
    assert len({c for _, c in found.values()}) < len(docs) - 50


def test_linked_documents_without_ids_or_rows(spark):
    rows = [(None, "a b c d e"), (None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (3, "A b c d e")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = shingle_join.similar_documents(df).collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 3), (4, 2, 3), (4, 2, 3), (None, 2, None), (None, 2, None)]
    assert shingle_join.similar_documents(df.limit(0)).collect() == []


def test_prefixes_hold_enough_shingles():
    """However two sets overlap, their first shingles share what the search relies on."""
    for _ in range(3000):
        common = int(rng.integers(1, 120))
        only = rng.integers(0, common // 5 + 2, 2)
        if 100 * common < 85 * (common + only.sum()):
            continue
        order = rng.permutation(common + only.sum())
        x = np.sort(np.concatenate([order[:common], order[common:common + only[0]]]))
        y = np.sort(np.concatenate([order[:common], order[common + only[0]:]]))
        first = [set(s[:set_links.first_elements(len(s), 85)]) for s in (x, y)]
        assert len(first[0] & first[1]) >= set_links.sure_matches(min(len(x), len(y)), 85)


def test_sets_of_too_different_sizes_do_not_meet(spark, monkeypatch):
    # Both hold 1 to 16, as two texts with a common passage do.
    sets = {1: [*range(1, 17), *range(100, 184)], 2: [*range(1, 17), *range(200, 244)]}
    first = spark.createDataFrame([(n, len(e), e[:set_links.first_elements(len(e), 80)]) for n, e in sets.items()],
                                  "node long, size long, elements array<long>")
    whole = spark.createDataFrame(list(sets.items()), "node long, elements array<long>")
    written, step = {}, set_links.step

    def kept(df, job):
        written[job] = step(df, job)
        return written[job]

    monkeypatch.setattr(set_links, "step", kept)
    assert set_links.linked_sets(first, lambda nodes: whole.join(nodes, "node"), 80).isEmpty()
    assert written["hubs"].count() == 2 and written["stranger-pairs"].isEmpty()


def test_phrases(spark):
    words = ["of", "the", "New", "york", "city", "é中", "a", "b"]
    docs = [(lang, " ".join(w + rng.choice(["", "", "", ",", "\n", "\t", "  ", "."]) for w in
                            rng.choice(words, 300, p=[.3, .2, .1, .1, .1, .1, .05, .05])))
            for lang in ("en", "fr", None, "und") for _ in range(4)]
    docs += [("en", "new york city hall is new york city hall\x0bso " * 30), ("fr", None), (None, ""), ("de", "one")]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "lang string, text string, n int, words string")
    found = [tuple(r) for r in phrases.collocations(df, least=6, best=40).collect()]
    assert sorted(found) == sorted(models.collocations(docs, 6, 40))
    assert len(found) > 90
    assert phrases.collocations(df.limit(0)).collect() == []


def test_words_are_read_in_little_memory():
    texts = [" ".join(str(i * j) for j in range(300)) for i in range(3000)]  # 6 MB
    batch = pa.record_batch({"language": np.zeros(len(texts), np.int64), "text": texts})
    tracemalloc.start()
    words = sum(len(starts) for _, _, starts, *_ in phrases._words(batch))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 300 * len(texts) and peak < 60_000_000


def test_phrase_scores_beyond_64_bits(spark):
    a, n, left, right = 10**12 + 7, 10**14 + 3, 10**12 + 9, 10**13 + 1
    df = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert df.select(phrases._exact_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)


def _vectors():
    rows = [(int(i), rng.normal(0, 0.2, 64).astype(np.float32).tolist()) for i in rng.permutation(500)]
    rows += [(900, None), (901, [float("nan")] * 64), (902, [None] * 64), (903, [float("inf")] + [0.0] * 63), (904, [])]
    return rows + [(905, [3.0e4] * 64), (906, [-3.0e4] * 64), (907, [0.0] * 64), (908, [0.0] * 64)]


def test_vector_codes(spark):
    rows = sorted(_vectors(), key=lambda r: r[0])
    df = spark.createDataFrame([(i, v, i % 3 or None, "") for i, v in rows],
                               "vec_id long, embedding array<float>, label int, vector string")
    codes, books = vector_codes.encode_vectors(df)
    expected, model_books = models.vector_codes(rows)
    assert books.tolist() == model_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    empty, books = vector_codes.encode_vectors(df.limit(0))
    assert empty.collect() == [] and books.size == 0


def test_remembered_cells_lose_no_entry():
    book = vector_codes.Codebook(rng.integers(-200, 200, (64, 4)))
    points = rng.integers(-300, 300, (5000, 4))
    every = ((points[:, None] - book.entries[None]) ** 2).sum(axis=2)
    entry, distance = book.nearest(points)
    assert (entry == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert np.mean([len(r) for r in book.cells.values()]) < 32


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_jobs_over_tables(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_root.rstrip("/")), tables)
    read = duckdb.connect()
    docs = read.execute(f"select doc_id, lang, text from '{folder}/documents.parquet'").fetchall()
    phrases_found = [tuple(r) for r in jobs.common_phrases(spark, folder).collect()]
    assert sorted(phrases_found) == sorted(models.collocations([d[1:] for d in docs]))
    if len({d[0] for d in docs}) == len(docs):
        linked = {r[0]: tuple(r)[1:] for r in jobs.similar_documents(spark, folder).collect()}
        assert linked == models.shingle_components([(d[0], d[2]) for d in docs])
    vectors = read.execute(f"select vec_id, embedding, label from '{folder}/embeddings.parquet' order by 1, 2").fetchall()
    if len({v[0] for v in vectors}) == len(vectors):
        expected, books = models.vector_codes([v[:2] for v in vectors])
        digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
        by_label = {}
        for i, _, label in vectors:
            by_label[label] = by_label.get(label, 0) + expected.get(i, (0, 0))[1]
        assert {tuple(r) for r in jobs.vector_codes(spark, folder).collect()} == {
            (i, *expected[i], by_label[label], digest) for i, _, label in vectors if i in expected}
