"""The corpus operators against plain Python versions, on rows made up here."""

import math
import os
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import corpus_pipeline
import models
import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import (chat_format, decontamination, jobs, key_filter, line_dedup, near_dedup, packing, pii,
                          quality_rules, substring_dedup, suffix_dedup, url_rules)
from tidemark.session import materialize

WORDS = ["alder", "birch", "cedar", "dogwood", "elm", "fir", "ginkgo", "hazel", "ivy", "juniper"]
rng = np.random.default_rng(4)


def prose(n):
    return " ".join(f"{WORDS[k % 10]}{k}" for k in rng.integers(0, 5000, n))


SHARED, LINE = prose(60), "  Please READ the terms of this site before use \t"
EDITED = SHARED.split()
EDITED[30] = "changed"
# Personal data here is made up; "card" numbers only have a right check digit.
PRIVATE = ("mail a.b+c@x-y.example.org or c@d.e_f@g.h, 10.0.0.300 10.0.0.255.7 4111 1111 1111 1111 "
           "+1 (555) 010-9999. 4111111111111112 é@é")
DOCS = [
    (1, SHARED + "\n" + LINE), (2, prose(40) + " " + SHARED + " " + prose(30)), (3, SHARED + "\n" + LINE),
    (4, " ".join(EDITED) + "\n" + LINE), (5, None), (6, ""), (7, "\n\n " + LINE + "\r\n" + LINE), (8, LINE),
    (9, PRIVATE), (10, "ab" * 400), (11, " ".join(["again and again"] * 40)), (12, "é\u3000\x00中 " * 90),
    (13, "one two"), (14, "one two"), (15, prose(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "key", f"host{i % 2}", 5) for i, t in DOCS]
    return spark.createDataFrame(rows, "doc_id long, text string, at string, source string, n int")


def by_id(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_repeated_lines(docs):
    kept = line_dedup.drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert by_id(kept, "n_lines", "n_dropped", F.sha2("text", 256)) == models.repeated_lines(DOCS)


RUN = "line_hash long, line_check long, held_by long, keeper long"


def test_line_runs_are_merged(spark, docs, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), min_docs=100, runs_per_level=2)
    for i in range(5, 0, -1):
        runs.add(spark.createDataFrame([(7, 7, 2, i), (i, 0, 1, i)], RUN))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {tuple(r) for r in runs.read().collect()} == {(7, 7, 10, 5), *((i, 0, 1, i) for i in range(1, 6))}
    kept = line_dedup.drop_repeated_lines(docs, batch_lines=2)
    assert by_id(kept, "n_lines", "n_dropped", F.sha2("text", 256)) == models.repeated_lines(DOCS)


def test_settled_lines_are_not_added_again(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), min_docs=3)
    for batch in ([(1, 1, 3, 90), (2, 2, 2, 80)], [(1, 1, 5, 70), (2, 2, 1, 70), (1, 9, 1, 60)],
                  [(1, 1, 1, 50), (2, 2, 4, 50)]):
        runs.add(spark.createDataFrame(batch, RUN))
    sizes = [spark.read.parquet(path).count() for path in runs.levels[0]]
    assert sizes == [2, 2, 0]
    assert {tuple(r) for r in runs.read().collect()} == {(1, 1, 3, 90), (2, 2, 3, 80), (1, 9, 1, 60)}


def test_batches_of_lines_double(spark):
    borders = line_dedup.batch_borders(spark.range(1000).select(F.col("id").alias("doc_id")), 100)
    assert len(borders) == 4
    assert all(abs(found - wanted) <= 11 for found, wanted in zip(borders, [900, 800, 600, 200]))
    assert line_dedup.batch_borders(spark.range(0).select(F.col("id").alias("doc_id")), 100) == []


def test_repeated_passages(docs):
    kept = substring_dedup.drop_repeated_passages(docs)
    assert by_id(kept, "n_words", "n_removed", F.sha2("text", 256)) == models.repeated_passages(DOCS)


def test_repeated_bytes(docs):
    kept = suffix_dedup.drop_repeated_bytes(docs)
    assert by_id(kept, "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)) == models.repeated_bytes(DOCS)


def test_suffixes_are_sorted():
    text = np.concatenate([[0], rng.integers(1, 4, 3000), np.zeros(300)]).astype(np.uint8)
    wanted = np.zeros(len(text), bool)
    wanted[1:2500] = True
    order = suffix_dedup.sort_suffixes(text, wanted)
    found = [text[i:i + 200].tobytes() for i in order]
    assert sorted(order) == list(range(1, 2500)) and found == sorted(found)


def test_quality_features(docs):
    judged = quality_rules.judge_documents(docs)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert by_id(judged, *(f"quality.{n}" for n in names)) == {i: models.text_features(t) for i, t in DOCS}
    kept = by_id(judged, "quality.kept")
    assert kept[2] == (True,) and kept[5] == kept[11] == (False,)


def test_personal_data_by_form(docs):
    found = {r.doc_id: {(s.kind, s.start, s.end) for s in r.spans if s.by_form}
             for r in pii.find_personal_data(docs).collect()}
    counts = {i: tuple(Counter(k for k, _, _ in s)[kind] for kind in pii.KINDS) for i, s in found.items()}
    assert counts == {i: v[:4] for i, v in models.personal_data(DOCS).items()}


def test_context_reveals_identifiers(spark):
    # Made-up accounts: the word "contact:" mostly stands in front of addresses.
    rows = [(i, f"contact: user{i}@mail.example.com today") for i in range(30)]
    rows.append((99, "contact: user-7734-xk today, room number 12345678"))
    spans = {r.doc_id: r.spans for r in pii.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, s.start, s.end, s.by_form) for s in spans[99]] == [("email", 9, 21, False)]


def test_context_reaches_over_wide_gaps_and_long_words(spark):
    # Made-up accounts in aligned columns, behind a long label, and of many characters.
    label, long = "account-" * 8 + ":", "user-7734-" * 9
    rows = [(i, f"contact:{' ' * 60}user{i}@mail.example.com {label} user{i}@mail.example.org") for i in range(30)]
    rows += [(97, f"contact:{' ' * 60}user-7734-xk"), (98, f"{label} user-7734-xk"), (99, f"contact: {long}"),
             (100, f"{label[20:]} user-7734-xk")]
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in pii.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert spans[97] == [("email", 68, 80)] and spans[98] == [("email", 66, 78)]
    assert spans[99] == [("email", 9, 99)] and spans[100] == []


def test_near_duplicates(docs):
    classes = by_id(near_dedup.near_duplicate_classes(docs), "class_id")
    together = {1: 1, 3: 1, 4: 1, 13: 13, 14: 13}
    assert {i: c for i, (c,) in classes.items()} == {i: together.get(i, i) for i, _ in DOCS}


def test_first_stages_keep_columns_of_any_name(spark):
    rows = [(i, f"{prose(40)}\n{LINE}", "host", 7, "good", 3, 4) for i in range(6)] + [(9, "few words", "host", 7, "bad", 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, Quality string, "
                                       "n_lines int, n_dropped int")
    good = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert good.columns == docs.columns and sorted(map(tuple, good.collect())) == rows[:6]
    shorter = corpus_pipeline.drop_common_lines(spark, good, "")
    assert shorter.columns == docs.columns
    expected = [(i, t if i == 5 else t.split("\n")[0]) for i, t, *_ in rows[:6]]
    assert sorted(map(tuple, shorter.collect())) == [(i, t, "host", len(t), "good", 3, 4) for i, t in expected]


def test_one_row_of_each_group_stays(spark):
    other = prose(60)
    rows = [(1, SHARED), (1, " ".join(EDITED)), (1, other), (2, SHARED), (None, SHARED), (None, other), (None, other)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    first = [r for r in kept if r[0] == 1 and r[1] != other]
    assert len(first) == 1 and first[0] in rows[:2]
    assert Counter(kept) == Counter([*first, (1, other), (None, SHARED), (None, other)])


def test_rows_without_copies_are_not_moved(spark):
    ids = [k * 211 % 500 for k in range(500)]
    rows = [(i, SHARED if i % 50 == 0 else prose(40)) for i in ids]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    kept = [r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept) == [i for i in range(500) if i == 0 or i % 50]
    places = [ids.index(i) for i in kept]
    assert sum(a > b for a, b in zip(places, places[1:])) < 50  # a shuffle by key would mix all


def test_texts_without_a_shared_band_are_not_moved(spark, monkeypatch):
    plans = {}

    def step(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, job)

    monkeypatch.setattr(near_dedup, "step", step)
    rows = [(i, SHARED + f" {i}" if i < 5 else prose(40)) for i in range(50)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_id(found, "class_id") == {i: (0 if i < 5 else i,) for i in range(50)}
    # The innermost join only looks whether a row can have a partner.
    joins = [line for line in plans["compared-texts"].splitlines() if "Join " in line]
    assert "LeftSemi" in joins[-1] and "broadcast" in joins[-1]


def test_rows_that_may_match_keys(spark):
    rows = [(k, k % 7, f"text {k}") for k in range(20000)] + [(None, 3, "no id"), (None, 3, "again"), (None, 4, "no id")]
    rows = spark.createDataFrame(rows, "a long, b long, text string")
    for condition in ("a % 20 = 5", "a = 77", "a is null and b = 3", "false"):
        keys = materialize(rows.filter(condition).select("a", "b"), "keys")
        may, cannot = (Counter(map(tuple, part.collect())) for part in key_filter.split_by_keys(rows, keys, ["a", "b"]))
        assert may + cannot == Counter(map(tuple, rows.collect()))
        wanted = Counter(map(tuple, rows.filter(condition).collect()))
        assert wanted <= may
        assert (may - wanted).total() < 20003 / 8


def test_signatures_estimate_weighted_similarity():
    shingles = rng.integers(1, 2**63, 400, dtype=np.uint64)
    a, b = rng.integers(1, 9, 400), rng.integers(1, 9, 400)
    text = np.repeat([0, 1], 400)
    agree = []
    for k in range(40):
        both = near_dedup.signatures(text, np.tile(shingles + np.uint64(k), 2), np.append(a, b), 2)
        agree.append((both[0] == both[1]).mean())
    assert abs(np.mean(agree) - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicates_equal_all_pairs(spark):
    """Groups of copies with so many edits that their pairs lie around the threshold."""
    rows = []
    for _ in range(6):
        original = np.array(prose(int(rng.integers(30, 160))).split() + ["over", "and"] * 8, dtype=object)
        for share in rng.choice([0, 0.01, 0.02, 0.03, 0.05], 40):
            copy = original.copy()
            changed = rng.random(len(copy)) < share
            copy[changed] = [f"x{k}" for k in rng.integers(0, 40, changed.sum())]
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = by_id(near_dedup.near_duplicate_classes(docs), "class_id")
    expected = models.near_duplicate_classes(rows)
    assert {i: c for i, (c,) in found.items()} == expected
    assert 12 < len(set(expected.values())) < len(rows) - 60


def test_packing(docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = set()
    for i, text in DOCS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected |= {(i, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096].tobytes()))
                     for k in range(0, len(ids), 4096)}
    placed = packing.pack_documents(docs, path).collect()
    assert {tuple(r)[:5] for r in placed} == expected and len(placed) == len(expected)


def test_word_ids_are_the_library_s():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made-up words: the last vocabulary entries, special tokens inside of texts, and
    # every character between letters.
    words = ["jekyll", "\U0001F491", "a<|endoftext|>B", "<|startoftext|><|endoftext|>", "<|EndOfText|>", "\u3000", "x"]
    words += [f"a{chr(c)}B" for c in range(0x21, 0x20000) if not 0xD800 <= c < 0xE000]
    ids, borders = packing.WordTokens(path).ids(words)
    expected = [e.ids for e in library.encode_batch(words, add_special_tokens=False)]
    assert [part.tolist() for part in np.split(ids, borders[:-1])] == expected
    assert expected[0] == [49405] and expected[3] == [49406, 49407]


def test_places_are_gapless_and_few():
    lengths = rng.integers(1, 4097, 4000)
    sequence, offset = packing.place_pieces(lengths, 4096)
    for s in range(sequence.max() + 1):
        at = np.argsort(offset[sequence == s])
        sizes = lengths[sequence == s][at]
        assert (np.sort(offset[sequence == s]) == np.cumsum(sizes) - sizes).all() and sizes.sum() <= 4096
    assert sequence.max() + 1 <= 1.02 * math.ceil(lengths.sum() / 4096)


def test_leaks_with_edits(spark):
    item = prose(35)
    changed = item[:50] + "zz" + item[52:120] + item[121:]
    opening = prose(50) + "\n"
    docs = spark.createDataFrame(
        [(1, opening + item.upper()), (2, changed), (3, prose(200)), (4, None), (5, item[:100])],
        "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r[2:] for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7] == (len(opening), len(opening) + len(item), 0)
    start, end, edits = found[2, 7]
    assert (start, end) == (0, len(changed)) and 2 <= edits <= 3


def test_leaks_of_a_part(spark):
    item = prose(300)
    half = item[700:1500]
    docs = spark.createDataFrame([(1, "before " + half + " after"), (2, item), (3, prose(300))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = [tuple(r) for r in decontamination.find_leaks(docs, benchmark).collect()]
    assert [r for r in found if r[0] != 1] == [(2, 7, 0, len(item), 0)]
    parts = [r for r in found if r[0] == 1]
    assert len(parts) >= 10 and all(r[1] == 7 and r[3] > 7 and r[2] < 807 for r in parts)
    assert min(r[2] for r in parts) < 7 + 64 and max(r[3] for r in parts) > 807 - 64


def test_half_of_a_short_item_leaks(spark):
    item = prose(60)[:390]
    docs = spark.createDataFrame([(1, "before " + item[:195]), (2, item[195:]), (3, item[:90] + prose(90))],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, benchmark).collect()} == {1, 2}


def test_bands_count_every_common_gram():
    """Runs of one character and other patterns, against counting pair by pair."""
    items = ["-" * 60, "ab" * 20 + "-" * 25, "some words ---------- and more words"]
    index = SimpleNamespace(**decontamination.index_items([1, 2, 3], items, 0.1))
    text = "x" + "-" * 150 + "ab" * 40 + "-" * 9 + items[2] + "-" * 30
    pairs = Counter()
    for k, item in enumerate(items):
        for i in range(len(text) - 7):
            for j in range(len(item) - 7):
                if text[i:i + 8] == item[j:j + 8]:
                    band = (i - j) // index.width
                    pairs.update([(k, band * index.width), (k, (band - 1) * index.width)])
    found = decontamination.candidates(index, np.frombuffer(text.encode(), np.uint8))
    assert set(zip(*map(np.ndarray.tolist, found))) == {at for at, n in pairs.items() if n >= index.shared[at[0]]}


def test_long_runs_are_searched_in_little_memory():
    index = SimpleNamespace(**decontamination.index_items([1], ["-" * 120], 0.1))
    text = np.full(1_000_000, ord("-"), np.uint8)
    tracemalloc.start()
    item, _ = decontamination.candidates(index, text)
    assert len(item) > 50_000 and tracemalloc.get_traced_memory()[1] < 200 << 20
    tracemalloc.stop()


def test_leaking_texts_go_whatever_their_id(spark, tmp_path):
    item = prose(35)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (1, item), (1, "clean"), (None, "clean"), (2, None)],
                                 "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "clean"), (None, "clean"), (2, None)])


def test_conversations_read_back(spark):
    # Made-up turns that imitate the template's own marks.
    rows = [(1, 0, "user", "<|end|> \\<|role:x|>\\"), (1, 1, "user", None), (1, 2, "assistant", "a|>\\|>b"),
            (1, 2, "assistant", "a|>\\|>b"), (2, None, None, "x"), (None, 3, "assistant", "<|more|>")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r[0]: tuple(r)[1:5] for r in chat_format.conversation_digests(turns).collect()}
    assert got == models.conversations(rows)


def test_url_rules(spark):
    urls = ["http://www.Example.com/en/a?b", "https://example.com/en/", "x://a.example.com/en", "http://net/es/1#/",
            "no address", None, "http://notexample.com/en/", "http://example.com?q=/en/", "http:///x", "a://b.com/\n/"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(jobs.CRAWL_RULES, "host string, path string, verdict string")
    got = [tuple(r) for r in url_rules.apply_url_rules(pages, rules).collect()]
    assert len(got) == len(urls) + 1
    assert {r[0]: r[1:] for r in got} == {i: models.url_verdict(u, jobs.CRAWL_RULES) for i, u in enumerate(urls)}


@pytest.mark.parametrize("operator", [
    line_dedup.drop_repeated_lines, substring_dedup.drop_repeated_passages, suffix_dedup.drop_repeated_bytes,
    quality_rules.judge_documents, pii.find_personal_data, near_dedup.near_duplicate_classes,
    lambda d: packing.pack_documents(d), lambda d: decontamination.find_leaks(d, d.withColumnRenamed("doc_id", "item_id"))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
