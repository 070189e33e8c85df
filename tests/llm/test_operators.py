"""Operators on small made-up rows, against brute force, exact round trips or the tokenizer's
own library; every table holds NULLs, empty texts, repeated rows and a column whose name an
operator also adds."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chargegap.llm import (decontamination, language_id, line_dedup, mixing, near_duplicates, nearest, sharding,
                           token_counts, url_filter, warc)
from chargegap.session import new_run_folder

WORDS = {"en": "the of and that with from this have which their would about".split(),
         "de": "der die und das nicht mit auch eine werden können über für".split()}


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "s", "en", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, lang, 60), lang, f"s{i % 3}", "x") for i in range(60) for lang in ["de" if i % 2 else "en"]]
    copy = rows[0][1].split()
    rows += [(100, rows[0][1], "en", "s0", "x"), (101, " ".join(copy[:-1] + ["changed"]), "en", None, "x"),
             (102, None, None, "s1", "x"), (103, "", None, "s1", None), (104, "", "en", "s1", "x"), (None, "!?", "en", "s2", "x")]
    rows += [rows[3]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string")


def test_language_of_unseen_texts(docs):
    model = language_id.train(docs.where("doc_id < 40"))
    found = language_id.identify(docs, model).collect()
    assert len(found) == docs.count()
    unseen = [r for r in found if r.doc_id is not None and 40 <= r.doc_id < 60]
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in unseen)
    assert {r.lang_pred for r in found if not r.text or r.text == "!?"} == {"und"}
    assert language_id.identify(docs.limit(0), {}).collect() == []


def test_language_of_long_and_many_short_texts(spark, docs):
    """A text of several pieces is judged as a whole, and short texts each by themselves."""
    rng = random.Random(6)
    model = language_id.train(docs)
    long = prose(rng, "de", 40_000) + " " + " ".join(["the"] * 700_000)
    rows = [(0, long)] + [(i, prose(rng, "de" if i % 2 else "en", 12)) for i in range(1, 3000)]
    found = {r.n: r for r in language_id.identify(spark.createDataFrame(rows, "n long, text string").coalesce(1), model).drop("text").collect()}
    assert len(found) == 3000 and found[0].lang_pred == "en"
    assert sum(found[i].lang_pred == ("de" if i % 2 else "en") for i in range(1, 3000)) > 2900
    pieces = language_id._profiles([long], np.zeros(1, int), 1, 1024)[0][0]
    whole = language_id._trigrams([long])
    whole = language_id._bundled(whole, whole.text, 1, 1024)[0]
    assert pieces @ whole / np.linalg.norm(pieces) / np.linalg.norm(whole) > 0.999999


def test_forgotten_counts_are_counted_again(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = token_counts.Vocabulary(path)
    monkeypatch.setattr(token_counts, "_REMEMBERED", 2000)
    for text in ["漢字" * 900, "some words, then others", "x" * 3000, "some words again", ""] * 2:
        assert words.count([text]) == [len(words.model.encode(text))]
        assert len(words.known) * token_counts._ENTRY <= 4000


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = token_counts.vocabulary(path)
    rng = random.Random(2)
    texts = ["", " ", "aaaaaaa", "<s> \0 x", "漢字é𝒳", "ab" * 3000] + [
        "".join(rng.choice("the ingabn▁é漢\n") for _ in range(rng.randint(1, 50))) for _ in range(2000)]
    assert words.count(texts) == [len(t) for t in words.model.encode(texts)]
    assert {r.n_tokens for r in token_counts.count_tokens(docs.where("text is null"), path).collect()} == {0}


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(1, "http://a/ü x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None),
                                   (4, "http://b", ""), (5, "http://c", "y" * 100000), (None, "http://d", "z")],
                                  "page_id bigint, url string, html string")
    folder = new_run_folder(spark, "warc-test")
    warc.write_archive(pages, f"{folder}/records", "2026-01-01T00:00:00Z").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    found = {r.page_id: r for r in warc.read_records(index, f"{folder}/records").collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("revisit", 2, 9), 2: ("response", None, 9), 3: ("revisit", 4, 0), 4: ("response", None, 0),
        5: ("response", None, 100000), None: ("response", None, 1)}
    assert found[2].payload.decode() == "<p>é</p>"
    one = warc.read_records(index.where("page_id = 5"), f"{folder}/records").collect()
    assert [bytes(r.payload) for r in one] == [b"y" * 100000]


def test_archive_in_an_object_store(monkeypatch):
    asked = []
    monkeypatch.setattr(warc, "fs", type("Files", (), {"FileSystem": type("Any", (), {"from_uri": asked.append})}))
    for folder in ["s3a://bucket/s3a://x", "s3n://bucket/x", "hdfs://host/x", "/x"]:
        warc._store(folder)
    assert asked == ["s3://bucket/s3a://x", "s3://bucket/x", "hdfs://host/x", "/x"]


def test_benchmark_hits_equal_brute_force(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    items = {1: " ".join(texts[5].split()[7:30]), 2: "Theen, OFS", 3: None, 4: "...", 5: " ".join(texts[8].split()[:10]).upper()}
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = decontamination.find_benchmark_text(docs, bench, new_run_folder(spark, "benchmark-test")).collect()
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    for r in found:
        words, hit, hit_items = split(r.text), set(), set()
        for i, t in items.items():
            item = split(t)
            size = min(10, len(item))
            for a, b in itertools.product(range(len(item) - size + 1 if size else 0), range(len(words) - size + 1)):
                if item[a:a + size] == words[b:b + size]:
                    hit.update(range(b, b + size))
                    hit_items.add(str(i))
        assert (r.n_words, r.n_hit, r.item_ids) == (len(words), len(hit), sorted(hit_items))


def test_near_copies_group_and_others_do_not(spark, docs):
    found = near_duplicates.find_near_duplicates(docs, new_run_folder(spark, "near-test")).collect()
    groups = {r.doc_id: r.group_id for r in found}
    assert len(found) == docs.count()
    assert {i for i, g in groups.items() if g == 0} == {0, 100, 101}
    assert groups[102] == 102 and groups[104] == 103 and groups[7] == 7
    kept = near_duplicates.drop_near_duplicates(docs, new_run_folder(spark, "near-test"))
    assert kept.columns == docs.columns and kept.count() == 63


def test_different_texts_stay_when_ids_repeat_or_lack(spark):
    rng = random.Random(3)
    near = prose(rng, "en", 60)
    rows = [(5, prose(rng, "en", 60)), (5, prose(rng, "de", 60)), (None, near), (None, near + " more"), (None, near),
            (None, prose(rng, "de", 60)), (None, None), (None, None), (7, None), (8, "one"), (8, "one")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = near_duplicates.drop_near_duplicates(table, new_run_folder(spark, "near-test")).collect()
    texts = Counter(r.text for r in kept)
    assert len(kept) == 8 and texts[None] == 3 and texts[near] + texts[near + " more"] == 1
    assert all(texts[rows[i][1]] == 1 for i in (0, 1, 5, 9))


def _partition(count, links):
    group = list(range(count))
    for a, b in links:
        group = [group[a] if g == group[b] else g for g in group]
    return {tuple(i for i in range(count) if group[i] == g) for g in group}


def test_links_join_the_same_texts_as_all_pairs():
    random = np.random.default_rng(5)
    texts = []
    for original in range(12):  # made-up words; every third text repeats its first half
        words = [f"w{n}" for n in random.integers(0, 10_000, 60)]
        words = words[:30] * 2 if original % 3 == 0 else words
        for _ in range(8):
            copy = list(words)
            for place in random.integers(0, len(copy), random.integers(0, 4)):
                copy[place] = f"x{random.integers(99)}"
            texts.append(" ".join(copy))
    shingles = [near_duplicates.shingles(pa.array([t]))[1:] for t in texts]
    similar = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
               if near_duplicates.similarity(shingles[a], shingles[b]) >= near_duplicates.SIMILARITY]
    links = near_duplicates.joining_links(pa.array(texts), np.arange(len(texts)))
    assert 12 < len(_partition(len(texts), similar)) < len(texts)
    assert _partition(len(texts), links) == _partition(len(texts), similar)


@pytest.mark.parametrize("inner,outer,joined", [(1, 4, 1), (3, 1, 6), (3, 2, 6), (1, 1, 3)])
def test_buckets_of_several_parts_lose_no_link(spark, inner, outer, joined):
    """The first texts are one component already, so links are needed only from others to them."""
    component = lambda n: 0 if n < joined else n
    members = spark.createDataFrame([(1, 0, inner, outer, n, component(n)) for n in range(12)],
                                    "bucket bigint, largest bigint, inner bigint, outer bigint, node bigint, component bigint")
    contents = spark.createDataFrame([(n, f"one two three four five six {n % 3}" * 3) for n in range(12)], "node bigint, text string")
    links = [(r.a, r.b) for r in near_duplicates._compared(members, contents).collect()]
    known = [(0, n) for n in range(joined)]
    equal = [(n % 3, n) for n in range(12)]
    assert _partition(12, links + known) == _partition(12, equal + known)


def test_large_group_of_copies_meets_others_once(spark):
    """Copies of a large group are not dealt to more tasks than there are parts of other texts."""
    members = spark.range(4000).selectExpr("1L bucket", "0L largest", "8L inner", "1L outer", "id node", "if(id = 7, 7L, 0L) component")
    contents = spark.range(4000).selectExpr("id node", "'a b c d e f' text")
    plan = near_duplicates._compared(members, contents)
    assert {frozenset((r.a, r.b)) for r in plan.collect()} and all(7 in (r.a, r.b) for r in plan.collect())


def test_repeated_passage_stays_once(spark):
    rng = random.Random(9)
    passage = ".\n".join(prose(rng, "en", 8) for _ in range(12))
    rows = [(i, f"{prose(rng, 'de', 30)}.\n{passage}.\n{prose(rng, 'de', 30)}.") for i in range(4)]
    rows += [(9, prose(rng, "en", 90)), (10, None), (11, "")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table, new_run_folder(spark, "lines-test")).collect()}
    texts = dict(rows)
    assert all(found[i].text == texts[i] for i in (0, 9, 10, 11)) and found[0].repeated_words > 40
    assert all(found[i].removed_words > 40 and len(found[i].text) < len(texts[i]) for i in (1, 2, 3))
    assert found[9].repeated_words == 0


def test_passages_at_random_places_are_cut_whole(spark):
    """Every copy but the first loses the passage to its last word, with or without punctuation."""
    rng = random.Random(8)
    made_up = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    rows, rest = [], {}
    for i in range(100):
        passage = made_up(rng.randint(51, 60))
        if i % 2:
            passage = [w + rng.choice(["", "", ",", "."]) for w in passage]
        for copy in (0, 1):
            before, after = made_up(rng.randint(0, 80)), made_up(rng.randint(0, 80))
            rows.append((2 * i + copy, " ".join(before + passage + after)))
            rest[2 * i + copy] = (before + after if copy else before + passage + after, len(passage))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    for r in line_dedup.remove_repeated_passages(table, new_run_folder(spark, "lines-test")).collect():
        words, size = rest[r.doc_id]
        assert r.text.split() == words and r.repeated_words == size
        assert r.removed_words == (size if r.doc_id % 2 else 0)


def test_copy_with_other_white_space_does_not_keep_the_others(spark):
    rng = random.Random(9)
    lines = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(8)) + "." for _ in range(12)]
    rows = [(i, "\n".join(lines)) for i in range(5)] + [(5, "\r\n".join(lines))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table, new_run_folder(spark, "lines-test")).collect()}
    assert found[0].text == rows[0][1] and found[5].text == rows[5][1]
    assert all(found[i].text == "" and found[i].removed_words == 96 for i in range(1, 5))


def test_words_with_the_same_hash_are_compared(spark, monkeypatch):
    """Only equal text is cut, even where a run's hash says nothing about its words but the last."""
    monkeypatch.setattr(line_dedup, "_run_hash", lambda hashes, last: F.xxhash64(last))
    rng = random.Random(4)
    made_up = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = made_up(60)
    changed = passage[:25] + ["other"] + passage[26:]
    rows = [(i, " ".join(made_up(30) + words + made_up(30))) for i, words in enumerate([passage, changed])]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r.text.split() for r in line_dedup.remove_repeated_passages(table, new_run_folder(spark, "lines-test")).collect()}
    assert " ".join(found[0]) == rows[0][1] and "other" in found[1]


def test_runs_are_hashed_by_compiled_code(spark):
    texts = spark.createDataFrame([(1, 1, "a b c d\n", [0, 1]), (2, 2, "x b c d", [1])], "key int, doc int, text string, places array<int>")
    runs = line_dedup._runs(texts, 3)
    assert "lambdafunction" not in runs._jdf.queryExecution().executedPlan().toString()
    found = {(r.key, r.at): r.run for r in runs.collect()}
    assert len(found) == 3 and found[1, 1] == found[2, 1] != found[1, 0]


def test_chunks_are_hashed_by_compiled_code(spark):
    rng = random.Random(3)
    made_up = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage = made_up(200)
    texts = spark.createDataFrame([(n, n, " ".join(made_up(10 * n) + passage)) for n in (1, 2)], "key long, doc long, text string")
    chunks = line_dedup._chunks(texts)
    hashing = next(l for l in chunks._jdf.queryExecution().executedPlan().toString().split("\n") if " AS hash#" in l)
    assert hashing.startswith("*(") and "lambdafunction" not in hashing
    one, two = ({(r.hash, r.at - 10 * n, r.end - 10 * n) for r in chunks.where(f"doc = {n}").collect()} for n in (1, 2))
    assert len(one & two) > 10


def test_mix_meets_targets_and_agrees_on_reruns(spark, docs):
    sized = docs.select(F.col("doc_id").alias("key"), "source", mixing.count_words(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("content"))
    runs = [sorted(map(str, mixing.plan_mix(sized.repartition(n), new_run_folder(spark, "mix-test")).collect()))
            for n in (1, 5)]
    assert runs[0] == runs[1] and len(runs[0]) == docs.count()
    rows = mixing.plan_mix(sized, new_run_folder(spark, "mix-test")).collect()
    taken = Counter()
    for r in rows:
        taken[r.source] += r.size * len(r.shards)
        assert len(r.shards) <= 3
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 60
    assert mixing.mix(docs, new_run_folder(spark, "mix-test")).drop("mix_shard").columns == docs.columns


def test_mix_fills_the_gap_before_a_long_document(spark):
    """A source with one very long document meets its target in every random order."""
    rows = [(i, "a", 100, i) for i in range(200)] + [(200, "a", 9000, 200)] + [(300 + i, "b", 100, 300 + i) for i in range(100)]
    sized = spark.createDataFrame(rows, "key bigint, source string, size bigint, content bigint")
    for seed in range(6):
        found = mixing.plan_mix(sized, new_run_folder(spark, "mix-test"), seed=seed).where("source = 'a'").collect()
        assert abs(sum(r.size * len(r.shards) for r in found) - found[0].target) <= 50


def test_mix_repeats_no_document_too_often(spark):
    """A source that is taken whole three times has texts without words, too."""
    rows = [(i, "a", "" if i % 3 else "one two three") for i in range(30)] + [(100 + i, "b", "word " * 90) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    counts = Counter(r.doc_id for r in mixing.mix(table, new_run_folder(spark, "mix-test")).collect())
    assert max(counts.values()) == 3 and all(counts[i] == 3 for i in range(30))


def test_shards_are_even(spark, docs):
    found = sharding.shard(docs, new_run_folder(spark, "shard-test"), 7).collect()
    counts = Counter(r.shard for r in found)
    assert max(counts.values()) - min(counts.values()) <= 1 and len(found) == docs.count()
    for shard, n in counts.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
    assert sharding.shard(docs.limit(0), new_run_folder(spark, "shard-test"), 7).collect() == []


def test_url_verdicts(spark):
    # Made-up addresses; the rules label .net pages in Spanish as blocked.
    urls = [f"http://h{i}.net/es/{i}" for i in range(30)] + [f"http://h{i}.com/de/{i}" for i in range(30)]
    urls += ["HTTP://A.EXAMPLE.COM/en/x?y", "http://www.example.com/en/", "http://q.org/es/1", "http://com", None, "x"]
    pages = spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")
    found = {r.url: (r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert found["http://h1.net/es/1"] == ("net/es/", "block") and found["http://h1.com/de/1"] == ("com/", "allow")
    assert found["HTTP://A.EXAMPLE.COM/en/x?y"] == ("example.com/en/", "block")
    assert found["http://www.example.com/en/"] == ("www.example.com/en/", "allow")
    assert found["http://q.org/es/1"] == (None, "block")
    assert found["http://com"] == found[None] == found["x"] == (None, "allow")


def test_addresses_of_many_parts(spark):
    """Made-up addresses with 25 common words in their paths: mining stays small, and what always means
    "block", alone or together, is found."""
    many = "/".join(f"w{chr(97 + i)}" for i in range(25))
    urls = [f"http://a{i}.net/es/{many}/{i}" for i in range(60)] + [f"http://b{i}.com/{many}/{i}" for i in range(60)]
    urls += [f"http://c{i}.net/fr/red/blue" for i in range(40)]
    urls += [f"http://c{i}.com/red/only" for i in range(30)] + [f"http://c{i}.com/blue/only" for i in range(30)]
    urls += [f"http://d{i}.net/fr/red/green/lime" for i in range(20)] + [f"http://d{i}.com/green/lime" for i in range(8)]
    urls += ["http://q.org/red/lime", "http://q.org/lime"]
    urls += ["http://q.org/red/blue", "http://q.org/red", f"http://q.org/{many}", "http://q.org/es"]
    found = {r.url: r.verdict for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert [found[u] for u in urls[-6:]] == ["block", "allow", "block", "allow", "allow", "block"]


@pytest.mark.parametrize("urls", [[], ["http://a.org/x", None]])
def test_addresses_without_any_label(spark, urls):
    found = url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [r.verdict for r in found] == ["allow"] * len(urls)


@pytest.mark.parametrize("block_bytes", [1 << 26, 30_000])
def test_neighbours_equal_brute_force_on_small_tables(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(nearest, "_BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [0.0] * 8), (303, [float("nan")] * 8), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest.nearest(table, F.col("vec_id") % 50 == 0).collect()
    usable = {i: v for i, v in rows if i not in (301, 302, 303)}
    norm = lambda v: sum(x * x for x in v) ** 0.5
    for q in range(0, 301, 50):
        scores = {i: sum(a * b for a, b in zip(v, usable[q], strict=True)) / norm(v) / norm(usable[q])
                  for i, v in usable.items() if i != q}
        want = sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:5]
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want


def test_neighbours_among_vectors_of_several_lengths(spark):
    """Comparing a share of 1 is exact; vectors of another length, and queries without any partner, find nothing there."""
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 1) for _ in range(3 + i % 2)]) for i in range(3000)] + [(3000, [1.0] * 9), (None, [1.0] * 3)]
    table = spark.createDataFrame(rows, "n long, v array<float>")
    found = nearest.nearest(table, F.col("n") % 500 == 0, 3, "n", "v", compared=0, compared_share=1.0).collect()
    for q in range(0, 3000, 500):
        near = np.array([v for i, v in rows[:3000] if i % 2 == 0], np.float32).astype(float)
        near /= np.linalg.norm(near, axis=1)[:, None]
        scores = near @ near[q // 2]
        scores[q // 2] = -2
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == (2 * np.argsort(-scores)[:3]).tolist()
    assert len(found) == 18
    assert nearest.nearest(table.limit(0), F.col("n") % 500 == 0, 3, "n", "v").collect() == []


def test_digest_of_payload_is_base32_sha1():
    from base64 import b32encode
    record = warc._record(1, "http://a", b"x", b32encode(hashlib.sha1(b"x").digest()).decode(), None, "2026-01-01T00:00:00Z")
    assert warc._parsed(record)[4:] == (1, b32encode(hashlib.sha1(b"x").digest()).decode(), b"x")
