"""Mixing, sharding and vector search on small rows made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from casetrends.llm.mixing import mix_sources, mixed_documents
from casetrends.llm.nearest_vectors import nearest_vectors
from casetrends.llm.sharding import shard_documents, sharded_documents

SCHEMA = "doc_id bigint, text string, lang string, source string, shard int, size int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = [(k, "wörd " * int(rng.paretovariate(1.1) * 5 % 3000), rng.choice(["en", "de", None]), rng.choice("aaaabbcd") if k % 50 else None, 1, 1) for k in range(1500)]
    return made + [(2000, None, None, "a", 1, 1), (2001, "", "en", "b", 1, 1), (None, "x", "en", "b", 1, 1), (7, "x", "en", "a", 1, 1), (7, "x", "en", "a", 1, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(docs, rows):
    plan = mix_sources(docs).collect()
    assert len(plan) == len(rows) and sorted(plan, key=str) == sorted(mix_sources(docs).collect(), key=str)
    total = sum(r.size for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(total)
    for source in {r.source for r in plan}:
        own = [r for r in plan if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= max(20, 0.02 * own[0].target)
        assert all(0 <= r.copies <= 3 for r in own)


def test_the_longest_document_of_a_small_source_is_left_to_chance(spark):
    made = [(k, "word " * (60 if k == 0 else 5 + k % 7), "ab"[k % 2]) for k in range(200)]
    docs = spark.createDataFrame(made, "doc_id int, text string, source string").coalesce(1).cache()
    copies = set()
    for seed in range(1, 9):
        plan = [r for r in mix_sources(docs, weights=(2, 3), seed=seed).collect() if r.source == "a"]
        assert abs(sum(r.size * r.copies for r in plan) - plan[0].target) <= 12
        copies |= {r.copies for r in plan if r.doc_id == 0}
    assert copies == {0, 1}


def test_mixed_documents_repeat_as_planned(docs):
    copies = sum(r.copies for r in mix_sources(docs).where("doc_id <> 7 and doc_id is not null").collect())
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id <> 7 and doc_id is not null").count() == copies


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_shards_have_nearly_equal_bytes_and_gapless_slots(docs, rows, shards):
    placed = shard_documents(docs, shards).collect()
    want = sorted((len((r[1] or "").encode()) + 8, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert sorted((r.size, r.text_crc32) for r in placed) == want
    sums = {}
    for r in placed:
        sums.setdefault(r.shard, []).append(r)
    assert set(sums) == set(range(shards))
    mean, largest = sum(r.size for r in placed) / shards, max(r.size for r in placed)
    for own in sums.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - mean) <= largest * 2
    whole = sharded_documents(docs, shards)
    assert whole.count() == len(rows) and set(whole.columns) == set(docs.columns)


def test_nearest_vectors_find_nine_tenths_of_the_true_ones(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[100:400] = vectors[100]
    made = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0])]
    rows = spark.createDataFrame(made, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        others = [k for k in np.lexsort((np.arange(3000), -scores)) if k != query][:20]
        assert [x for x in got] == sorted(got, key=lambda x: (-x[1], x[0])) and len(got) == 20
        assert np.allclose([s for _, s in got], scores[[k for k, _ in got]])
        hits += len({k for k, _ in got} & set(others))
    assert hits / (20 * len(found)) >= 0.9


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert [x.count() for x in (mix_sources(none), mixed_documents(none), shard_documents(none, 3), nearest_vectors(vectors, vectors))] == [0, 0, 0, 0]


def test_queries_of_another_length_than_the_rows_take_no_part(spark):
    rows = spark.createDataFrame([(k, [float(k), 1.0]) for k in range(1, 6)] + [(20, [1.0, 2.0, 3.0]), (40, [3.0, 2.0, 1.0])], "vec_id bigint, embedding array<float>")
    found = nearest_vectors(rows, rows.where("vec_id >= 5"), k=2).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(5, 4), (5, 3)]


def test_many_shards_and_sources_that_begin_alike(spark):
    made = [(k, "x" * (k % 40), f"https://www.example.com/{k % 8}") for k in range(4000)]
    docs = spark.createDataFrame(made, "doc_id int, text string, source string")
    placed = shard_documents(docs, 400, dimensions=["source"]).join(docs, "doc_id").collect()
    sizes, sources = {}, {}
    for r in placed:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        sources.setdefault(r.shard, set()).add(r.source)
    mean = sum(sizes.values()) / 400
    assert set(sizes) == set(range(400)) and all(abs(s - mean) <= 2 * 47 for s in sizes.values())
    # Eight sources of equal rows: hardly a shard holds more than one.
    assert sum(len(x) > 1 for x in sources.values()) <= 8
