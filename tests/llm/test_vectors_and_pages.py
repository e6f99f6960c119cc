"""Vector searches against brute force, and web pages through archives and back.  All rows are made up for the tests."""

import base64
import hashlib

import numpy as np

from quintal.llm import exact_search, neighbours, web_archive
from quintal.llm.common import fresh_folder


def test_vector_searches_equal_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).round(3)
    vectors[100:200] = vectors[100]  # equal vectors: ties go to the smaller id
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0")
    whole = np.floor(vectors * 256).astype(int)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in exact_search.top_products(table, queries, 5).collect()}
    found = {(r.query_id, r["rank"]): r.vec_id for r in neighbours.nearest(table, queries, 10).collect()}
    hits = 0
    for q in range(0, 600, 50):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(600), -scores)) if k != q][:5]
        assert [got[q, r + 1] for r in range(5)] == [(k, scores[k]) for k in best]
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(600), distance)) if k != q][:10]
        hits += sum(found[q, r + 1] == k for r, k in enumerate(best))
    assert hits >= 0.9 * 120
    assert neighbours.nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2


def test_pages_survive_the_archive(spark):
    rows = [(1, "http://a.example/", "<p>é</p>"), (2, None, None), (3, "http://b.example/x y", ""), (4, "u", "<p>é</p>"), (5, "v", "z" * 300_000)]
    folder = fresh_folder(spark, "test-archive")
    archives = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    back = {r.page_id: r for r in web_archive.read_archives(archives, folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in back.items()} == {
        1: ("revisit", 4), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page, _, html in rows:
        data = (html or "").encode()
        assert back[page].payload_bytes == len(data)
        assert back[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert back[page].record_type == "revisit" or back[page].html == (html or "")
