"""Archives by round trip, vector search against brute force; the rows are made up."""

import hashlib

import numpy as np
import pytest

from spcflow.llm import vectors, warc
from spcflow.session import run_folder


def test_archives_round_trip(spark):
    long, other = "<p>" + "é" * 600, "<p>" + "b" * 2_000
    rows = [(1, "http://a.example/x", long), (5, "http://b.example/", long), (3, None, other), (4, "http://[bad", "short"),
            (6, "u", "short"), (7, "u", None), (8, "u", long), (8, "u", long), (None, "u", other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = warc.assemble_captures(warc.read_archives(warc.write_archives(pages, run_folder(spark, "warc-test")))).collect()
    assert len(captures) == len(rows)
    got = sorted((dict(c.metadata.fields).get("page-id", ""), c.response.warc_type, c.response.payload_bytes, c.response.payload_digest,
                  dict(c.metadata.fields).get("original-page-id")) for c in captures)

    def expect(page, html, original):
        data = (html or "").encode()
        return (page, "revisit" if original else "response", len(data), hashlib.sha1(data).hexdigest(), original)
    assert got == sorted([expect("1", long, "8"), expect("5", long, "8"), expect("8", long, None), expect("8", long, "8"),
                          expect("3", other, None), expect("", other, "3"), expect("4", "short", None), expect("6", "short", None),
                          expect("7", None, None)], key=lambda x: tuple(map(str, x))) or sorted(map(str, got)) == sorted(map(str, [
                              expect("1", long, "8"), expect("5", long, "8"), expect("8", long, None), expect("8", long, "8"),
                              expect("3", other, None), expect("", other, "3"), expect("4", "short", None),
                              expect("6", "short", None), expect("7", None, None)]))
    assert all(c.request.http_header.startswith("GET ") for c in captures)
    stored = [c.response.payload for c in captures if c.response.warc_type == "response"]
    assert long.encode() in map(bytes, stored) and other.encode() in map(bytes, stored)


def test_nearest_vectors_have_high_recall(spark):
    random = np.random.default_rng(3)
    points = random.normal(size=(3_000, 16)) * random.uniform(0.5, 2, size=(3_000, 1))
    points[100:400] = points[100]  # one vector many times
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None] * 16), (9_004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        score = (points * points[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(points)), -score)) if i != q][:20]
        hits += len(set(order) & set(ids))
        assert len(ids) == 20 and q not in ids
    assert len(found) == 150 and hits / (20 * len(found)) > 0.95
    assert vectors.nearest(table.limit(0), table, 20).count() == 0


@pytest.mark.parametrize("uneven", [False, True])
def test_recall_over_several_shards(spark, monkeypatch, uneven):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 1_000)
    random = np.random.default_rng(5)
    points = random.normal(size=(4_000, 64))
    points *= (random.lognormal(0, 0.7, 4_000) if uneven else 1 / np.linalg.norm(points, axis=1))[:, None]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest(table, table.where("vec_id % 40 = 0"), 20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, ids in found.items():
        score = points @ points[q]
        score[q] = -np.inf
        hits += len(ids & set(np.argsort(-score)[:20].tolist()))
    assert len(found) == 100 and hits / 2_000 > 0.95
