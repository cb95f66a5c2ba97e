"""URL rules, web archives, vector search and vector links against brute force
on small, made-up rows, with null, malformed and repeated ones."""

from __future__ import annotations

import base64
import hashlib
import re

import numpy as np
from factorframe.llm import archives, url_rules, vector_links, vector_search
from pyspark.sql import functions as F

RULES = [("allow", "org", "/"), ("block", "a.org", "/x"), ("allow", "a.org", "/x/y"),
         ("block", "b.a.org", "/"), ("block", "com", "/longer/path"), ("allow", "c.com", "/l")]


def test_urls_are_judged_as_one_by_one(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "http://ORG/", "https://z.org/q?x#y",
            "http://a.org/x", "http://A.org/x/y/z", "http://a.org/x/z", "http://b.a.org/x/y/z",
            "http://q.b.a.org/x", "http://borg/", "http://c.com/longer/path/1", "http://c.com/lo",
            "http://d.com/longer/path", "http://d.com/longer", "http://a.org/x", "x://a.org?/x"]
    rows = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)],
                                 "page_id long, url string, top string")
    found = {r.page_id: r for r in url_rules.judge_urls(rows, url_rules.rule_table(spark, RULES)).collect()}
    assert len(found) == len(urls) and {r.top for r in found.values()} == {"kept"}
    for i, url in enumerate(urls):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("#")[0].split("?")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in RULES
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, _, rule, verdict = max(fits, default=(0, 0, None, "allow"))
        assert (found[i].host, found[i].path, found[i].rule, found[i].verdict) == (host, path, rule, verdict)
    assert url_rules.judge_urls(rows, url_rules.rule_table(spark, [])).where("rule is null").count() == len(urls)
    assert url_rules.judge_urls(rows.limit(0), url_rules.rule_table(spark, RULES)).count() == 0


def test_nested_rules_and_hot_domains(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "URLS_PER_PART", 40)
    draw = np.random.default_rng(8)
    paths = ["/" + "".join(draw.choice(["a", "b", "/"], draw.integers(0, 7))) for _ in range(500)]
    rules = [("allow" if i % 2 else "block", host, path) for i, (host, path) in enumerate(
        sorted({(("hot.com", "com")[i % 2], path[:5]) for i, path in enumerate(paths[:120])}))]
    urls = spark.createDataFrame([(i, "http://hot.com" + path) for i, path in enumerate(paths)],
                                 "page_id long, url string")
    # Without broadcasts the joins deal both sides by domain, as they do with very many rules.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = url_rules.judge_urls(urls, url_rules.rule_table(spark, rules))
        plan = judged._jdf.queryExecution().executedPlan().toString()
        found = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert re.search(r"hashpartitioning\(domain#\d+, part#\d+", plan)
    for i, path in enumerate(paths):
        fits = [(len(h + p), len(h), h + p, v) for v, h, p in rules if path.startswith(p)]
        assert found[i] == max(fits, default=(0, 0, None, "allow"))[2:]


def test_archives_return_every_payload(spark):
    payloads = [b"same", None, b"", b"x" * 3_000_001, b"same", b"\r\n\r\nWARC/1.1\r\n", b"same", b"last"]
    rows = [*enumerate(payloads), (7, b"last")]
    found = archives.archive_roundtrip(spark.createDataFrame(rows, "record_id long, payload binary")).collect()
    assert len(found) == len(payloads)
    largest = {payload or b"": i for i, payload in enumerate(payloads)}
    for r in found:
        payload = payloads[r.record_id] or b""
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = largest[payload]
        assert (r.record_type, r.refers_to) == (
            ("response", None) if response == r.record_id else ("revisit", response))
    empty = spark.createDataFrame([], "record_id long, payload binary")
    assert archives.archive_roundtrip(empty).count() == 0


def _vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    near = base[:12].repeat(5, axis=0) + 0.08 * draw.normal(size=(60, 16))
    rows = [v.tolist() for v in np.vstack([base, near, base[:3], base[:3] * 4])]
    rows += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return rows, spark.createDataFrame(list(enumerate(rows)), "vec_id long, vector array<double>")


def test_vector_links_equal_all_pairs(spark):
    rows, table = _vectors(spark)
    sound = np.array(rows[:106])
    unit = sound / np.linalg.norm(sound, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(106)
    for _ in group:
        group = np.where(linked, group, 999).min(axis=1)
    found = {r.vec_id: r for r in vector_links.link_vectors(table, recall=0.9999).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(106)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(106)] == group.tolist()
    assert all((found[i].n_links, found[i].kept) == (0, True) for i in range(106, len(rows)))
    assert vector_links.link_vectors(table.limit(0)).count() == 0


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 10)
    points = np.random.default_rng(6).integers(-4, 5, (600, 6))  # many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)],
                                  "vec_id long, vector array<long>")
    found = vector_search.nearest(table, table.where("vec_id % 25 = 0"), k=5).collect()
    got: dict[int, list] = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    for query in range(0, 600, 25):
        scores = points @ points[query]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != query)[:5]
        assert got[query] == [(-s, i) for s, i in best]
    few = table.where(F.col("vec_id") < 3)
    assert vector_search.nearest(few, few).count() == 6
    assert vector_search.nearest(few.limit(0), few.limit(0)).count() == 0
