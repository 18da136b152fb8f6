"""Archives, url rules, source mixing and vector search on small rows."""

import base64
import hashlib
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailydiff.llm import common, mixing, url_rules, vector_search, warc


def test_archives_round_trip_with_records_inside_payloads(spark):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = ["a", "a", None, "", f"x{inner}{inner}y", "WARC/1.0\r\n", "\r\n\r\n", "é" * 9000 + "WARC/1.0\r\nWARC/1.0\r\n", "WARC/1.0"]
    path = tempfile.mkdtemp(prefix="run-") + "/warc"
    warc.write_warc(spark.createDataFrame([(i, "http://h/\r\n", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
                    .repartition(2), path)
    got = {r.page_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(got) == len(pages)
    for i, html in enumerate(pages):
        body = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 0, 3: 2}


def test_line_separators_in_urls_are_no_headers(spark, tmp_path):
    url = "http://a/\u2028Content-Length: 3\u0085WARC-Type: revisit"
    pages = spark.createDataFrame([(1, url, "<p>"), (2, None, "x")], "page_id long, url string, html string").coalesce(1)
    warc.write_warc(pages, f"{tmp_path}/warc")
    got = {r.page_id: r for r in warc.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert (got[1].url, got[1].payload_bytes, got[1].record_type, got[2].payload_bytes) == (url, 3, "response", 1)
    (part,) = (tmp_path / "warc").glob("part-*")
    whole = part.read_bytes()
    assert whole.count(b"\r\nWARC-Date: 20") == 2
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc").write_bytes(whole[:-9])
    with pytest.raises(Exception, match="no whole archive"):
        warc.read_warc(spark, f"{tmp_path}/cut").collect()


def test_url_rules(spark):
    urls = ["http://a.example.NET/en/x", "http://example.net/fr/", "x://example.net", None, "no url", "http://Example.com/de/?q", "http://b.org/fr/a#b",
            "http://notexample.com/de/", "http://net/", "a://b://c/d", "http://example.com?/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(len(urls))] == [
        "example.net/en/", "net/", None, None, None, "example.com/de/", "org/fr/", None, "net/", None, None]
    assert (got[0].host, got[0].path, got[9].host, got[9].path) == ("a.example.net", "/en/x", "b:", "//c/d")
    assert [got[i].verdict for i in (0, 1, 3)] == ["allow", "block", "allow"]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_mix_shares_shortages_among_siblings_first(spark):
    # Web English holds little, so its part goes to web German before the other domain.
    rows = [(i, "w " * 10, *leaf) for i, leaf in enumerate(
        [("web", "en", "a")] * 5 + [("web", "de", "b")] * 100 + [("books", "en", "c")] * 100 + [("books", None, "c")] * 2)]
    docs = spark.createDataFrame([*rows, (900, None, "web", "de", "b")], "doc_id long, text string, domain string, lang string, source string")
    got = mixing.mix_sources(docs, {}, budget_share=0.5)
    held = {(r.domain, r.lang): r.n for r in got.groupBy("domain", "lang").agg(F.sum("n_tokens").alias("n")).collect()}
    total = 0.5 * 2070
    assert held[("web", "en")] == 50 and held[("books", None)] == 20
    assert abs(held[("web", "de")] - (total / 2 - 50)) <= 10 and abs(held[("books", "en")] - (total / 2 - 20)) <= 10
    again = mixing.mix_sources(docs.where("source = 'a'"), {}, budget_share=1.6, max_epochs=2)
    assert sorted(r.n for r in again.groupBy("doc_id").agg(F.count("*").alias("n")).collect()) == [1, 1, 2, 2, 2]
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_vector_search(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16)).astype("float32")
    vectors[300:400] = vectors[300]  # a vector that many rows share
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + 20 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    queries = F.col("vec_id") % 20 == 0
    exact = vectors.astype(float)

    def best(query):
        scores = (exact * exact[query]).sum(axis=1)
        order = np.lexsort((np.arange(600), -scores))
        return [int(i) for i in order if i != query][:20]

    whole = vector_search.search(table, queries, share=1.0).toPandas().sort_values(["query_id", "rank"])
    assert {q: g["vec_id"].tolist() for q, g in whole.groupby("query_id")} == {q: best(q) for q in range(0, 600, 20)}
    part = vector_search.search(table, queries).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert np.mean([len(part[q] & set(best(q))) / 20 for q in range(0, 600, 20)]) >= 0.9
    assert vector_search.search(table.limit(0), queries).count() == 0


def test_vector_search_compares_few_queries_and_rows_at_once(spark, monkeypatch):
    vectors = np.random.default_rng(6).normal(size=(600, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    search = lambda: vector_search.search(table, F.col("vec_id") >= 0, k=5, centroids=1, share=1.0).orderBy("query_id", "rank").collect()
    want, rerank = search(), vector_search.rerank

    def checked(queries, rows, k):
        assert len(queries) <= 200 and len(rows) <= 200, (len(queries), len(rows))
        return rerank(queries, rows, k)

    monkeypatch.setattr(vector_search, "rerank", checked)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 100)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 100, raising=False)
    got = search()
    assert len(got) == 3000 and [r[:3] for r in got] == [r[:3] for r in want]


def test_stored_tables_leave_no_shuffle_files(spark):
    manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[Path]:
        return {path for folder in manager.localDirs() for path in Path(folder.getPath()).rglob("shuffle_*")}

    before = shuffled()
    table = common.stored(spark.range(1000).repartition(4, "id"), "numbers")
    assert not shuffled() - before
    assert table.count() == 1000
