"""Benchmark passages in documents, against plain Python."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dailydiff.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(docs, items, window=10):
    """The same result, window by window."""
    split = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    wanted = {}
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - window + 1) if words else 0):
            wanted.setdefault(tuple(words[at : at + window]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, named = split(text), set(), set()
        for length in {len(w) for w in wanted}:
            for at in range(len(words) - length + 1):
                found = wanted.get(tuple(words[at : at + length]))
                if found:
                    hit |= set(range(at, at + length))
                    named |= found
        named = sorted(str(i) for i in named if i is not None)
        out.append((doc, len(words), len(hit), len(named), named, bool(hit)))
    return sorted(out, key=str)


def tables(spark, docs, items):
    return (spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
            spark.createDataFrame(items, "item_id long, text string"))


@pytest.mark.parametrize("rows", [500_000, 7])
def test_windows_are_found_as_by_comparing_all(spark, monkeypatch, rows):
    monkeypatch.setattr(decontamination, "LOOKUP_ROWS", rows)
    rng = random.Random(4)
    fresh = lambda n: [rng.choice(["a", "b", "Cé", "d1", "e", "f"]) for _ in range(n)]
    items = [(i, ", ".join(fresh(rng.choice([12, 15, 30])))) for i in range(12)]
    items += [(20, items[0][1]), (21, items[1][1] + " tail"), (22, "Rare pair"), (23, "once"), (24, None), (25, ""), (26, "..."), (None, "no id here at all")]
    docs = []
    for i in range(60):
        text = fresh(rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            passage = (rng.choice(items)[1] or "").split(" ")
            at, cut = rng.randint(0, len(text)), rng.randint(0, 4)
            text = text[:at] + passage[cut:] + text[at:]
        docs.append((i, rng.choice([" ", "\n", "-"]).join(text)))
    docs += [(100, None), (101, ""), (102, items[2][1]), (None, items[2][1]), (None, "clean"), docs[5], (5, "another version: rare pair")]
    got = decontamination.decontaminate(*tables(spark, docs, items))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(docs, items)


def test_empty_tables(spark):
    docs, items = tables(spark, [(1, "some words")], [(1, "some words")])
    assert decontamination.decontaminate(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in decontamination.decontaminate(docs, items.limit(0)).collect()] == [(1, 2, 0, 0, [], False)]


def test_documents_are_compared_by_built_in_functions_alone(spark):
    docs, items = tables(spark, [(1, "some words")], [(1, "some words")])
    plan = decontamination.decontaminate(docs, items.withColumn("text", F.col("text")))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Cartesian" not in plan
