"""Operators on whole texts against plain Python on small rows, odd ones included."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from dailydiff.llm import licenses, near_duplicates, packing, pseudonyms, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, signature string"


def texts(seed=5, n=60):
    """Made-up texts: fresh ones, copies with a few words changed, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(400)]
    fresh = lambda k: [rng.choice(words) for _ in range(k)]
    passage, out = fresh(30), []
    for _ in range(n):
        if out and rng.random() < 0.6:
            text = rng.choice(out).split(" ")
            for _ in range(rng.choice([0, 1, 2, 3, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
        else:
            text = fresh(rng.randint(20, 90))
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + passage + text[at:]
        out.append(" ".join(text))
    return [*out, None, "", " \n", "a", "A", "one two", "x " * 3000, "a b c d e\na b c d e"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, f"s{i % 3}" if i % 7 else None, "x") for i, text in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)  # one row is repeated


@pytest.fixture(scope="module")
def plain(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_near_duplicate_groups(docs, plain):
    def shingles(text):
        words = WORD.findall(text.lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in plain.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)
    kept = near_duplicates.keep_one(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in group if group[i] == i)
    assert kept.columns == docs.columns


@pytest.mark.parametrize("block", [1 << 18, 300])
def test_groups_join_over_every_link_and_only_once(spark, monkeypatch, block):
    """Loose copies of one set under common keys: groups come out as over all pairs, whatever the blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = np.random.default_rng(3)
    loose = lambda d: rng.choice([0.02, 0.12, 0.3])
    sets = {d: {int(x) if rng.random() > p else int(rng.integers(1000, 1300)) for x in range(40 + d % 3)} for d in range(90) for p in [loose(d)]}
    group = {d: d - d % 2 if d < 20 else d for d in sets}  # some are grouped already
    keys = [(d, k) for d in sets for k in range(8) if rng.random() < 0.5 or k == 7]
    known = spark.createDataFrame([(d, k, group[d]) for d, k in keys], "doc_id long, key long, component long")
    table = spark.createDataFrame([(d, sorted(s)) for d, s in sets.items()], "doc_id long, shingles array<long>")
    like = lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])

    def joined(links):
        of = dict(group)
        for _ in sets:
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b], of[of[a]], of[of[b]])
        top = lambda d: d if of[d] == d else top(of[d])
        return {d: top(d) for d in sets}

    found, _ = near_duplicates.links_across(known, table, 75, True)
    links = [(r.a, r.b) for r in found.collect()]
    assert all(like(a, b) and group[a] != group[b] for a, b in links)
    every = [(a, b) for a in sets for b in sets if a < b and like(a, b)]
    same = [(a, group[a]) for a in group]
    assert joined(links + same) == joined(every + same) and 1 < len(set(joined(every + same).values())) < 60
    if block > 300:
        assert len(links) < len(sets)


@pytest.mark.parametrize("partners", [False, True])
def test_documents_link_though_each_shared_key_has_a_centre_unlike_both(spark, partners):
    rng = np.random.default_rng(8)
    fresh = lambda: rng.integers(0, 1 << 16, (near_duplicates.CHUNKS, near_duplicates.PLACES), np.uint16)
    words = lambda name: [f"{name}{i}" for i in range(60)]
    left, right = fresh(), fresh()
    right[:-1] = left[:-1]
    rows = [(100, words("w"), left), (101, words("w")[:-4], right)]
    for chunk in range(near_duplicates.CHUNKS - 1):  # one centre for each chunk that the two share
        centre = fresh()
        centre[chunk] = left[chunk]
        rows.append((chunk, words(f"c{chunk}x"), centre))
    if partners:  # each of the two is also close to a document that shares no other key
        for doc, text, of in ((102, words("w") + ["y"], left), (103, words("w")[:-4] + ["z"], right)):
            partner = of.copy()
            partner[:-1, :2] = fresh()[:-1, :2]
            rows.append((doc, text, partner))
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t, _ in rows], "doc_id long, text string")
    signed = spark.createDataFrame([(d, bytearray(s.tobytes())) for d, _, s in rows], "doc_id long, signature binary").coalesce(1)
    groups = near_duplicates.link_documents(docs, signed, 75)
    found = {} if groups is None else {r.doc_id: r.component for r in groups.collect()}
    assert {d: found.get(d, d) for d, _, _ in rows} == {d: min(d, 100) for d, _, _ in rows}


def test_quality_statistics(docs, plain):
    model = quality.Trees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 1)), 1.0)
    for r in quality.judge_quality(docs, model).collect():
        text = plain[r.doc_id]
        words, seen, repeated = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), repeated, len(covered))
        assert r.kept == (not r.base_failed) == (len(words) >= 10 and 100 * len(covered) <= 20 * len(words))


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    x = rng.uniform(size=(3, 3000))
    good = (x[0] + 0.3 * np.sin(9 * x[1]) + 0.1 * rng.normal(size=3000) < 0.6).astype(float)
    model = quality.fit_trees(x[:, :2000], good[:2000], np.array([-1, 0, 0]))
    assert ((model.score(x[:, 2000:]) > 0) == good[2000:]).mean() > 0.85
    steps = np.stack([np.linspace(0, 1, 200), np.full(200, 0.3), np.full(200, 0.5)])
    assert (np.diff(model.score(steps)) <= 1e-9).all()


def test_packing_keeps_every_token_once(docs, plain):
    vocabulary = packing.read_vocabulary()
    words = packing.load_tokenizer(vocabulary)
    got = packing.pack(docs, vocabulary, size=64, quantum=16).toPandas()
    whole = {i: [*words.encoding.encode_ordinary(text), 1] for i, text in plain.items()}
    once = got.drop_duplicates(["doc_id", "start"])
    for doc, pieces in once.sort_values("start").groupby("doc_id"):
        if doc != 3:  # the repeated row may be cut elsewhere
            assert np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist() == whole[doc]
    assert got["length"].sum() == sum(map(len, whole.values())) + len(whole[3])
    sequences = got.sort_values("offset").groupby("sequence_id")
    assert all((p["offset"].to_numpy() == np.cumsum(p["length"]) - p["length"]).all() for _, p in sequences)
    sizes = sequences["length"].sum()
    assert (sizes[:-7] == 64).all() and all(n & (n - 1) == 0 for n in sizes)


def test_words_are_encoded_as_in_the_whole_text():
    tokenizers = pytest.importorskip("tokenizers")
    words = packing.load_tokenizer(packing.read_vocabulary())
    public = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "the", "'s", " ", "  ", "\n", "1", ".", "é", "\u00a0", "\x1c", "<|endoftext|>"], k=8))
        ids = public.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(packing.encode(text, words), "<u2").tolist() == ids


def test_licences(spark):
    rows = [(0, "Released under the\nMIT-License, under the MIT License"), (1, "Apache License version 20"), (2, None), (3, ""),
            (4, "This work is licensed under the GNU General Public License, version 3."), (5, "cc by nc cc BY-NC"),
            (6, "the license of gnu is public. general terms apply to version 3 of this work"),
            (7, "released " + "w " * 300 + "under the " + "w " * 300 + "MIT " + "w " * 200 + "license")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    base = {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in got.items()}
    assert base == {0: (9, 2, 1, 5, "mit"), 1: (4, 0, None, None, ""), 2: (0, 0, None, None, ""), 3: (0, 0, None, None, ""),
                    4: (12, 0, None, None, ""), 5: (6, 2, 0, 3, "cc-by-nc"), 6: (15, 0, None, None, ""), 7: (805, 0, None, None, "")}
    assert (got[7].labels, got[7].score) == ("", 0.0)
    assert (got[4].labels, got[4].score, got[6].labels, got[6].score) == ("gpl-3", 1.0, "", 0.0)


def test_notices_wrapped_over_lines(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "gpl-3": "// it under the terms of the GNU General Public License as published by\n// the Free Software Foundation, either",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"}
    # Words before the notice move it over all places at which a run may start.
    rows = [(i, label, "word " * i + "\n" + notices[label] + "\nword" * 50) for i in range(20) for label in notices]
    docs = spark.createDataFrame([(n, text) for n, (_, _, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in licenses.scan_licenses(docs).collect()}
    assert got == {n: (label, 1.0) for n, (_, label, _) in enumerate(rows)}


def test_every_form_of_phone_number_is_replaced(spark):
    # Invented phone numbers; the first eight are one number.
    forms = ["+1 (743) 555-3824", "743-555-3824", "743.555.3824", "743 555 3824", "+17435553824", "+1 743 555 3824", "1-743-555-3824",
             "(743) 555-3824", "+49 30 1234567", "+49301234567", "+44 (0)20 7946 0958", "+358 9 1234567", "5+49 30 123 4567"]
    kept = ["+123456", "+1234567890123456", "743-555-382", "743-555-38245", "10.743.555.3824", "2021-02-30"]
    rows = [(i, f"call {text}, or write") for i, text in enumerate(forms + kept)]
    got = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect())
    shape = lambda text: re.sub(r"\d", "0", text)
    for i, text in rows[: len(forms)]:
        assert got[i] != text and shape(got[i]) == shape(text), text
    assert [got[i] for i, _ in rows[len(forms) :]] == [text for _, text in rows[len(forms) :]]
    assert len({re.sub(r"\D", "", got[i])[-10:] for i in range(8)}) == 1
    assert re.sub(r"\D", "", got[8]) == re.sub(r"\D", "", got[9])


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal values; the card numbers are the issuers' public test numbers.
    rows = [(0, "Ann.1@x.example and ann.1@x.example, 4111 1111 1111 1111 or 4111111111111111"), (1, "ip 10.20.30.40 on 2021-03-01"),
            (2, "4111111111111112 is no card, 2021-02-30 no date, 1.2.3 no address"), (3, None), (4, ""), (5, "+1 (555) 010-9999")]
    got = dict(pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect())
    one, two, first, second = re.fullmatch(r"(\S+)@x.example and (\S+)@x.example, (\d{4} \d{4} \d{4} \d{4}) or (\d{16})", got[0]).groups()
    assert one == two != "ann.1" and first.replace(" ", "") == second != "4111111111111111"
    digits = [int(c) for c in second[::-1]]
    assert sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert re.fullmatch(r"ip \d+\.\d+\.\d+\.\d+ on \d{4}-\d\d-\d\d", got[1]) and got[1] != rows[1][1]
    assert got[2] == rows[2][1] and got[3] is None and got[4] == ""
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[5]) and got[5] != rows[5][1]


def test_social_security_numbers_stay_valid_and_different(spark):
    # Invented numbers, valid by the rules for area, group and serial.
    values = spark.range(3000).selectExpr("format_string('%03d-%02d-%04d', 1 + id % 600, 1 + id % 99, 1 + id) as v")
    got = [r[0] for r in values.select(pseudonyms.social_pseudonym(values.v, "k")).collect()]
    assert len(set(got)) == 3000 and all(re.fullmatch(pseudonyms.SOCIAL, v) for v in got)


def test_pseudonyms_are_permutations(spark):
    days = spark.sql("select explode(sequence(date'1800-01-01', date'2199-12-31')) as d").selectExpr("cast(d as string) as d")
    moved = days.select(pseudonyms.date_pseudonym(days.d, "k").alias("d")).distinct()
    assert moved.count() == 146_097 and moved.exceptAll(days).isEmpty()
