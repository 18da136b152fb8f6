"""The snapshot jobs against a plain-Python model that reads every file one by one."""

import datetime as dt
import json
import re

import duckdb
import pytest

from dailydiff.plans import snapshots, targets

DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


class Obj(list):
    pass


def readable(key):
    if not DATE.match(key):
        return None
    try:
        return dt.date.fromisoformat(key)
    except ValueError:
        return None


def model_file(body, encoding, root, payload):
    """(usable, {day: {code: total}} of object payloads) for one file."""
    try:
        doc = json.loads(body.decode("latin-1" if encoding == "latin-1" else "utf-8"), object_pairs_hook=Obj)
    except (UnicodeDecodeError, ValueError):
        return False, {}
    if not isinstance(doc, Obj):
        return False, {}
    tops = [v for k, v in doc if k == root]
    if not tops or tops[-1] is None or not isinstance(tops[-1], Obj):
        return True, {}
    entries = {}
    for k, v in tops[-1]:
        if readable(k) is None:
            return False, {}
        entries[k] = v
    days = {}
    for k, entry in entries.items():
        if not isinstance(entry, Obj) or payload not in [a for a, _ in entry]:
            return False, {}
    for k, entry in entries.items():
        p = [v for a, v in entry if a == payload][-1]
        if isinstance(p, Obj):
            codes = [c for c, _ in p]
            if len(codes) != len(set(codes)):
                return False, {}
    for k, entry in entries.items():
        p = [v for a, v in entry if a == payload][-1]
        if isinstance(p, Obj):
            for _, v in p:
                ok = v is None or (isinstance(v, (int, float)) and not isinstance(v, bool)
                                   and float(v).is_integer() and v >= 0)
                if not ok:
                    return False, {}
            days[readable(k)] = {c: (None if v is None else int(v)) for c, v in p}
    return True, days


def differences(days_map, mark):
    """{(day, code): delta} for days after mark, differenced from the mark day on."""
    days = sorted(d for d in days_map if d >= mark)
    series = {c for d in days for c in days_map[d]}
    out, prev = {}, {}
    for i, d in enumerate(days):
        for s in series:
            t = days_map[d].get(s) or 0
            if d > mark:
                out[(d, s)] = 0 if i == 0 else max(t - prev[s], 0)
            prev[s] = t
    return out


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def model(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    feeds = {r[0]: r for r in con.execute(
        f"SELECT feed_id, encoding, root_field, payload_field, target_kind, coalesce(start_date, DATE '2020-01-01'), format "
        f"FROM '{folder}/feeds.parquet'").fetchall()}
    snaps = con.execute(
        f"SELECT snapshot_id, feed_id, arrived_at, body FROM '{folder}/snapshots.parquet' ORDER BY arrived_at, snapshot_id"
    ).fetchall()
    doc_max = dict(con.execute(
        f"SELECT feed_id, max(CAST(date_for AS DATE)) FROM '{folder}/doc_store.parquet' GROUP BY 1").fetchall())
    wh_max = dict(con.execute(
        f"SELECT feed_id, max(date_for) FROM '{folder}/warehouse_rows.parquet' GROUP BY 1").fetchall())
    files = {}
    for sid, fid, arrived, body in snaps:
        f = feeds[fid]
        usable, days = model_file(bytes(body), f[1], f[2], f[3])
        files[sid] = (fid, arrived, usable, days)
    marks = {}
    for fid, f in feeds.items():
        latest = doc_max.get(fid) if f[4] == "documents" else wh_max.get(fid)
        marks[fid] = latest or f[5]
    return folder, feeds, files, marks


def run_file(files, fid):
    cands = [(a, sid) for sid, (f, a, u, _) in files.items() if f == fid and u]
    return max(cands)[1] if cands else None


def test_incremental_upsert_and_append(spark, model):
    folder, feeds, files, marks = model
    expect_docs, expect_wh = set(), set()
    for fid, f in feeds.items():
        if f[6] != "json":
            continue
        sid = run_file(files, fid)
        if sid is None:
            continue
        for (d, s), v in differences(files[sid][3], marks[fid]).items():
            if f[4] == "documents":
                expect_docs.add((fid, d.isoformat(), s, v))
            else:
                expect_wh.add((fid, d, s, v))
    got = {tuple(r) for r in snapshots.snapshot_incremental_upsert(spark, folder).collect()}
    assert got == expect_docs
    got = {(r.feed_id, r.date_for, r.series_code, r.delta)
           for r in snapshots.snapshot_incremental_append(spark, folder).collect()}
    assert got == expect_wh


def test_usable_files_and_flattened_rows(spark, model):
    folder, feeds, files, _ = model
    usable = {r.snapshot_id for r in snapshots.decode_snapshot_bodies(spark, folder).where("usable").collect()}
    assert usable == {sid for sid, f in files.items() if f[2]}
    rows = snapshots.flatten_snapshot_payloads(spark, folder).where("series_code is not null").collect()
    got = {(r.snapshot_id, r.day, r.series_code): r.total for r in rows}
    expect = {(sid, d, c): t for sid, f in files.items() if f[2] for d, codes in f[3].items() for c, t in codes.items()}
    assert got == expect


def test_full_rebuild_of_json_feeds(spark, model):
    folder, feeds, files, _ = model
    expect = set()
    for fid, f in feeds.items():
        if f[6] != "json":
            continue
        newest = {}
        for sid, (ff, arrived, usable, days) in sorted(files.items(), key=lambda kv: (kv[1][1], kv[0])):
            if ff == fid and usable:
                for d, codes in days.items():
                    newest[d] = codes
        for (d, s), v in differences(newest, f[5]).items():
            expect.add((fid, d, s, v))
    json_ids = [fid for fid, f in feeds.items() if f[6] == "json"]
    got = {tuple(r) for r in targets.full_history_rebuild(spark, folder).collect() if r.feed_id in json_ids}
    assert got == expect


def test_revision_diff(spark, model):
    folder, feeds, files, _ = model
    con = duckdb.connect()
    bodies = dict(con.execute(f"SELECT snapshot_id, sha256(body) FROM '{folder}/snapshots.parquet'").fetchall())
    expect = set()
    for fid in feeds:
        seen, chain = set(), []
        for sid, (ff, arrived, usable, days) in sorted(files.items(), key=lambda kv: (kv[1][1], kv[0])):
            if ff != fid or not usable or not any(days.values()):
                continue
            if bodies[sid] in seen:
                continue
            seen.add(bodies[sid])
            chain.append(sid)
        for prev, cur in zip(chain, chain[1:]):
            for d, codes in files[cur][3].items():
                for c, t in codes.items():
                    old = files[prev][3].get(d, {})
                    if c in old and old[c] != t:
                        expect.add((fid, cur, prev, d, c, old[c], t))
    got = {tuple(r) for r in snapshots.snapshot_revision_diff(spark, folder).collect()}
    assert got == expect
