"""Snapshot files: decoding in the declared encoding, the usability rules and flattening.

Every body below is made up for the test, including the deliberately broken ones.
"""

import datetime as dt
import tracemalloc

import pyarrow as pa
import pytest

from dailydiff.sources import snapshots as snap

FEEDS = [
    (1, "latin-1", "historicalData", "countyInfectionsNumbers"),
    (2, "utf-8", "historicalData", "countyInfectionsNumbers"),
    (3, "utf-8", "history", "counts"),
]

BODIES = {
    # The edge-case feed of the legacy job, as Latin-1 bytes (é is a lone 0xE9).
    10: (1, '{"note": "é", "historicalData": {'
            '"2021-04-08": {"countyInfectionsNumbers": {"AB": 150, "IS": 70, "CJ": 9}},'
            '"2021-04-05": {"countyInfectionsNumbers": null},'
            '"2021-04-03": {"countyInfectionsNumbers": {}},'
            '"2021-04-02": {"countyInfectionsNumbers": {"AB": 130, "IS": null}, "other": 1},'
            '"2021-04-01": {"countyInfectionsNumbers": [1]},'
            '"2019-12-31": {"countyInfectionsNumbers": {"AB": 1, "ZZ": 1}}}}'.encode("latin-1")),
    11: (2, b'{"note": "x", "historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": 1}}'),
    12: (2, b'{"historicalData": {"2021-02-30": {"countyInfectionsNumbers": {"AB": 1}}}}'),
    13: (2, b'{"historicalData": {"2021-04-01": 5}}'),
    14: (2, b'{"historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": 1, "AB": 2}}}}'),
    15: (2, b'{"historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": 1.5}}}}'),
    16: (2, b'{"historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": "7"}}}}'),
    17: (2, b'{"note": 1}'),
    18: (2, b'{"historicalData": null}'),
    19: (2, b'{"historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": 1}},'
            b' "2021-04-01": {"countyInfectionsNumbers": {"AB": 9}}}}'),
    20: (2, b'{"note": "\xe9"}'),
    21: (3, b'{"history": {"2021-4-7": {"counts": {"AB": 1}}}}'),
    22: (2, b'{"historicalData": {"2021-04-01": {"other": {}}}}'),
    23: (2, b'{"historicalData": {"2021-04-01": {"countyInfectionsNumbers": {"AB": -3}}}}'),
}


@pytest.fixture(scope="module")
def verdict(spark):
    feeds = spark.createDataFrame(FEEDS, "feed_id bigint, encoding string, root_field string, payload_field string")
    rows = [
        (sid, fid, f"raw/{sid}.json", dt.datetime(2021, 4, 9, 0, 0, sid), body)
        for sid, (fid, body) in BODIES.items()
    ]
    snaps = spark.createDataFrame(
        rows, "snapshot_id bigint, feed_id bigint, object_key string, arrived_at timestamp, body binary"
    )
    return snap.with_verdict(snap.tokenize_snapshots(snaps, feeds)).cache()


def test_reasons(verdict):
    got = {r.snapshot_id: r.reason for r in snap.quarantine_bad_snapshots(verdict).collect()}
    assert got == {
        11: "malformed", 12: "bad_date_key", 13: "bad_day_entry", 14: "repeated_code",
        15: "bad_value", 16: "bad_value", 20: "malformed", 21: "bad_date_key",
        22: "bad_day_entry", 23: "bad_value",
    }


def test_decode(verdict):
    got = {r.snapshot_id: (r.parsed, r.root_state, r.day_keys, r.usable)
           for r in snap.decode_snapshot_bodies(verdict).collect()}
    assert got[10] == (True, "object", 6, True)
    assert got[11] == (False, None, None, False)
    assert got[17] == (True, "absent", None, True)
    assert got[18] == (True, "null", None, True)
    assert got[19] == (True, "object", 1, True)
    assert got[20] == (False, None, None, False)


def test_flatten(verdict):
    rows = {(r.snapshot_id, r.day, r.series_code): r.total
            for r in snap.flatten_snapshot_payloads(verdict).collect()}
    d = dt.date
    assert rows == {
        (10, d(2021, 4, 8), "AB"): 150, (10, d(2021, 4, 8), "IS"): 70, (10, d(2021, 4, 8), "CJ"): 9,
        (10, d(2021, 4, 3), None): None,
        (10, d(2021, 4, 2), "AB"): 130, (10, d(2021, 4, 2), "IS"): None,
        (10, d(2019, 12, 31), "AB"): 1, (10, d(2019, 12, 31), "ZZ"): 1,
        # A repeated date key: the last occurrence wins.
        (19, d(2021, 4, 1), "AB"): 9,
    }


def test_day_kinds(verdict):
    kinds = {(r.snapshot_id, r.day.isoformat()): (r.payload_kind, r.n_codes)
             for r in snap.explode_snapshot_days(verdict).collect()}
    assert kinds[(10, "2021-04-05")] == ("null", None)
    assert kinds[(10, "2021-04-03")] == ("object", 0)
    assert kinds[(10, "2021-04-01")] == ("array", None)
    assert kinds[(10, "2021-04-08")] == ("object", 3)
    assert (19, "2021-04-01") in kinds


def test_date_key_occurrences_count_repeats(verdict):
    keys = [r.key for r in snap.date_key_occurrences(verdict).where("feed_id = 2").collect()]
    assert keys.count("2021-04-01") == 8
    assert "2021-02-30" in keys


def test_memory_does_not_grow_with_the_files_of_a_batch():
    # Made-up files of one day with many codes each.
    codes = ", ".join(f'"C{i}": {i}' for i in range(20_000))
    body = f'{{"history": {{"2021-04-01": {{"counts": {{{codes}}}}}}}}}'.encode()

    def peak(files: int) -> int:
        batch = pa.RecordBatch.from_pylist([
            {"snapshot_id": i, "feed_id": 3, "arrived_at": dt.datetime(2021, 4, 2, tzinfo=dt.timezone.utc),
             "body_bytes": len(body), "body_hash": "", "body": body, "encoding": "utf-8",
             "root_field": "history", "payload_field": "counts"} for i in range(files)])
        tracemalloc.start()
        try:
            ids = [i for out in snap._tokenize_batches([batch]) for i in out["snapshot_id"].to_pylist()]
            assert ids == list(range(files))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(20) < 1.5 * peak(5)
