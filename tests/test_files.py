"""Raw-file sources: JSON snapshot files, wide CSV with awkward names, JSON-lines documents."""

import os

import pytest

from dailydiff.plans import legacy
from dailydiff.sources import files
from dailydiff.sources import snapshots as snap


def test_snapshot_files_flow_through_the_tokenizer(spark, workdir):
    folder = f"{workdir}/raw"
    os.makedirs(folder)
    # Made-up feed files: one Latin-1 body with a lone 0xE9 byte, one truncated body.
    with open(f"{folder}/a.json", "wb") as f:
        f.write('{"note": "é", "historicalData": {"2021-04-08": {"countyInfectionsNumbers": {"AB": 150}}}}'
                .encode("latin-1"))
    with open(f"{folder}/b.json", "wb") as f:
        f.write(b'{"historicalData": {"2021-04-08": {"countyInfectionsNumbers": {"AB": 1')
    raw = files.read_snapshot_files(spark, folder, 5)
    feeds = spark.createDataFrame([(5, "latin-1", "historicalData", "countyInfectionsNumbers")],
                                  "feed_id bigint, encoding string, root_field string, payload_field string")
    v = snap.with_verdict(snap.tokenize_snapshots(raw, feeds))
    states = sorted((os.path.basename(r.object_key), r.reason) for r in v.join(raw.select("snapshot_id", "object_key"), "snapshot_id").collect())
    assert states == [("a.json", None), ("b.json", "malformed")]
    rows = [(r.series_code, r.total) for r in snap.flatten_snapshot_payloads(v).collect()]
    assert rows == [("AB", 150)]


def test_wide_csv_keeps_awkward_names_and_trims(spark, workdir):
    path = f"{workdir}/wide.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write("dateFor,IS,a.b,-\n2021-04-07, 5 ,104,7\n")
    df = files.read_wide_csv(spark, path, "dateFor date, `IS` bigint, `a.b` bigint, `-` bigint")
    assert df.columns == ["dateFor", "IS", "a.b", "-"]
    row = df.collect()[0]
    assert (row["IS"], row["a.b"], row["-"]) == (5, 104, 7)


def test_documents_round_trip_with_missing_fields(spark, workdir):
    docs = spark.createDataFrame([("2021-04-02", 3, None), ("2021-04-04", None, 8)], "dateFor string, AB bigint, `IS` bigint")
    files.write_documents(docs, f"{workdir}/docs")
    back = files.read_documents(spark, f"{workdir}/docs", "dateFor string, AB bigint, `IS` bigint")
    assert sorted(tuple(r) for r in back.collect()) == [("2021-04-02", 3, None), ("2021-04-04", None, 8)]


def test_wide_differences_check_cells_of_left_out_days(spark):
    rows = [("2021-01-01", "1"), ("2021-01-02", "4"), ("2021-01-02", "5"), ("2021-01-03", "3.0"), ("2021-01-03", "3.0")]
    wide = spark.createDataFrame(rows, "date_for string, cases_a string")
    assert sorted((str(r.date_for), r.cases_a) for r in legacy.legacy_deltas(wide).collect()) == [("2021-01-01", 0), ("2021-01-03", 2)]
    bad = wide.unionByName(spark.createDataFrame([("2021-01-02", "n/a")], wide.schema))
    with pytest.raises(Exception, match="legacy cell"):
        legacy.legacy_deltas(bad).collect()
