"""Archives read back as written, and damage found exactly where the test makes it."""

from __future__ import annotations

import os
import shutil

from eventloom.llm import warc


def write(spark, folder, rows):
    df = spark.createDataFrame([(*r, 9) for r in rows], "page_id long, url string, html string, offset int").repartition(3)
    warc.write_archive(df, f"file://{folder}", "2025-01-01T00:00:00Z")


def test_round_trip(spark, scratch_dir):
    rows = [(i, f"https://example.org/{i}", f"<p>é {i}</p>\r\n\r\n" * (i % 50)) for i in range(300)] + [(300, None, None), (None, "x", "")]
    write(spark, f"{scratch_dir}/a", rows)
    want = {(i, u or "", h or "") for i, u, h in rows}
    assert {tuple(r) for r in warc.read_archive(spark, f"file://{scratch_dir}/a").collect()} == want


def test_audit_finds_flipped_cut_and_missing_records(spark, scratch_dir):
    a, b = f"{scratch_dir}/a", f"{scratch_dir}/b"
    write(spark, a, [(i, f"https://example.org/{i}", os.urandom(400).hex()) for i in range(900)])
    shutil.copytree(a, b)
    audit = lambda: {(r["page_id"], r["replica_sha256"] is None) for r in warc.audit(spark, f"file://{a}", f"file://{b}").collect()}
    assert audit() == set()
    index = spark.read.parquet(f"{a}/index").collect()
    flipped, cut, missing = sorted({r["file"] for r in index})
    hurt = set()
    with open(f"{b}/{flipped}", "r+b") as f:  # made-up damage
        for r in [r for r in index if r["file"] == flipped][::70]:
            f.seek(r["offset"] + r["length"] // 2)
            byte = f.read(1)[0]
            f.seek(-1, 1)
            f.write(bytes([byte ^ 8]))
            hurt.add((r["page_id"], False))
        f.seek(0, os.SEEK_END)
        f.write(b"more")
        hurt.add((None, False))
    shutil.copy(f"{a}/{cut}", f"{b}/added.warc.gz")
    hurt.add((None, True))
    end = max(r["offset"] for r in index if r["file"] == cut)
    os.truncate(f"{b}/{cut}", end)
    os.rename(f"{b}/{missing}", f"{scratch_dir}/elsewhere")
    hurt |= {(r["page_id"], True) for r in index if r["file"] == missing or (r["file"] == cut and r["offset"] == end)}
    assert audit() == hurt


def test_empty_table(spark, scratch_dir):
    write(spark, f"{scratch_dir}/a", [])
    assert warc.audit(spark, f"file://{scratch_dir}/a", f"file://{scratch_dir}/a").count() == 0
