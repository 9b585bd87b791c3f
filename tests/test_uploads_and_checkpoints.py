"""Date styles of case uploads, refused boundary files, and which workbook groups are computed again."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

import pytest

from tessera.functions.dates import vote_date_styles
from tessera.plans.case_jobs import import_uploads
from tessera.sources.cases import load_uploads, read_case_csv

# Made-up uploads: name, dates, status and style.
UPLOADS = [
    ("iso", ["2024-01-02", "2024-02-30", None], "loaded", "iso"),
    ("days", ["13/01/2024", "02/03/2024", "01/13/2024", "14/01/2024"], "loaded", "day_first"),
    ("months", ["01/13/2024", "02/03/2024"], "loaded", "month_first"),
    ("times", ["2024-01-02 00:00:00"], "loaded", "timestamp"),
    ("either", ["02/03/2024", "04/05/2024"], "ambiguous", None),
    ("alike", ["02/02/2024", "03/03/2024"], "loaded", "day_first"),
    ("split", ["13/01/2024", "01/13/2024"], "ambiguous", None),
    ("tie", ["2024-01-02", "2024-01-02 00:00:00"], "ambiguous", None),
    ("none", ["soon", None, "2024-02-30"], "unreadable", None),
]


def test_every_upload_finds_its_date_style(spark):
    rows = [(name, text, "2", i) for name, dates, _, _ in UPLOADS for i, text in enumerate(dates)]
    reports = spark.createDataFrame(rows, "upload string, date string, dengue_cases string, line int")
    votes = {r.upload: (r.row_count, r.status, r.date_style) for r in vote_date_styles(reports, ["upload"], "date").collect()}
    assert votes == {name: (len(dates), status, style) for name, dates, status, style in UPLOADS}
    uploads, loaded, rejected = load_uploads(reports, ["upload"])
    counts = {r.upload: (r.loaded_count, r.dengue_cases) for r in uploads.collect()}
    assert counts == {"iso": (1, 2.0), "days": (3, 6.0), "months": (2, 4.0), "times": (1, 2.0), "alike": (2, 4.0),
                      "either": (0, 0.0), "split": (0, 0.0), "tie": (0, 0.0), "none": (0, 0.0)}
    assert {r.source_date for r in loaded.where("upload = 'months'").collect()} == {dt.date(2024, 1, 13), dt.date(2024, 2, 3)}
    assert loaded.count() + rejected.count() == len(rows)
    reasons = {(r.upload, r.line): r.reason for r in rejected.collect()}
    assert reasons["iso", 1] == "unreadable date" and reasons["iso", 2] == "missing date" and reasons["tie", 0] == "ambiguous upload"


def test_uploads_are_joined_with_their_style_once(spark, tmp_path):
    # Made-up reports: a repeated row, one id with two dates, missing facility, date, district and count.
    june, july = dt.datetime(2024, 6, 3), dt.datetime(2024, 7, 9)
    reports = spark.createDataFrame([
        (1, 7, june, "13/01/2024", "Uji", "2"), (1, 7, june, "13/01/2024", "Uji", "2"), (1, 7, june, "14/01/2024", "Uji", "3"),
        (2, 7, june, None, None, "1"), (3, 7, july, "02/03/2024", "Uji", "1"), (4, None, june, "2024-01-02", None, None),
    ], "report_id long, facility_id long, received_ts timestamp, date string, district string, dengue_cases string")
    uploads = import_uploads(spark, reports, str(tmp_path / "out"))
    june, july = dt.date(2024, 6, 1), dt.date(2024, 7, 1)
    assert {tuple(r) for r in uploads.collect()} == {
        (7, june, "loaded", "day_first", 3, 2, 5.0), (7, july, "ambiguous", None, 1, 0, 0.0), (None, june, "loaded", "iso", 1, 1, 0.0)}
    loaded, rejected = (spark.read.parquet(str(tmp_path / "out" / t)) for t in ("loaded_cases", "rejected_cases"))
    assert sorted((r.report_id, r.source_date) for r in loaded.collect()) == [
        (1, dt.date(2024, 1, 13)), (1, dt.date(2024, 1, 14)), (4, dt.date(2024, 1, 2))]
    assert {(r.report_id, r.reason) for r in rejected.collect()} == {(2, "missing date"), (3, "ambiguous upload")}
    # The result reads the written rows: it neither removes copies nor joins again.
    plan = uploads._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("Aggregate") == 1


def test_case_files_in_other_date_styles(spark, tmp_path):
    def cases(*dates: str):
        path = tmp_path / f"{len(list(tmp_path.iterdir()))}.csv"
        path.write_text("date,dengue_cases\n" + "".join(f"{d},1\n" for d in dates))
        return read_case_csv(spark, str(path))

    clean, rejected = cases("31/12/2023", "02/01/2024", "2024-01-05")
    assert {r.source_date for r in clean.collect()} == {dt.date(2023, 12, 31), dt.date(2024, 1, 2)} and rejected.count() == 1
    with pytest.raises(ValueError, match="ambiguous"):
        cases("02/01/2024")
    assert cases()[0].count() == 0
