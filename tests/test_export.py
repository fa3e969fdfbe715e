"""The delimited session export reads back exactly what was written.

The text values are made up for the test and include quoting hazards.
"""

from __future__ import annotations

import datetime as dt
import os

from builders import extract_df, extract_row

from clickflow import schemas
from clickflow.sources import sinks


def test_csv_round_trip_keeps_every_value(spark, scratch):
    tricky = [
        'a,b "quoted" \\ back',
        "",
        None,
        "  padded  ",
        "line\nbreak",
        "#hash %41 100%",
        "Ελληνικά кириллица 中文",
        "null",
    ]
    rows = [
        extract_row(session_key=f"k{i}", landing_page=t, country=t, revenue_clean=0.1 + i / 3, is_first_session=None if i % 2 else True)
        for i, t in enumerate(tricky)
    ]
    rows.append(rows[0])
    rows.append(extract_row(session_key="z", session_date=dt.date(2021, 1, 31), session_duration_minutes=1e-7))
    df = extract_df(spark, rows)
    back = sinks.session_csv(df, os.path.join(scratch, "export"), schemas.SESSION_EXTRACT)
    assert back.schema == schemas.SESSION_EXTRACT
    want = sorted((tuple(r) for r in df.collect()), key=repr)
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == want


def test_mart_replaces_only_tables(spark, scratch):
    import pytest

    path = os.path.join(scratch, "mart")
    df = spark.createDataFrame([(1,)], "x int")
    sinks.write_mart(df, path)
    assert sinks.write_mart(spark.createDataFrame([(2,), (3,)], "x int"), path).count() == 2
    other = os.path.join(scratch, "notes")
    os.makedirs(other)
    with open(os.path.join(other, "keep.txt"), "w") as fh:
        fh.write("made up for the test")
    with pytest.raises(FileExistsError):
        sinks.write_mart(df, other)
    assert os.path.exists(os.path.join(other, "keep.txt"))


def test_publishing_job_writes_to_a_chosen_folder(spark, data_root, scratch):
    from clickflow.plans import jobs

    out = os.path.join(scratch, "transactions")
    stored = jobs.transactions(spark, os.path.join(data_root, "sf0.001"), out=out)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert stored.count() == spark.read.parquet(out).count()
