"""Capture files made up for the test: encodings, column orders, quoting and files to refuse."""

from datetime import datetime

import pytest

from cellcast.sources.csv import read_series_csv


def test_files_of_both_encodings_and_any_order(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('site_id,District,time,down,up\ns1," São, ""Bento""\nNorte ",2025-03-03 10:00:00.000001,0.1,NaN\n'.encode())
    (tmp_path / "b.csv").write_bytes("up,time,note,District,site_id\n2,2025-03-03 11:00:00,x,Sarrià,s2\n2,2025-03-03 11:00:00,x,,s2\n".encode("latin-1"))
    got = sorted(read_series_csv(spark, str(tmp_path)).select("site_id", "ts", "district", "down", "up").collect(), key=lambda r: (r[0], r[2] is None))
    assert [tuple(r) for r in got] == [
        ("s1", datetime(2025, 3, 3, 10, 0, 0, 1), ' São, "Bento"\nNorte ', 0.1, None),
        ("s2", datetime(2025, 3, 3, 11), "Sarrià", None, 2.0),
        ("s2", datetime(2025, 3, 3, 11), None, None, 2.0),
    ]


def test_empty_cells_and_repeated_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text('site_id,time,down\n"","",""\ns1,2025-03-03 10:00:00,\nsite_id,time,down\ns1,never,x\ns1\n')
    got = read_series_csv(spark, str(tmp_path)).select("site_id", "ts", "district", "down", "up").collect()
    assert [tuple(r) for r in got] == [
        (None, None, None, None, None),
        ("s1", datetime(2025, 3, 3, 10), None, None, None),
        ("s1", None, None, None, None),
        ("s1", None, None, None, None),
    ]


@pytest.mark.parametrize("content", ["", "site_id,down\ns1,2\n"])
def test_unusable_files_are_named(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("site_id,time,down\ns1,2025-03-03 10:00:00,1\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(ValueError, match="bad.csv"):
        read_series_csv(spark, str(tmp_path))


def test_records_stay_in_their_tasks(spark, tmp_path):
    (tmp_path / "a.csv").write_text("site_id,time,down\ns1,2025-03-03 10:00:00,1\n")
    plan = read_series_csv(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan and "BuildLeft" not in plan


def test_columns_are_looked_up_once_for_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("site_id,time,down\ns1,2025-03-03 10:00:00,1\n")
    plan = read_series_csv(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    for_records, for_files = plan.split("BroadcastHashJoin")
    assert "array_position" in for_files and "array_position" not in for_records
