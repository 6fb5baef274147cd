"""Loads day by day, from landed files, and the histories they leave."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from candlelake.sources.feed import read_landed_files


def _bars(spark, *rows):
    """Made-up bars: (day, volume, seq)."""
    rows = [("000001", dt.date(2024, 1, day), None, None, None, None, volume, seq) for day, volume, seq in rows]
    return spark.createDataFrame(rows, "stock_code string, date date, open decimal(12,2), high decimal(12,2), low decimal(12,2), close decimal(12,2), volume long, seq long")


def test_landed_files_are_read_by_column_name(spark, tmp_path):
    # Made-up vendor files: columns in different orders, a further column, a line break within a value.
    (tmp_path / "a.csv").write_text('code,seq,Close,delivery_id\n000001,1," 1,5",9\n000002,2,"3\n",9\n')
    (tmp_path / "b.csv").write_text("note,delivery_id,seq,code\nx,9,3,000003\n")
    (tmp_path / "header.csv").write_text("delivery_id,seq,code\n")
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "c.json").write_text('{"seq": 4, "code": "000004", "extra": 1, "delivery_id": 9, "Close": "7"}\n')
    found = read_landed_files(spark, str(tmp_path)).select("delivery_id", "seq", "code", "Close").collect()
    assert sorted(map(tuple, found)) == [(9, 1, "000001", " 1,5"), (9, 2, "000002", "3\n"), (9, 3, "000003", None), (9, 4, "000004", "7")]
