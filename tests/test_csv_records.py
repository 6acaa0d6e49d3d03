"""Tests for parsing CSV records and uploads. All data, including malformed rows, is synthetic."""

import csv
import io
import random

import pytest

from dealcast.errors import InputError
from dealcast.sources.csv_files import read_csv
from tests.helpers import sorted_rows

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 1_000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def test_read_csv_preserves_values(spark, tmp_path):
    (tmp_path / "upload.csv").write_bytes(b',"a ""b"".c"\n1,"x,\r\n""y"""\n2,\n3, z \n')
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["_c0", 'a "b".c']
    assert sorted_rows(df) == [("1", 'x,\r\n"y"'), ("2", None), ("3", " z ")]


@pytest.mark.parametrize(
    "damage, later, message",
    [
        ('"Web, pa', "Web", "1 with unclosed quote"),
        ('"Web, pa', '"Web"', "1 with text after a quote"),
        ("We", "Web", "1 with fewer fields than names"),
        ("Web,paid,1", "Web", "1 with more fields than names"),
    ],
)
def test_read_csv_raises_on_malformed_record_mid_file(
    spark, tmp_path, damage, later, message
):
    lines = [
        "upload_id,lead_source,target",
        "1,Web,1",
        f"2,{damage}",
        "2,Web,0",
        f"3,{later},1",
    ]
    (tmp_path / "upload.csv").write_text("\n".join(lines))
    with pytest.raises(InputError, match=f"{message}, such as '2,"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    "texts, message",
    [(["a,b\n1,2", "b,a\n1,2"], "one header"), (['a,"b\n1,2'], "unclosed quote")],
)
def test_read_csv_raises_on_invalid_headers(spark, tmp_path, texts, message):
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(InputError, match=message):
        read_csv(spark, str(tmp_path))


def test_read_csv_handles_empty_directory_and_header_only_file(spark, tmp_path):
    assert read_csv(spark, str(tmp_path)).columns == []
    (tmp_path / "upload.csv").write_text("a,b\n")
    assert read_csv(spark, str(tmp_path)).columns == ["a", "b"]
