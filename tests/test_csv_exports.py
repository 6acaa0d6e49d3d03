"""Tests for raw CSV export ingestion. All records, including malformed ones, are synthetic."""

import pytest

from dealcast.errors import InputError
from dealcast.jobs import ingest
from dealcast.jobs.features import build_features_from_exports
from tests.helpers import read_csv_records, read_source, sorted_rows, write_source

EXPORTS = {
    "opportunity.csv/a.csv": """\
id,account_id,owner_id,amount,lead_source,stage_name,created_date
1,10,20,100.5,"Web, paid",Closed Won,2024-01-10
2,10,20,NA,"NA",Closed Lost,2024-01-20T08:00:00
3,10,20,5,Web,Closed Won,2024-01-21
#REF,10,20,5,Web,Closed Won,2024-01-22

4,10,"cut off
5,10,20,5,Web,Proposal,2024-02-30
""",
    "opportunity.csv/b.csv": """\
note,created_date,stage_name,lead_source,amount,owner_id,account_id,id
x,2024-01-10 00:00:00,Closed Won,"Web, paid",1.005e2,20,10,1
x,2024-01-21,Closed Lost,Web,5,20,10,3
x,2024-01-23,Closed Won,Web,5,20,10,6,surplus
""",
    "account.csv": '\ufeff"id","type",is_active\r\n10,Customer ,TRUE\r\n',
    "user.csv": "id,role,hire_date\n20,Rep,junk\n",
    "lead.csv": "id,converted_opportunity_id,lead_source,created_date\n",
    "contact.csv": "id,account_id,created_date,is_primary\n7,10,2024-01-01\n7,10,2024-01-01\n",
    "order.csv": "total_amount,id,account_id,created_date\n9.99,8,10,2024-01-15\n",
}


def write_csv_exports(tmp_path, exports):
    for name, text in exports.items():
        path = tmp_path / "data" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    return str(tmp_path / "data")


def test_builds_features_and_quarantines_invalid_records(spark, tmp_path):
    features_df = build_features_from_exports(
        spark, write_csv_exports(tmp_path, EXPORTS), f"{tmp_path}/out"
    )
    columns = (
        "id",
        "amount",
        "lead_source",
        "account_type",
        "account_active",
        "owner_tenure_days",
    )
    assert sorted_rows(
        features_df.select(*columns, "prior_contact_count", "prior_order_value")
    ) == [
        (1, 100.5, "Web, paid", "Customer ", 1, None, 2, 0),
        (2, None, None, "Customer ", 1, None, 2, 9.99),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert sorted_rows(quarantine_df.groupBy("file_name", "reason").count()) == [
        ("opportunity.csv", "id repeats with other values", 2),
        ("opportunity.csv", "more fields than names", 1),
        ("opportunity.csv", "no created_date", 1),
        ("opportunity.csv", "no id", 1),
        ("opportunity.csv", "unclosed quote", 1),
    ]


def test_record_counts_reconcile_per_file(spark, tmp_path):
    users_csv = "id,role\nu,Rep\nU,Rep\n,Rep\nu,Rep"
    exports = EXPORTS | {"opportunity.csv/c d.csv": "", "user.csv": users_csv}
    data_dir = write_csv_exports(tmp_path, exports)
    for _ in range(2):
        counts_df = ingest.load_export_folder(spark, data_dir, f"{tmp_path}/out")
    assert {
        path.rpartition("/")[2]: tuple(counts)
        for path, _, *counts in counts_df.collect()
    } == {
        "a.csv": (5, 3, 1, 0, 0, 1, 0),
        "b.csv": (3, 0, 1, 0, 0, 1, 1),
        "c%20d.csv": (0, 0, 0, 0, 0, 0, 0),
        "account.csv": (1, 1, 0, 0, 0, 0, 0),
        "user.csv": (4, 2, 0, 1, 0, 0, 1),
        "lead.csv": (0, 0, 0, 0, 0, 0, 0),
        "contact.csv": (2, 2, 0, 0, 0, 0, 0),
        "order.csv": (1, 1, 0, 0, 0, 0, 0),
    }
    deals_df = spark.read.parquet(f"{tmp_path}/out/crm_opportunities.parquet")
    assert sorted_rows(deals_df.select("id")) == [("#REF",), ("1",), ("2",)]
    assert [
        tuple(record.values())
        for record in read_csv_records(tmp_path / "out/quarantine_counts")
    ] == [
        ("opportunity.csv", "id repeats with other values", "2"),
        ("opportunity.csv", "more fields than names", "1"),
        ("opportunity.csv", "unclosed quote", "1"),
        ("user.csv", "no id", "1"),
    ]


def test_counts_use_single_scan_and_quarantine_keeps_duplicates(
    spark, tmp_path, capsys
):
    users_csv = "id,role\n" + ",Rep\nu,\nv,\nv,Rep\n" * 3
    exports = {name: "" for name in EXPORTS} | {"user.csv": users_csv}
    counts_df = ingest.load_export_folder(
        spark, write_csv_exports(tmp_path, exports), f"{tmp_path}/out"
    )
    counts_by_file = {name: tuple(counts) for _, name, *counts in counts_df.collect()}
    assert counts_by_file.pop("user.csv") == (12, 1, 0, 3, 0, 6, 2)
    assert len(counts_by_file) == 5 and set(counts_by_file.values()) == {(0,) * 7}

    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert quarantine_df.columns == ["file_name", "file_path", "reason", "record"]
    assert sorted_rows(quarantine_df.groupBy("reason", "record").count()) == [
        ("id repeats with other values", '{"id":"v","role":"Rep"}', 3),
        ("id repeats with other values", '{"id":"v"}', 3),
        ("no id", ",Rep", 3),
    ]
    counts_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("FileScan") == 1


def test_quarantines_repeated_header_and_logs_text_id_hint(spark, tmp_path, caplog):
    exports = EXPORTS | {"user.csv": "id,role\n20,Rep\nid,role\n"}
    build_features_from_exports(
        spark, write_csv_exports(tmp_path, exports), f"{tmp_path}/out"
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").filter(
        "file_name = 'user.csv'"
    )
    assert sorted_rows(quarantine_df.select("reason", "record")) == [
        ("no id", "id,role")
    ]
    assert "user.csv: 1 record(s) set aside: no id; if the ids are text" in caplog.text


def test_reload_overwrites_tables_and_quarantine(spark, tmp_path):
    raw_lines = [
        ("order.csv", "1,9k"),
        ("order.csv", '2,"cut off'),
        ("order.csv", ""),
        ("user.csv", "1,2,3"),
        ("other.csv", "1"),
    ]
    records = [
        {
            "line_id": line_id,
            "file_name": name,
            "header_text": "id,total_amount",
            "line_text": text,
        }
        for line_id, (name, text) in enumerate(raw_lines)
    ]
    write_source(tmp_path, "crm_csv_lines", records)
    for _ in range(2):
        profile = sorted_rows(
            ingest.load_crm_csv_exports(spark, str(tmp_path), f"{tmp_path}/out")
        )

    assert {row[0] for row in profile} == {"order.csv", "user.csv"}
    assert ("order.csv", "total_amount", 1, 1, 0, 1) in profile
    assert ("order.csv", "po_number", 1, 1, 1, 0) in profile
    assert ("user.csv", "id", 0, 1, 0, 0) in profile
    orders_df = spark.read.parquet(f"{tmp_path}/out/crm_orders.parquet")
    assert orders_df.select("id", "unparsed_columns").collect() == [
        (1, ["total_amount"])
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "file_name", "reason"
    )
    expected = [("order.csv", "unclosed quote"), ("user.csv", "more fields than names")]
    assert sorted_rows(quarantine_df) == expected


def test_load_refuses_to_overwrite_source_tables(spark, tmp_path):
    write_source(tmp_path, "crm_csv_lines", [])
    write_source(tmp_path, "crm_orders", [{"id": 1}])
    with pytest.raises(InputError, match="would replace its CRM tables"):
        ingest.load_crm_csv_exports(spark, str(tmp_path), f"file:{tmp_path}/out/..")
    assert read_source(tmp_path, "crm_orders").num_rows == 1
