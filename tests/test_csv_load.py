"""The CSV load: all tables or none, with every unreadable cell listed; all rows are made up for the tests."""

import os

import pytest

from paysentry.plans.csv_load import load_csv
from paysentry.sources import snapshots

FILES = {
    "vendor_master": """credit_tier,vendor_id,vendor_name,category,registration_date,is_active,contact_email
A,V1,"Smith, ""Jones""
and Sons",IT, 2020-02-29 ,yes,
""",
    "purchase_orders": "po_id,vendor_id,po_date,total_amount,status,department\nP1,V1,2023-01-01,10.50,closed,\n",
    "invoices": "invoice_id,po_id,vendor_id,invoice_date,amount,due_date,status\nI1,P1,V1,2023-01-02,10.5,,paid\n",
    "payments": "payment_id,invoice_id,vendor_id,payment_date,amount,is_disputed,note\nA1,I1,V1,2023-02-01,10.50,0,x\n",
}


def _deliver(folder, **changed):
    os.makedirs(folder)
    for name, text in {**FILES, **changed}.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    return {t: f"{folder}/{t}.csv" for t in FILES}


def test_a_bad_cell_keeps_all_tables(spark, scratch):
    root = f"{scratch}/tables"
    report = load_csv(spark, _deliver(f"{scratch}/good"), root).collect()
    assert len(report) == 26 and all(r.loaded and r.rows_read == 1 and r.bad_cells == 0 for r in report)
    assert {r.column_name for r in report if r.missing_cells} == {"contact_email", "department", "due_date"}
    vendor = snapshots.read_snapshot_table(spark, root, "vendor_master").first()
    assert vendor.vendor_name == 'Smith, "Jones"\nand Sons' and vendor.is_active and str(vendor.registration_date) == "2020-02-29"

    before = snapshots.current_snapshot(spark, root)
    payments = FILES["payments"] + "A2,I1,V1,2023-02-30,1.005,maybe,\nA3,I1,V1,2023-02-03, 7 ,,\n"
    report = load_csv(spark, _deliver(f"{scratch}/bad", payments=payments), root).collect()
    assert not any(r.loaded for r in report)
    assert snapshots.current_snapshot(spark, root) == before
    bad = snapshots.read_snapshot_table(spark, f"{root}/refused", "bad_cells").collect()
    assert sorted(map(tuple, bad)) == [("payments", "payments.csv", "A2", c, text) for c, text in
                                       (("amount", "1.005"), ("is_disputed", "maybe"), ("payment_date", "2023-02-30"))]


def test_a_missing_file_or_column_stops_the_load(spark, scratch):
    files = _deliver(f"{scratch}/files", invoices="invoice_id,po_id\nI1,P1\n")
    with pytest.raises(ValueError, match="missing columns"):
        load_csv(spark, files, f"{scratch}/tables")
    with pytest.raises(FileNotFoundError):
        load_csv(spark, {**_deliver(f"{scratch}/whole"), "payments": f"{scratch}/none.csv"}, f"{scratch}/tables")
