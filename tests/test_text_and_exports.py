"""Text rules (labels, case folding, contact cleaning) and byte-exact CSV round trips."""

from __future__ import annotations

import tempfile

from tests.ledger_builder import D, day, frame, noon
from tyrebook.operators.customers import match_customer_by_name
from tyrebook.operators.inventory import stock_labels
from tyrebook.operators.tenants import cleaned_signups
from tyrebook.operators.vocabulary import distinct_first_seen
from tyrebook.sources.sinks import CSV_READ, export_csv


def _lot(**kw):
    base = dict(business_id=1, size="s", brand="b", condition="new", quantity=1, buying_price=D(1),
                selling_price=D(2), date_added=day("01-01"))
    return {**base, **kw}


def test_stock_labels_title_case_letter_runs(spark):
    lots = frame(spark, "stock", [_lot(id=7, brand="rim-star 4x4", pattern_model="mud max",
                                       size="215/45 r17", condition="retread", quantity=3),
                                  _lot(id=8, brand="ÉCLAIR", pattern_model=None)])
    got = {r["id"]: r["label"] for r in stock_labels(lots).collect()}
    assert got[7] == "ID 7 | Rim-Star 4X4 | MUD MAX | 215/45 R17 | Retread | 3 left"
    assert got[8] == "ID 8 | Éclair |  | S | New | 1 left"


def test_name_lookup_folds_case(spark):
    # Customers and checkout names made up for the test.
    customers = frame(spark, "customers", [
        dict(id=1, business_id=1, customer_type="Regular Customer", name="Strauss", phone="1",
             created_at=noon("01-01")),
        dict(id=2, business_id=1, customer_type="Regular Customer", name=" STRASS ", phone="2",
             created_at=noon("01-01")),
        dict(id=3, business_id=1, customer_type="Regular Customer", name="Straß", phone="3",
             created_at=noon("01-01"))])
    reqs = frame(spark, "sale_requests", [dict(
        request_id=1, business_id=1, customer_type="Regular Customer", customer_name="strass",
        confirm_overpayment=False, lines=[], payments=[], sale_date=day("06-01"),
        submitted_at=noon("06-01"))])
    row = match_customer_by_name(reqs, customers).first()
    assert (row["lookup_name"], row["customer_id"]) == ("strass", 2)


def test_first_seen_keeps_first_spelling(spark):
    # Customers made up for the test.
    rows = [dict(id=i, business_id=1, customer_type="Regular Customer", name=f"n{i}", vehicle_type=v,
                 created_at=noon("01-01"))
            for i, v in enumerate([" SUV", "suv", "Bus\t", "", None, "BUS", "Straße", "STRASSE"], 1)]
    got = [(r["value"], r["position"]) for r in
           distinct_first_seen(frame(spark, "customers", rows)).orderBy("position").collect()]
    assert got == [("SUV", 1), ("Bus", 2), ("Straße", 3)]


def test_contact_cleaning(spark):
    # Registration details made up for the test.
    rows = [dict(request_id=1, business_name=" Shop\t", owner_name="Ada", email=" A@B.Test ",
                 phone=" 1 ", country="NG", accepted_terms=True, submitted_at=noon("01-01")),
            dict(request_id=2, business_name="Shop", owner_name=" ", email=None, phone="1",
                 country="NG", accepted_terms=True, submitted_at=noon("01-01"))]
    got = {r["request_id"]: r for r in cleaned_signups(frame(spark, "signups", rows)).collect()}
    assert (got[1]["business_name"], got[1]["email"], got[1]["complete"], got[1]["email_ok"]) == \
        ("Shop", "a@b.test", True, True)
    assert (got[2]["owner_name"], got[2]["email"], got[2]["complete"], got[2]["email_ok"]) == \
        ("", "", False, False)


def test_csv_round_trip_keeps_text(spark):
    texts = ['say "hi", then', "line\nbreak", "\ttab", "  padded  ", "Ọ̀yọ́ ñ ß", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, t string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/out"
    export_csv(df, path, hidden=["not_a_column"])
    back = spark.read.options(**CSV_READ).schema("id long, t string").csv(path)
    assert sorted(tuple(r) for r in back.collect()) == [(i, t) for i, t in enumerate(texts)]


def test_empty_report_writes_no_file(spark):
    df = spark.createDataFrame([], "id long")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/none"
    export_csv(df, path)
    import os
    assert not os.path.exists(path)
