"""Bringing a key-value store to the portfolio that the offers say, by hand-worked rows."""

import datetime as dt
import decimal
import gzip
import json

import pytest

from tessera import workspace
from tessera.plans import customer_portfolio as portfolio
from tessera.sinks.errors import read_error_log
from tests.fakes import FileKVStore

D = decimal.Decimal
SCHEMA = (
    "customer_id string, material_code string, vendor_id string, is_eligible boolean, price decimal(10,2), currency string,"
    " discount_percentage decimal(5,2), tax_rate decimal(5,2)"
)
FIRST = [
    ("CUST-00001", "MAT-00001", "VEND-002", True, D("12345678.90"), "USD", D("0.10"), None),
    ("CUST-00001", "MAT-00001", "VEND-001", True, D("0.07"), "EUR", None, D("19.00")),
    ("CUST-00001", "MAT-00001", "VEND-003", False, D("1.00"), "EUR", None, None),
    ("CUST-00001", "MAT-00002", "VEND-001", True, D("5.00"), None, None, None),
    ("CUST-00002", "MAT-00001", "VEND-001", True, D("6.00"), "USD", None, None),
    ("CUST-00003", "MAT-00001", "VEND-001", None, D("6.00"), "USD", None, None),
]


@pytest.fixture
def run(spark):
    area = workspace.new_area(spark, "portfolio")
    store = FileKVStore(f"{area}/store", throttle_first=2)

    def load(rows, **options):
        done = portfolio.load_portfolio(
            spark.createDataFrame(rows, SCHEMA), store, f"{area}/errors", dt.datetime(2026, 1, 1), sleep=lambda s: None, **options
        )
        held = {(r.pk, r.sk): [tuple(o) for o in r.offers] for r in portfolio.read_portfolio(spark, store).collect()}
        return (done.written, done.deleted, done.rejected.count()), held

    load.store, load.area = store, area
    return load


def test_store_follows_the_offers(run):
    counts, held = run(FIRST)
    assert counts == (3, 0, 0) and held == {
        ("CUST#00001", "PORTFOLIO#MAT-00001"): [("VEND-001", D("0.07"), "EUR", None, D("19.00")), ("VEND-002", D("12345678.90"), "USD", D("0.10"), None)],
        ("CUST#00001", "PORTFOLIO#MAT-00002"): [("VEND-001", D("5.00"), None, None, None)],
        ("CUST#00002", "PORTFOLIO#MAT-00001"): [("VEND-001", D("6.00"), "USD", None, None)],
    }
    assert run(FIRST) == ((0, 0, 0), held)
    counts, now = run([*FIRST[:3], (*FIRST[3][:4], D("5.01"), *FIRST[3][5:]), (*FIRST[4][:3], False, *FIRST[4][4:])])
    assert counts == (1, 1, 0) and set(now) == set(held) - {("CUST#00002", "PORTFOLIO#MAT-00001")}
    assert now["CUST#00001", "PORTFOLIO#MAT-00002"][0][1] == D("5.01")


def test_other_items_stay_and_large_ones_are_rejected(spark, run):
    run.store.throttle_first = 0
    run.store.put_items([{"pk": "CUST#00001", "sk": "PROFILE", "payload": gzip.compress(b"{}")}])
    _, held = run(FIRST)
    assert len(held) == 3
    counts, held = run([(*r[:4], D("9.99"), *r[5:]) for r in FIRST], limit=20)
    assert counts == (0, 3, 3) and held == {} and list(run.store.state()) == [("CUST#00001", "PROFILE")]
    errors = read_error_log(spark, f"{run.area}/errors").collect()
    assert {json.loads(e.row)["sk"] for e in errors} == {"PORTFOLIO#MAT-00001", "PORTFOLIO#MAT-00002"} and len(errors) == 3
