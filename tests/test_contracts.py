import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import contracts as ct
from tessera.operators import upkeep
from tessera.plans.eligibility_contract import ELIGIBILITY_CONTRACT, SchemaDriftError, guard_schema
from tessera.schemas import ELIGIBILITY

ROWS = [
    ("CUST-00001", "MAT-00001", "VEND-001", True, None, Decimal("10.00"), "USD", Decimal("5.00"), Decimal("19.00"), dt.datetime(2025, 12, 31, 20)),
    ("cust-00001", "MAT-1", "VEND-1", False, "", Decimal("-1.00"), "usd", Decimal("101.00"), Decimal("-1.00"), None),
    (None, None, None, None, "x" * 501, None, None, None, None, dt.datetime(2025, 12, 29)),
    ("CUST-00001\n", "MAT-00001", "VEND-001", True, "ok", Decimal("0.00"), "EUR", Decimal("0.00"), Decimal("0.00"), dt.datetime(2026, 1, 2)),
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, ELIGIBILITY)


def test_field_checks(rows):
    got = {(r.field, r.check_name): r.violations for r in ct.field_check_violations(rows, ELIGIBILITY_CONTRACT).collect()}
    assert len(got) == 26
    assert got[("customer_id", "not_null")] == 1
    assert got[("customer_id", "pattern")] == 2  # lower case, and a trailing newline
    assert got[("material_code", "min_length")] == 1
    assert got[("eligibility_reason", "max_length")] == 1
    assert got[("price", "min")] == 1 and got[("price", "not_null")] == 1
    assert got[("currency", "enum")] == 1 and got[("currency", "length")] == 0
    assert got[("discount_percentage", "max")] == 1 and got[("tax_rate", "min")] == 1
    assert got[("last_updated", "format")] == 0 and got[("last_updated", "not_null")] == 1


def test_completeness_validity_uniqueness(spark, rows):
    comp = {r.field: (r.observed, r.passed) for r in ct.completeness(rows, {"customer_id": 1.0}).collect()}
    assert comp == {"customer_id": (0.75, False)}
    empty = ct.completeness(rows.limit(0), {"customer_id": 1.0}).first()
    assert empty.observed is None and empty.passed is False
    val = ct.validity(rows, {"currency": {"allowed": ["USD", "EUR"], "threshold": 1.0}}).first()
    assert val.observed == pytest.approx(2 / 3) and val.passed is False
    uniq = {r.fields: (r.rows, r.distinct_keys) for r in ct.uniqueness(rows, [["customer_id"], ["customer_id", "vendor_id"]]).collect()}
    assert uniq == {"customer_id": (3, 3), "customer_id,vendor_id": (3, 3)}


def test_foreign_keys_ignore_nulls(spark, rows):
    parents = spark.createDataFrame(
        [("CUST-00001", "customer"), ("VEND-001", "vendor"), ("MAT-00001", "vendor")], "ref_id string, ref_kind string"
    )
    got = {r.field: (r.orphan_rows, r.orphan_values) for r in ct.foreign_key_orphans(rows, parents, ELIGIBILITY_CONTRACT["foreign_keys"]).collect()}
    assert got == {"customer_id": (2, 2), "material_code": (3, 2), "vendor_id": (1, 1)}


def test_freshness_volume_retention(spark, rows):
    fresh = ct.freshness(rows, "last_updated", dt.datetime(2026, 1, 1), 12).first()
    assert fresh.newest == dt.datetime(2026, 1, 2) and fresh.age_hours == -24.0 and fresh.passed
    vol = {r.day: r.rows for r in ct.volume_by_day(rows, "last_updated", 1, 5).collect()}
    assert vol == {dt.date(2025, 12, 29): 1, dt.date(2025, 12, 30): 0, dt.date(2025, 12, 31): 1, dt.date(2026, 1, 1): 0, dt.date(2026, 1, 2): 1}
    assert ct.volume_by_day(rows.limit(0), "last_updated", 1, 5).count() == 0
    ts = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1),), (dt.datetime(2024, 12, 31, 23),), (dt.datetime(2024, 1, 1),), (dt.datetime(2023, 6, 1),), (None,), (dt.datetime(2027, 1, 1),)],
        "t timestamp_ntz",
    )
    tiers = [r[0] for r in ts.select(ct.retention_tier("t", dt.datetime(2026, 1, 1), 1, 2)).collect()]
    assert tiers == ["live", "archive", "archive", "expired", "unknown", "live"]


def test_conform_and_drift(spark, rows):
    incoming = rows.drop("eligibility_reason").withColumn("price", F.col("price").cast("string")).withColumn("note", F.lit("x"))
    out = ct.conform(incoming, ELIGIBILITY_CONTRACT)
    assert out.schema == ELIGIBILITY and out.filter("eligibility_reason IS NOT NULL").count() == 0
    assert out.filter("price IS NULL").count() == 1
    with pytest.raises(ValueError):
        ct.conform(rows.drop("vendor_id"), ELIGIBILITY_CONTRACT)
    drift = sorted(ct.schema_drift(incoming.schema, ELIGIBILITY_CONTRACT))
    assert drift == [
        ("eligibility_reason", "removed", False), ("note", "added", False), ("price", "type_changed", True)
    ]
    with pytest.raises(SchemaDriftError):
        guard_schema(incoming)
    additive = rows.withColumn("channel", F.lit("web"))
    assert guard_schema(additive).columns == ELIGIBILITY.fieldNames()


def test_compaction_keeps_rows(spark):
    area = workspace.new_area(spark, "compact")
    src = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id"))
    src.repartition(20).write.parquet(f"{area}/src")
    n = upkeep.compact_files(spark, f"{area}/src", f"{area}/dst", target_bytes=1 << 20)
    assert n == 1
    a, b = spark.read.parquet(f"{area}/src"), spark.read.parquet(f"{area}/dst")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert len([f for f in spark.read.parquet(f"{area}/dst").inputFiles()]) == 1


def test_validation_run_quarantines_and_fails(spark, rows):
    from tessera.plans.eligibility_contract import ContractViolation, validate_eligibility
    from tessera.sinks.errors import read_error_log

    parents = spark.createDataFrame([("CUST-00001", "customer")], "ref_id string, ref_kind string").select(
        "ref_id", "ref_kind", F.lit("n").alias("ref_name"), F.lit(True).alias("active"), F.lit(None).cast("timestamp_ntz").alias("created_at")
    )
    area = workspace.new_area(spark, "validation")
    with pytest.raises(ContractViolation) as failure:
        validate_eligibility(rows, parents, area, dt.datetime(2026, 1, 1))
    report = spark.read.parquet(failure.value.report_path)
    assert report.count() == 11
    log = read_error_log(spark, f"{area}/errors")
    assert log.count() == 3
    assert all(r.source == "eligibility" for r in log.collect())
    outcome = validate_eligibility(rows, parents, workspace.new_area(spark, "validation"), dt.datetime(2026, 1, 1), fail_on_error=False)
    assert outcome.failed_checks


def test_partitioned_compaction_keeps_rows(spark):
    area = workspace.new_area(spark, "compact")
    src = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id"))
    src.repartition(12).write.partitionBy("k").parquet(f"{area}/src")
    upkeep.compact_files(spark, f"{area}/src", f"{area}/dst", target_bytes=1 << 12, partition_by=["k"])
    a = spark.read.parquet(f"{area}/src").select("k", "id")
    b = spark.read.parquet(f"{area}/dst").select("k", "id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
