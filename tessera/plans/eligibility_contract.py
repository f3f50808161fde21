"""The eligibility data contract and the jobs that enforce it.

The contract is declared once as plain data; every check job reads it. ``contract_report``
puts every metric against its target with a severity, and ``validate_eligibility`` runs all
checks in one job: it writes the report, sends rows failing a row-level check to the error
log, and fails the run when an error-severity check does not pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import contracts as ct
from tessera.sinks.errors import error_records, row_json, write_error_log
from tessera.sinks.tables import overwrite_table, read_files_by_day, write_files
from tessera.schemas import ELIGIBILITY
from tessera.sources.tables import read_dataset_table

# Declared fields of the eligibility dataset: name, type, whether required, and the checks on
# each value, in contract order.
ELIGIBILITY_CONTRACT = {
    "fields": [
        {"name": "customer_id", "type": "STRING", "required": True,
         "checks": {"not_null": True, "pattern": "^CUST-[0-9]{5}$", "min_length": 10, "max_length": 15}},
        {"name": "material_code", "type": "STRING", "required": True,
         "checks": {"not_null": True, "pattern": "^MAT-[0-9]{5}$", "min_length": 8, "max_length": 12}},
        {"name": "vendor_id", "type": "STRING", "required": True,
         "checks": {"not_null": True, "pattern": "^VEND-[0-9]{3}$"}},
        {"name": "is_eligible", "type": "BOOLEAN", "required": True, "checks": {"not_null": True}},
        {"name": "eligibility_reason", "type": "STRING", "required": False, "checks": {"max_length": 500}},
        {"name": "price", "type": "DECIMAL(10,2)", "required": True,
         "checks": {"not_null": True, "min": 0, "max": 9999999.99}},
        {"name": "currency", "type": "STRING", "required": True,
         "checks": {"not_null": True, "enum": ["USD", "EUR", "COP", "MXN"], "length": 3}},
        {"name": "discount_percentage", "type": "DECIMAL(5,2)", "required": True,
         "checks": {"not_null": True, "min": 0, "max": 100}},
        {"name": "tax_rate", "type": "DECIMAL(5,2)", "required": True,
         "checks": {"not_null": True, "min": 0, "max": 100}},
        {"name": "last_updated", "type": "TIMESTAMP_NTZ", "required": True,
         "checks": {"not_null": True, "format": "iso8601"}},
    ],
    "primary_key": ["customer_id", "material_code", "vendor_id"],
    "unique_fields": ["customer_id"],
    "completeness": {"customer_id": 1.0, "price": 0.99},
    "validity": {"currency": {"allowed": ["USD", "EUR", "COP", "MXN"], "threshold": 1.0}},
    "foreign_keys": [
        {"field": "customer_id", "parent_kind": "customer"},
        {"field": "material_code", "parent_kind": "material"},
        {"field": "vendor_id", "parent_kind": "vendor"},
    ],
    "custom_checks": [
        {"name": "eligibility_consistency", "threshold": 0, "severity": "error",
         "condition": "is_eligible = FALSE AND (eligibility_reason IS NULL OR eligibility_reason = '')"},
        {"name": "price_positive", "threshold": 0, "severity": "error",
         "condition": "is_eligible = TRUE AND price <= 0"},
    ],
    "freshness": {"field": "last_updated", "max_age_hours": 12, "severity": "warning"},
    "volume": {"field": "last_updated", "min_rows": 100_000, "max_rows": 10_000_000, "severity": "error"},
    "retention": {"field": "last_updated", "archive_after_years": 1, "delete_after_years": 2},
}
# Logical evaluation time of the registered jobs when the scheduler supplies none.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0)


def eligibility(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "eligibility")


def master_ref(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset_table(spark, sf_dir, "master_ref")


def field_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Violations of each declared field check (26 checks, one scan)."""
    return ct.field_check_violations(eligibility(spark, sf_dir), ELIGIBILITY_CONTRACT)


def completeness_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Non-NULL share of each field with a completeness threshold."""
    return ct.completeness(eligibility(spark, sf_dir), ELIGIBILITY_CONTRACT["completeness"])


def validity_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of currency values inside the allowed set."""
    return ct.validity(eligibility(spark, sf_dir), ELIGIBILITY_CONTRACT["validity"])


def uniqueness_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Uniqueness of the unique field and of the composite primary key."""
    c = ELIGIBILITY_CONTRACT
    key_sets = [[f] for f in c["unique_fields"]] + [c["primary_key"]]
    return ct.uniqueness(eligibility(spark, sf_dir), key_sets).select(
        "fields", "rows", "distinct_keys", "observed", "passed"
    )


def foreign_key_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and distinct values of each foreign key with no parent in master_ref."""
    return ct.foreign_key_orphans(eligibility(spark, sf_dir), master_ref(spark, sf_dir), ELIGIBILITY_CONTRACT["foreign_keys"])


def custom_sql_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The contract's custom count checks."""
    return ct.custom_counts(eligibility(spark, sf_dir), ELIGIBILITY_CONTRACT["custom_checks"])


def freshness_check(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest row at ``as_of`` against the twelve-hour limit."""
    f = ELIGIBILITY_CONTRACT["freshness"]
    return ct.freshness(eligibility(spark, sf_dir), f["field"], as_of, f["max_age_hours"])


def volume_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per day of last update against the daily volume bounds, empty days included."""
    v = ELIGIBILITY_CONTRACT["volume"]
    return ct.volume_by_day(eligibility(spark, sf_dir), v["field"], v["min_rows"], v["max_rows"])


def _tier(as_of: datetime):
    r = ELIGIBILITY_CONTRACT["retention"]
    return ct.retention_tier(r["field"], as_of, r["archive_after_years"], r["delete_after_years"])


def count_tiers(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Rows per retention tier (live, archive, expired, unknown) at ``as_of``."""
    return rows.groupBy(_tier(as_of).alias("tier")).agg(F.count(F.lit(1)).alias("rows"))


def retention_tiers(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply the retention policy at ``as_of`` (archive rows moved to the archive location,
    expired rows left out of the table) and report the rows per tier."""
    apply_retention(spark, sf_dir, as_of)
    return count_tiers(eligibility(spark, sf_dir), as_of)


def apply_retention(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> dict[str, str]:
    """Move archive rows to the archive location and keep only live and unknown rows in the
    table; expired rows are deleted. Returns the two paths written."""
    area = workspace.new_area(spark, "retention")
    tiered = eligibility(spark, sf_dir).withColumn("_tier", _tier(as_of))
    write_files(tiered.filter(F.col("_tier") == "archive").drop("_tier"), f"{area}/archive", "last_updated")
    write_files(tiered.filter(F.col("_tier").isin("live", "unknown")).drop("_tier"), f"{area}/table", "last_updated")
    return {"archive": f"{area}/archive", "table": f"{area}/table"}


def retained_rows_by_day(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rows not expired at ``as_of``, written as Parquet partitioned by day of last update
    (replacing the folder), and read back with their day."""
    path = workspace.new_area(spark, "retention_partitioned_write") + "/eligibility"
    kept = eligibility(spark, sf_dir).filter(_tier(as_of) != "expired")
    write_files(kept, path, "last_updated")
    return read_files_by_day(spark, path, ELIGIBILITY)


def eligibility_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All eligibility rows written partitioned by day of last update, read back."""
    path = workspace.new_area(spark, "write_files") + "/eligibility"
    write_files(eligibility(spark, sf_dir), path, "last_updated")
    return read_files_by_day(spark, path, ELIGIBILITY)


def distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate distinct counts of every eligibility column (exact below 1,000)."""
    return ct.approx_distinct_counts(eligibility(spark, sf_dir))


REPORT_SCHEMA = "check_name string, field string, observed double, target double, severity string, passed boolean"


def _scalar_metrics(rows: DataFrame, contract, as_of: datetime) -> DataFrame:
    """Completeness, validity, custom counts and freshness from a single global aggregate,
    so the report scans the dataset once for all of them."""
    fr = contract["freshness"]
    aggs = [F.count(F.lit(1)).alias("_n"), F.max(fr["field"]).alias("_newest")]
    aggs += [F.count(f).alias(f"_c_{f}") for f in contract["completeness"]]
    for f, rule in contract["validity"].items():
        aggs += [F.count(f).alias(f"_d_{f}"), F.count_if(F.col(f).isin(list(rule["allowed"]))).alias(f"_a_{f}")]
    aggs += [
        F.count_if(F.coalesce(F.expr(c["condition"]), F.lit(False))).alias(f"_x_{c['name']}")
        for c in contract["custom_checks"]
    ]
    one = rows.agg(*aggs)

    def ratio(num: str, den: str):
        return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den).cast("double"))

    age = F.timestamp_diff("MICROSECOND", F.col("_newest"), F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")).cast("double") / 3.6e9
    items = [
        (F.lit("completeness"), F.lit(f), ratio(f"_c_{f}", "_n"), F.lit(float(t)), F.lit("error"), F.lit(True))
        for f, t in contract["completeness"].items()
    ]
    items += [
        (F.lit("validity"), F.lit(f), ratio(f"_a_{f}", f"_d_{f}"), F.lit(float(r["threshold"])), F.lit("error"), F.lit(True))
        for f, r in contract["validity"].items()
    ]
    items += [
        (F.lit(c["name"]), F.lit("*"), F.col(f"_x_{c['name']}").cast("double"), F.lit(float(c["threshold"])),
         F.lit(c.get("severity", "error")), F.lit(False))
        for c in contract["custom_checks"]
    ]
    items.append(
        (F.lit("freshness"), F.lit(fr["field"]), age, F.lit(float(fr["max_age_hours"])), F.lit(fr["severity"]), F.lit(False))
    )
    names = ["check_name", "field", "observed", "target", "severity", "_at_least"]
    return one.select(F.inline(F.array(*[F.struct(*[v.alias(n) for v, n in zip(item, names)]) for item in items])))


def build_report(rows: DataFrame, parents: DataFrame, as_of: datetime, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """Every contract metric against its target: completeness, validity and uniqueness
    must reach their targets, the rest must stay at or below them. Row-level metrics share
    one scan; uniqueness, daily volume and foreign keys are one grouped pass each."""
    scalar = _scalar_metrics(rows, contract, as_of)
    uniq = ct.uniqueness(rows, [contract["primary_key"]]).select(
        F.lit("uniqueness").alias("check_name"), F.col("fields").alias("field"), "observed",
        F.lit(1.0).alias("target"), F.lit("error").alias("severity"), F.lit(True).alias("_at_least"),
    )
    vo = contract["volume"]
    vol = (
        ct.volume_by_day(rows, vo["field"], vo["min_rows"], vo["max_rows"])
        .agg(F.count_if(~F.col("passed")).cast("double").alias("observed"))
        .select(
            F.lit("volume").alias("check_name"), F.lit(vo["field"]).alias("field"), "observed",
            F.lit(0.0).alias("target"), F.lit(vo["severity"]).alias("severity"), F.lit(False).alias("_at_least"),
        )
    )
    fk = ct.foreign_key_orphans(rows, parents, contract["foreign_keys"]).select(
        F.lit("foreign_key").alias("check_name"), "field", F.col("orphan_rows").cast("double").alias("observed"),
        F.lit(0.0).alias("target"), F.lit("error").alias("severity"), F.lit(False).alias("_at_least"),
    )
    allrows = reduce(DataFrame.unionByName, [scalar, uniq, vol, fk])
    passed = F.when(F.col("_at_least"), F.col("observed") >= F.col("target")).otherwise(
        F.col("observed") <= F.col("target")
    )
    return allrows.select(
        "check_name", "field", "observed", "target", "severity", F.coalesce(passed, F.lit(False)).alias("passed")
    )


def contract_report(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per contract metric with observed value, target, severity and outcome."""
    return build_report(eligibility(spark, sf_dir), master_ref(spark, sf_dir), as_of)


class ContractViolation(RuntimeError):
    """An error-severity contract check failed; the report was written to ``report_path``."""

    def __init__(self, failed: list[str], report_path: str):
        super().__init__(f"contract checks failed: {', '.join(failed)} (report at {report_path})")
        self.failed = failed
        self.report_path = report_path


@dataclass(frozen=True)
class ValidationOutcome:
    report_path: str
    error_log_path: str
    failed_checks: list[str]


def row_level_failures(rows: DataFrame, contract=ELIGIBILITY_CONTRACT):
    """Names of the row-level checks (field checks and custom checks) each row fails."""
    failures = ct.row_failures(rows, contract)
    names = [F.when(cond, F.lit(f"{field}.{check}")) for (field, check), cond in failures.items()]
    names += [
        F.when(F.coalesce(F.expr(c["condition"]), F.lit(False)), F.lit(c["name"])) for c in contract["custom_checks"]
    ]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def validate_eligibility(
    rows: DataFrame, parents: DataFrame, area: str, as_of: datetime, fail_on_error: bool = True
) -> ValidationOutcome:
    """Run every contract check in one job: write the report, quarantine failing rows to the
    CSV error log, then fail when an error-severity check did not pass."""
    report = build_report(rows, parents, as_of)
    report_path, log_path = f"{area}/report", f"{area}/errors"
    overwrite_table(report, report_path, num_partitions=1)
    flagged = rows.withColumn("_failed", row_level_failures(rows))
    bad = flagged.filter(F.size("_failed") > 0)
    write_error_log(
        error_records(
            bad, F.lit("eligibility"), F.lit("contract_validation"), row_json(rows.columns),
            F.lit(as_of.isoformat(sep=" ")), F.array_join("_failed", ", "),
        ),
        log_path,
        num_files=None,
    )
    written = rows.sparkSession.read.parquet(report_path)
    failed = [
        f"{r['check_name']}({r['field']})"
        for r in written.filter((F.col("severity") == "error") & ~F.col("passed")).collect()
    ]
    outcome = ValidationOutcome(report_path, log_path, failed)
    if failed and fail_on_error:
        raise ContractViolation(failed, report_path)
    return outcome


def validation_run(spark: SparkSession, sf_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The full contract validation; returns the written report, also when the run fails."""
    area = workspace.new_area(spark, "contract_validation_run")
    try:
        outcome = validate_eligibility(eligibility(spark, sf_dir), master_ref(spark, sf_dir), area, as_of)
        path = outcome.report_path
    except ContractViolation as failure:
        path = failure.report_path
    return spark.read.parquet(path)


class SchemaDriftError(ValueError):
    """An incoming dataset changes the contract's schema in a breaking way."""


def schema_drift_report(incoming: DataFrame, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """One row per column that differs from the contract: added, removed or type_changed,
    and whether the change breaks the contract (only additive change is allowed)."""
    rows = ct.schema_drift(incoming.schema, contract)
    return incoming.sparkSession.createDataFrame(rows, "column_name string, change string, breaking boolean")


def guard_schema(incoming: DataFrame, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """Refuse a load whose schema breaks the contract; otherwise conform it to the contract."""
    breaking = [name for name, _, is_breaking in ct.schema_drift(incoming.schema, contract) if is_breaking]
    if breaking:
        raise SchemaDriftError(f"breaking schema changes in columns {breaking}")
    return ct.conform(incoming, contract)


def conform_to_contract(incoming: DataFrame, contract=ELIGIBILITY_CONTRACT) -> DataFrame:
    """Project an incoming dataset onto the contract's fields and types."""
    return ct.conform(incoming, contract)
