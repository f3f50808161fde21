"""Declared schemas of the tables the jobs read, built without a live session."""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "DOUBLE": T.DoubleType(),
    "BINARY": T.BinaryType(),
}
_DECIMAL = re.compile(r"DECIMAL\((\d+),\s*(\d+)\)")


def schema(spec: str) -> T.StructType:
    """``"a BIGINT, b DECIMAL(12,2)"`` as a nullable ``StructType`` (flat types only)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec.strip()):
        name, type_text = part.strip().split(None, 1)
        type_text = type_text.strip().upper()
        m = _DECIMAL.fullmatch(type_text)
        dtype = T.DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_text]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


REPORT_FEED = schema(
    "rec_id BIGINT, run_id STRING, page_no INT, fetched_at TIMESTAMP_NTZ, yr STRING, "
    "mo STRING, entity STRING, employers STRING, members STRING, workers STRING, "
    "voluntary STRING, pensioners STRING, loyalty STRING, entitled STRING, "
    "dependants STRING, covered STRING"
)
MEMBER_COLUMNS = (
    "member_id",
    "fund_code",
    "status",
    "category",
    "salary",
    "dependants",
    "updated_at",
    "load_no",
)
MEMBER = schema(
    "member_id BIGINT, fund_code STRING, status STRING, category STRING, "
    "salary DECIMAL(12,2), dependants INT, updated_at TIMESTAMP_NTZ, load_no INT"
)
BOOKMARKS = schema("table_name STRING, consumer STRING, version BIGINT, tagged_at TIMESTAMP_NTZ")
ELIGIBILITY = schema(
    "customer_id STRING, material_code STRING, vendor_id STRING, is_eligible BOOLEAN, "
    "eligibility_reason STRING, price DECIMAL(10,2), currency STRING, "
    "discount_percentage DECIMAL(5,2), tax_rate DECIMAL(5,2), last_updated TIMESTAMP_NTZ"
)
ERROR_RECORD = schema("source STRING, step STRING, row STRING, dt TIMESTAMP_NTZ, error STRING")
