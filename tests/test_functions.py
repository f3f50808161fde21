import datetime as dt

import pytest

from tessera.functions import (
    change_flag,
    filter_contains_any,
    filter_in,
    filter_not_in,
    filter_spec,
    normalize_text,
    redact_text,
    strip_whitespace,
    to_int32,
)


def test_normalize_text(spark):
    rows = ["  ccf001  ", "a\t\tb\nc", "   ", None, "ccf 001", "x\x0by"]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    out = [r[0] for r in df.select(normalize_text("s")).collect()]
    assert out == ["CCF001", "A B C", "", None, "CCF 001", "X Y"]
    again = df.select(normalize_text(normalize_text("s"))).collect()
    assert [r[0] for r in again] == out


def test_strip_whitespace_strings_only(spark):
    df = spark.createDataFrame(
        [("  test  ", "hello\t\tworld", "   ", dt.datetime(2024, 1, 1)), ("012", None, "\t\t  \t", None)],
        "a string, b string, c string, t timestamp_ntz",
    )
    out = strip_whitespace(df).collect()
    assert out[0]["a"] == "test" and out[0]["b"] == "helloworld" and out[0]["c"] is None
    assert out[0]["t"] == dt.datetime(2024, 1, 1)
    assert out[1]["a"] == "012" and out[1]["b"] is None and out[1]["c"] is None
    only_a = strip_whitespace(df, ["a"]).collect()
    assert only_a[0]["b"] == "hello\t\tworld"


@pytest.mark.parametrize(
    "text,value",
    [("01", 1), (" +12 ", 12), ("-5", -5), ("12.0", None), ("7.7", None), ("n/a", None), ("", None),
     ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), (None, None),
     ("\t42\n", 42), ("1e3", None), ("12 ", None)],
)
def test_to_int32(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(to_int32("s")).first()[0] == value


def test_filters_empty_and_null(spark):
    df = spark.createDataFrame([("USD",), ("usd",), (" EUR",), (None,), ("EUR",)], "c string")
    assert df.filter(filter_in("c", ["USD", "EUR"])).count() == 2
    assert df.filter(filter_in("c", [])).count() == 5
    assert sorted(r[0] for r in df.filter(filter_not_in("c", ["USD", "EUR"])).collect()) == [" EUR", "usd"]
    assert df.filter(filter_not_in("c", [])).count() == 5
    assert df.filter(filter_not_in("c", ["USD", None])).count() == 0


def test_contains_any(spark):
    # Made-up log lines for the test.
    df = spark.createDataFrame([("password=x",), ("PASSWORD=x",), ("card 1234",), (None,)], "m string")
    assert df.filter(filter_contains_any("m", ["password=", "card "])).count() == 2
    assert df.filter(filter_contains_any("m", [])).count() == 4


def test_change_flag(spark):
    df = spark.createDataFrame([(None, None), (None, "x"), ("x", "x"), ("x", None), ("x", "y")], "a string, b string")
    assert [r[0] for r in df.select(change_flag("a", "b")).collect()] == [False, False, False, True, True]


def test_filter_spec(spark):
    df = spark.createDataFrame(
        [("USD", "VEND-002", 150.0), ("USD", "VEND-000", 150.0), ("CLP", "VEND-002", 150.0), ("USD", "VEND-002", None)],
        "currency string, vendor_id string, price double",
    )
    spec = {"filters": {"isin": {"currency": ["USD"], "vendor_id": []}, "notin": {"vendor_id": ["VEND-000"]}, "gte": {"price": 100}}}
    assert df.filter(filter_spec(spec)).count() == 1
    with pytest.raises(ValueError):
        filter_spec({"between": {"price": [1, 2]}})


def test_redact_text(spark):
    # Made-up secrets, addresses and card numbers for the test.
    rows = [
        "login password=hunter2 ok",
        "secret=abc token=t0k",
        "api_key=1 api-key=2 apikey=3",
        "PASSWORD=stays",
        "mail jane.doe@example.com now",
        "card 4111 1111 1111 1111 and 4111-1111-1111-1111",
        "line1\r\nline2\tend",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "m string")
    out = [r[0] for r in df.select(redact_text("m")).collect()]
    assert out[0] == "login [REDACTED] ok"
    assert out[1] == "[REDACTED] [REDACTED]"
    assert out[2] == "[REDACTED] [REDACTED] [REDACTED]"
    assert out[3] == "PASSWORD=stays"
    assert out[4] == "mail [REDACTED] now"
    assert out[5] == "card [REDACTED] and [REDACTED]"
    assert out[6] == "line1  line2 end"


def test_redact_then_truncate(spark):
    # A made-up long message whose made-up secret straddles the cut.
    text = "x" * 9_980 + " password=" + "y" * 30 + " " + "z" * 10_000
    out = spark.createDataFrame([(text,)], "m string").select(redact_text("m")).first()[0]
    assert len(out) == 10_000 and out.endswith("... (truncated)")
    assert "password=" not in out
    short = spark.createDataFrame([("a" * 10_000,)], "m string").select(redact_text("m")).first()[0]
    assert short == "a" * 10_000


def test_recommended_conf_sizes_shuffles():
    from tessera.session import recommended_conf

    conf = recommended_conf(input_bytes=100 * 1024**4)
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(conf["spark.sql.shuffle.partitions"]) == 102_400
    assert recommended_conf(input_bytes=2000 * 1024**3)["spark.sql.shuffle.partitions"] == "2000"
    assert recommended_conf(input_bytes=1)["spark.sql.shuffle.partitions"] == "200"


def test_command_line_lists_and_runs(spark, data_dir, capsys):
    import os

    from tessera import workspace
    from tessera.__main__ import main

    assert main(["list"]) == 0
    assert "monthly_report_load:" in capsys.readouterr().out
    out = workspace.new_area(spark, "cli") + "/out"
    assert main(["run", "dedup_by_key", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
