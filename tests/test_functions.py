"""Scalar expressions: exact rounding, text cleaning, parsing."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from bizlens.functions import text
from bizlens.functions.numeric import ratio
from bizlens.functions.text import canonical_phone, parse_decimal, parse_integer, parse_iso_date, strip_currency, strip_ws, title_case
from bizlens.operators.clean import type_texts


def test_ratio_rounds_half_even_exactly(spark):
    rows = [(Decimal("10.01"), 2), (Decimal("10.03"), 2), (Decimal("-10.01"), 2), (Decimal("1.00"), 3), (Decimal("5.00"), 0)]
    df = spark.createDataFrame(rows, "num decimal(28,2), den bigint")
    got = [r[0] for r in df.select(ratio(F.col("num"), F.col("den"), when_zero=F.lit(0))).collect()]
    # 5.005 -> 5.00 (even), 5.015 -> 5.02, -5.005 -> -5.00, 0.3333 -> 0.33, zero denominator -> 0
    assert got == [Decimal("5.00"), Decimal("5.02"), Decimal("-5.00"), Decimal("0.33"), Decimal("0.00")]


def test_percentage_ratio(spark):
    df = spark.createDataFrame([(Decimal("90.00"), Decimal("100.00")), (Decimal("890.00"), Decimal("900.00"))], "p decimal(28,2), r decimal(28,2)")
    got = [r[0] for r in df.select(ratio(F.col("p"), F.col("r"), num_scale=2, den_scale=2, factor=100, precision=10)).collect()]
    assert got == [Decimal("90.00"), Decimal("98.89")]


def test_title_case_and_trim(spark):
    # Made-up names exercising apostrophes, hyphens, digits and full-width padding.
    df = spark.createDataFrame([("o'neil acme-corp 3m",), ("　  beta LTD\t",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case(strip_ws("s"))).collect()]
    assert got == ["O'Neil Acme-Corp 3M", "Beta Ltd", None]


def test_phone_canonical(spark):
    df = spark.createDataFrame([("212-555-0100",), ("+1 (212) 555-0199",), ("invalid",), ("12",), (None,)], "p string")
    got = [r[0] for r in df.select(canonical_phone("p")).collect()]
    assert got == ["+12125550100", "+12125550199", None, None, None]


def test_parsers(spark):
    df = spark.createDataFrame(
        [("$1,200.50", " 3 ", "2026-02-28"), ("n/a", "3.0", "2026-02-30"), ("₹ 7", "-2", " 2026-01-05")],
        "r string, o string, d string",
    )
    got = df.select(parse_decimal(strip_currency("r")), parse_integer(strip_ws("o")), parse_iso_date(strip_ws("d"))).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("1200.500000"), 3, __import__("datetime").date(2026, 2, 28)),
        (None, None, None),
        (Decimal("7.000000"), -2, __import__("datetime").date(2026, 1, 5)),
    ]


def test_typed_dates_times_and_money(spark):
    rows = [
        (" 2025-02-28 ", "2025-01-02", "$1,200.50"),
        ("2025-02-30", "2025-01-02T03:04:05+01:00", "1200.50 USD"),
        ("02/03/2025", "2025-01-02 03:04", "-$5"),
        (None, "soon", "3-4"),
        ("", None, "n/a"),
    ]
    typed = type_texts(spark.createDataFrame(rows, "d string, t string, m string"), ["d"], ["t"], ["m"])
    found = typed.select(F.col("d").cast("string"), F.unix_timestamp("t"), "m").collect()
    assert [r[0] for r in found] == ["2025-02-28", None, None, None, None]
    assert [r[1] for r in found] == [1735776000, 1735783445, 1735787040, None, None]
    assert [r[2] for r in found] == [Decimal("1200.50"), Decimal("1200.50"), Decimal("-5"), None, None]


def test_title_case_twice_changes_nothing(spark):
    rows = spark.createDataFrame([("DİYARBAKIR",), ("o'neil 3m",), ("ŉa ǆ",), (None,)], "x string")
    once = rows.select(text.title_case(text.nfkc("x")).alias("x"))
    twice = once.select(text.title_case(text.nfkc("x")).alias("x"))
    assert once.collect() == twice.collect() and once.collect()[1].x == "O'Neil 3M"


def test_strip_ws_removes_what_python_strips_without_a_pattern(spark):
    # Every character of the basic plane around a word, surrogates aside.
    texts = [f"{chr(i)} a b{chr(i)}\n" for i in range(1, 0xFFFF) if not 0xD800 <= i < 0xE000] + ["", " \t\u3000"]
    df = spark.createDataFrame([(x,) for x in texts], "s string").select("s", strip_ws("s").alias("t"))
    assert all(r.t == r.s.strip() for r in df.collect())
    # Patterns took most of the time of parsing a file.
    assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()
