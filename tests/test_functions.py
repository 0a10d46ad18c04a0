"""Column functions against hand-worked values and brute-force references."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart.functions import (
    coerce_int,
    date_key,
    elapsed_days,
    half_up_ratio,
    normalize_token,
    pad_zip,
    parse_stamp,
    parse_stamp_strict,
    prettify_label,
    round_half_even,
    title_case,
)


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_pad_zip_never_truncates(spark):
    assert one_column(spark, [1037, 123456, None], "bigint", pad_zip) == ["01037", "123456", None]


def test_title_case_letter_runs(spark):
    values = ["santa barbara d'oeste", "mogi-guacu", "3d x2y", "", None, "  são paulo ", "são"]
    assert one_column(spark, values, "string", title_case) == [
        "Santa Barbara D'Oeste",
        "Mogi-Guacu",
        "3D X2Y",
        "",
        None,
        "  São Paulo ",
        "SãO",
    ]


def test_prettify_label(spark):
    assert one_column(spark, ["cama_mesa_banho", "PC_gamer", None], "string", prettify_label) == [
        "Cama Mesa Banho",
        "Pc Gamer",
        None,
    ]


def test_normalize_token_strips_unicode_space(spark):
    values = ["\tBoleto\n", " Credit_Card ", " voucher　", None]
    assert one_column(spark, values, "string", normalize_token) == ["boleto", "credit_card", "voucher", None]


def test_coerce_int(spark):
    values = ["2.7", "x", "0", "NaN", None, "", "2.0", "-3.7", "12"]
    assert one_column(spark, values, "string", coerce_int) == [2, 1, 0, 1, 1, 1, 2, -3, 12]


def test_parse_stamp_lenient(spark):
    values = ["2022-03-05 10:11:12", "2022-02-30 10:00:00", "0000-00-00 00:00:00", "05-03-2022 10:11:12",
              " 2022-03-05 10:11:12", "2022-03-05", "junk", None, "2022-03-05 24:00:00"]
    got = one_column(spark, values, "string", parse_stamp)
    assert got[0] == dt.datetime(2022, 3, 5, 10, 11, 12)
    assert got[1:] == [None] * 8


def test_parse_stamp_strict_fails(spark):
    df = spark.createDataFrame([("junk",)], "v string")
    try:
        df.select(parse_stamp_strict(F.col("v"), "stamp")).collect()
    except Exception as e:  # the job must fail, whatever the exception class
        assert "unparseable stamp" in str(e)
    else:
        raise AssertionError("strict parse accepted junk")


def test_date_key_and_elapsed_days(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 3, 5, 10), dt.datetime(2022, 3, 5, 8)), (dt.datetime(2017, 1, 1, 23), dt.datetime(2017, 1, 5, 1)), (None, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    rows = df.select(date_key(F.col("a")), elapsed_days(F.col("a"), F.col("b"))).collect()
    assert [tuple(r) for r in rows] == [(5032022, -1), (1012017, 3), (19000101, None)]


def test_round_half_even_on_scaled_double(spark):
    assert one_column(spark, [4.25, 4.35, 4.15, 2.0], "double", lambda c: round_half_even(c, 1)) == [4.2, 4.4, 4.2, 2.0]


def test_half_up_ratio_matches_exact_decimal(spark):
    rng = random.Random(7)
    cases = [(rng.randint(-10**6, 10**6), rng.randint(1, 5000)) for _ in range(300)]
    cases += [(5, 2), (-5, 2), (1, 8), (0, 3), (7, 0), (None, 4)]
    df = spark.createDataFrame(cases, "n bigint, d bigint")
    got = df.select(half_up_ratio(F.col("n"), F.col("d"), 2).alias("r")).collect()
    for (n, d), row in zip(cases, got):
        if n is None or d == 0:
            assert row.r is None
        else:
            want = (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert row.r == want, (n, d, row.r, want)


def test_half_up_ratio_with_scaled_operands(spark):
    df = spark.createDataFrame([(Decimal("220.00"), Decimal("302.00"))], "n decimal(23,2), d decimal(23,2)")
    r = df.select(half_up_ratio(F.col("n"), F.col("d"), 4, num_scale=2, den_scale=2)).first()[0]
    assert r == Decimal("0.7285")


def test_text_that_only_looks_like_a_stamp_or_number(spark):
    from pyspark.sql import functions as F

    from starmart.functions.numbers import coerce_int
    from starmart.functions.stamps import parse_stamp
    from starmart.plans.quality import fold_text

    stamps = spark.createDataFrame([("2022-01-01 00:00:00\n",), ("2022-01-01 00:00:00",)], "s string")
    assert [r[0] is None for r in stamps.select(parse_stamp(F.col("s"))).collect()] == [True, False]
    numbers = spark.createDataFrame([("2d",), ("3f",), ("0x1p3",), ("NaN",), ("3.7",), ("12",)], "s string")
    assert [r[0] for r in numbers.select(coerce_int(F.col("s"))).collect()] == [1, 1, 1, 1, 3, 12]
    letters = spark.createDataFrame([("ẽй", "ẽй")], "a string, b string")
    assert letters.where(fold_text(F.col("a")) == fold_text(F.col("b"))).count() == 1
