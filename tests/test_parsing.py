"""The number and date grammars agree with Python's own parsers on ASCII text."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from lakeledger.functions.parsing import parse_amount, parse_utc_timestamp

_AMOUNT_PIECES = ["0", "1", "5", "12", "_", ".", "e", "E", "-", "+", " ", "\t", "inf", "nan", "Infinity", "d", "x", "9"]
_DATE_PIECES = ["2026", "0000", "-", "6", "06", "31", "30", "T", "t", " ", "1", "23", "24", "59", "60", ":", "Z", "z", "."]


def _python_amount(text: str):
    try:
        return float(text)
    except ValueError:
        return None


def _python_date(text: str):
    if " " in text:
        return None
    try:
        parsed = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None
    return parsed if text[:4] != "0000" else None


def _random_texts(pieces, n, seed):
    rng = random.Random(seed)
    return list({"".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(n)})


def test_amount_grammar_matches_python(spark):
    texts = _random_texts(_AMOUNT_PIECES, 4000, 7) + ["1_000", "1__0", "_1", "1_", "-nan", "+inf", ".5_5", "5._5", "1e1_0"]
    got = dict(spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_amount(F.col("t"))).collect())
    for text in texts:
        expected, actual = _python_amount(text), got[text]
        if expected is None or actual is None:
            assert expected is None and actual is None, text
        elif math.isnan(expected):
            assert math.isnan(actual), text
        else:
            assert actual == expected and math.copysign(1, actual) == math.copysign(1, expected), text


def test_date_grammar_matches_python(spark):
    texts = _random_texts(_DATE_PIECES, 6000, 11)
    texts += ["2026-6-1T3:4:5Z", "2026-06-01t10:00:00z", "2026-06-31T10:00:00Z", "2026-06-01T24:00:00Z", "2026-06-01T10:00:60Z"]
    got = dict(
        spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_utc_timestamp(F.col("t"))).collect()
    )
    for text in texts:
        assert got[text] == _python_date(text), text


def test_numbers_of_any_length_parse(spark):
    texts = ["1" + "_1" * 200_000, "1" * 300_000 + ".", "0." + "0_" * 200_000 + "1", "1" + "_1" * 200_000 + "_"]
    got = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string").select("n", parse_amount(F.col("t"))).collect()
    assert [value for _, value in sorted(got)] == [math.inf, math.inf, 0.0, None]
