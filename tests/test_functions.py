"""Column expressions on small hand-built rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from uptake.functions import (
    age_in_years,
    annualize_amount,
    email_domain,
    encode_label,
    first_name,
    first_number,
    keep_allowed,
    last_name,
    membership_flag,
    ordinal_map,
    parse_iso_date,
    range_midpoint,
    strip_digits,
    total_months,
)


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_pay_text_parsing(spark):
    texts = ["£25000", "£400 pw", "£2000 per month", "range £20000-£30000", "no digits", None, "", "12.5k"]
    df = one_column(spark, texts).select(
        "v", strip_digits("v").alias("fmt"), first_number("v").alias("first"),
        range_midpoint("v").alias("mid"), annualize_amount("v").alias("annual"))
    got = {r["v"]: r for r in df.collect()}
    assert got["£25000"]["annual"] == 25000.0
    assert got["£400 pw"]["annual"] == 400.0 * 52
    assert got["£2000 per month"]["annual"] == 2000.0 * 12
    assert got["range £20000-£30000"]["annual"] == 25000.0
    assert got["no digits"]["annual"] is None
    assert got[None]["annual"] is None and got[None]["fmt"] is None
    assert got[""]["first"] is None
    assert got["12.5k"]["first"] == 12.0 and got["12.5k"]["mid"] == 8.5
    assert got["£400 pw"]["fmt"] == "£ pw"


def test_names_and_email(spark):
    rows = ["Mr. John Smith", "Anna Lee", "Miss Jane Doe", "Single", None, "Dr. Ann Marie Jones Jr"]
    df = one_column(spark, rows).select("v", first_name("v").alias("f"), last_name("v").alias("l"))
    got = {r["v"]: (r["f"], r["l"]) for r in df.collect()}
    assert got["Mr. John Smith"] == ("John", "Smith")
    assert got["Anna Lee"] == ("Anna", "Lee")
    assert got["Miss Jane Doe"] == ("Jane", "Doe")
    assert got["Single"] == ("Single", None)
    assert got[None] == (None, None)
    emails = one_column(spark, ["a@x.com", "b@", "plain", None, "a@b@c"]).select("v", email_domain("v").alias("d"))
    dom = {r["v"]: r["d"] for r in emails.collect()}
    assert dom == {"a@x.com": "x.com", "b@": "", "plain": None, None: None, "a@b@c": "b"}


def test_dates_and_ages(spark):
    df = one_column(spark, ["2000-01-01", "1999-02-30", "01/02/1999", None, "2020-06-15"])
    out = df.select("v", parse_iso_date("v").alias("d")).select(
        "v", "d", age_in_years("d", dt.date(2020, 6, 15)).alias("age"))
    got = {r["v"]: (r["d"], r["age"]) for r in out.collect()}
    assert got["2000-01-01"] == (dt.date(2000, 1, 1), (dt.date(2020, 6, 15) - dt.date(2000, 1, 1)).days // 365)
    assert got["1999-02-30"] == (None, None)
    assert got["01/02/1999"] == (None, None)
    assert got["2020-06-15"][1] == 0


def test_recodes(spark):
    df = spark.createDataFrame(
        [("Yes", "Married", "a", 1, 2), ("No", "Never-married", "b", None, 3), (None, None, None, 4, None),
         ("maybe", "Divorced", "c", 0, 0)],
        "label string, marital string, town string, y long, m long")
    out = df.select(
        encode_label("label", "Yes").alias("model"), encode_label("label", "Yes", "No").alias("explore"),
        membership_flag("marital", ["Never-married", "Divorced"], "No", "Yes").alias("married"),
        keep_allowed("town", ["a", "b"], "other").alias("town"),
        ordinal_map("town", {"a": 1, "b": 2}).alias("rank"),
        total_months("y", "m").alias("months"),
    ).collect()
    assert [r["model"] for r in out] == [1, 0, None, 0]
    assert [r["explore"] for r in out] == [1, 0, None, None]
    assert [r["town"] for r in out] == ["a", "b", "other", "other"]
    assert [r["rank"] for r in out][:2] == [1, 2]
    assert [r["months"] for r in out] == [14, None, None, 0]
    assert out[0]["married"] == "Yes" and out[1]["married"] == "No"


def test_expressions_stay_in_codegen(spark):
    df = one_column(spark, ["£400 pw"]).select(annualize_amount(F.col("v")).alias("a"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_round_trip_with_missing_tokens(spark, sf001, tmp_path):
    from uptake.sources.tables import MISSING_TOKENS, mortgage, read_export_csv, write_csv

    table = mortgage(spark, sf001)
    out = str(tmp_path / "mortgage_csv")
    write_csv(table, out)
    back = read_export_csv(spark, out, "mortgage_holders")
    assert back.schema == table.schema
    # Text equal to a missing-value token (empty text, "None", ...) reads back as missing.
    expected = table.select(*[
        F.when(F.col(c).isin(*MISSING_TOKENS), None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
        for c, t in table.dtypes])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
