"""The firm's text rules: e-mail providers, day-first dates, call values."""

from pyspark.sql import functions as F

from ledgerfold.functions.text import email_provider, is_well_formed_value, parse_day_first


def test_email_provider_rule(spark):
    emails = ["Ann@QuillMail.com", "x@host.co.il", "nobody.com", "a@b.c", "  ", "x@Mail.com   ", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    got = [r[0] for r in df.select(email_provider("email")).collect()]
    assert got == ["quillmail", "host.c", "nobody", "", "", "mail", None]


def test_day_first_dates(spark):
    texts = ["05/03/2023", "31/02/2023", "2023-03-05", "5/03/2023", "", None, "29/02/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first("t").cast("string")).collect()]
    assert got == ["2023-03-05", None, None, None, None, None, "2024-02-29"]


def test_well_formed_values(spark):
    cases = {"1234.5$": True, "18": True, "-18": True, "-0.5$": True, "12,50$": False, "N/A": False,
             "$250": False, "1e5": False, " 18": False, "--1": False, "1.": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", is_well_formed_value("v").alias("ok")).collect()}
    assert got == cases
    assert df.where(F.col("v").isNull()).count() == 0
