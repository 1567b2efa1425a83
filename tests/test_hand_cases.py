"""Hand-worked cases: text lines, calendars, elapsed time, text cleaning and carts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwright.functions.timefmt import epoch_millis, parse_event_time, whole_days
from cartwright.operators import calendar as cal
from cartwright.operators import events as ev
from cartwright.operators import text as tx
from cartwright.sources.behavior import invalid_line_report, parse_behavior_lines


def test_behavior_lines(spark):
    # Made-up raw lines covering every rule of the line format.
    lines = ["u1,i1,1,2,3", "u1,i1,1,2,3", "u2,i2, 4,+1,-2\r", '"u3",,0,0,0,extra', "", "  \t",
             "#member,goods,click,cart,buy", "u4,i4,3.0,1,1", "u5,i5,1e2,0,0", "u6,i6,1,2",
             "u7,i7,2147483648,0,0", "u8,i8,2000000000,2000000000,0"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted((r["member_id"], r["internal_id"], r["rating"]) for r in parse_behavior_lines(df).collect())
    assert got == sorted([("u1", "i1", 14.0), ("u1", "i1", 14.0), ("u2", "i2", 0.0),
                          ('"u3"', "", 0.0), ("u8", "i8", 6_000_000_000.0)])
    reasons = {r["line"]: (r["reason"], r["copies"]) for r in invalid_line_report(df).collect()}
    assert reasons == {"": ("blank", 1), "  \t": ("blank", 1),
                       "#member,goods,click,cart,buy": ("bad_count", 1), "u4,i4,3.0,1,1": ("bad_count", 1),
                       "u5,i5,1e2,0,0": ("bad_count", 1), "u6,i6,1,2": ("too_few_fields", 1),
                       "u7,i7,2147483648,0,0": ("bad_count", 1)}


def _feb(day: int) -> dt.date:
    return dt.date(2021, 2, day)


def _calendar(spark):
    rows = [(_feb(d), "holiday") for d in range(11, 18)] + [(_feb(d), "workday") for d in (7, 11, 20)]
    return spark.createDataFrame(rows, "day date, kind string")


def test_day_types(spark):
    days = spark.createDataFrame([(_feb(d),) for d in (6, 7, 11, 13, 8)], "day date")
    got = {r["day"].day: r["day_type"] for r in cal.classify(days, "day", _calendar(spark)).collect()}
    assert got == {6: "weekEnd", 7: "weekDay", 11: "holiday", 13: "holiday", 8: "weekDay"}


def test_working_day_shifts(spark):
    cases = [(5, 1, 7), (10, 1, 18), (10, 3, 20), (13, 1, 18), (13, -1, 10), (18, -1, 10), (8, -2, 5)]
    facts = spark.createDataFrame(
        [(i, dt.datetime(2021, 2, d, 9, 30)) for i, (d, _, _) in enumerate(cases)], "i int, ts timestamp_ntz")
    shifts = {f"s{n}": n for n in sorted({n for _, n, _ in cases})}
    out = {r["i"]: r for r in cal.shift_by_workdays(facts, "ts", _calendar(spark), shifts).collect()}
    for i, (_, n, expected) in enumerate(cases):
        assert out[i][f"s{n}"] == dt.datetime(2021, 2, expected, 9, 30)


def test_elapsed_time_and_parsing(spark):
    rows = [("2021-01-13 13:43:42", dt.datetime(2021, 1, 13, 13, 53, 42)),
            ("2021-01-13 13:43:42", dt.datetime(2021, 1, 12, 1, 43, 42)),
            ("2021-02-30 00:00:00", dt.datetime(2021, 1, 1)), ("2021-01-13T13:43:42", dt.datetime(2021, 1, 1)),
            ("2021-01-13 13:43:42.5", dt.datetime(2021, 1, 1)), (None, dt.datetime(2021, 1, 1))]
    df = spark.createDataFrame(rows, "event_time string, ingest_ts timestamp_ntz")
    ms = (epoch_millis(F.col("ingest_ts")) - epoch_millis(parse_event_time(F.col("event_time"))))
    got = df.select(F.coalesce(ms, F.lit(0)).alias("ms"), whole_days(F.coalesce(ms, F.lit(0))).alias("d")).collect()
    assert [(r["ms"], r["d"]) for r in got] == [(600_000, 0), (-129_600_000, -1), (0, 0), (0, 0), (0, 0), (0, 0)]
    first = df.select(epoch_millis(parse_event_time(F.col("event_time")))).first()[0]
    assert first == 1610545422000


def test_text_cleaning(spark):
    rows = [(1, None), (2, ""), (3, "\t\n"), (4, "a1b22"), (5, "x500mg " * 40), (6, "    ")]
    df = spark.createDataFrame(rows, "text_id long, segment string")
    got = {r["text_id"]: (r["is_blank"], r["cleaned"]) for r in tx.clean_text(df, 200).collect()}
    assert got[1] == (True, None) and got[2] == (True, "") and got[3] == (True, "\t\n")
    assert got[4] == (False, "a<1>b<22>")
    assert got[5][1] == ("x<500>mg " * 40)[:200] and len(got[5][1]) == 200
    assert got[6] == (True, "    ")


def test_positional_read_names_columns_and_rejects_bad_values(spark):
    from cartwright.sources.behavior import load_behavior

    # Made-up table whose stored names differ from the declared ones.
    good = spark.createDataFrame([("1", "G1", "2", "0", "1", "extra")], "a string, b string, c string, d string, e string, f string")
    out = load_behavior(good)
    assert out.columns == ["member_id", "internal_id", "click_cnt", "cart_cnt", "buy_cnt"]
    assert out.first()["click_cnt"] == 2
    bad = spark.createDataFrame([("1", "G1", "two", "0", "1")], "a string, b string, c string, d string, e string")
    with pytest.raises(Exception):
        load_behavior(bad).collect()
    with pytest.raises(ValueError):
        load_behavior(spark.createDataFrame([("1",)], "a string"))


def test_epoch_text_round_trip(spark):
    from cartwright.functions.timefmt import epoch_millis_to_text, text_to_epoch_millis

    texts = ["1970-01-01 00:00:00", "2021-01-13 13:43:42", "2026-11-30 23:59:59", "1969-12-31 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", text_to_epoch_millis(F.col("t")).alias("ms")).select(
        "t", "ms", epoch_millis_to_text(F.col("ms")).alias("back")).collect()
    assert [r["back"] for r in rows] == texts
    assert [r["ms"] for r in rows][:2] == [0, 1610545422000]
    assert rows[3]["ms"] == -1000


def test_fitted_document_frequencies_round_trip(spark, sf001, tmp_path):
    texts = spark.read.parquet(f"{sf001}/goods_text.parquet")
    docs = tx.documents(texts)
    counts = tx.term_frequencies(docs)
    fitted = tx.fit_document_frequencies(counts, docs, "bucket")
    fitted.save(str(tmp_path / "df"))
    loaded = tx.DocumentFrequencies.load(spark, str(tmp_path / "df"))
    assert loaded.num_docs == fitted.num_docs and loaded.key == "bucket"
    a = tx.apply_idf(counts, fitted).select("text_id", "bucket", "weight")
    b = tx.apply_idf(counts, loaded).select("text_id", "bucket", F.col("weight").alias("w2"))
    joined = a.join(b, ["text_id", "bucket"], "full")
    assert joined.where(F.col("weight").isNull() | F.col("w2").isNull() | (F.col("weight") != F.col("w2"))).count() == 0


def test_zero_shift_and_far_dates(spark):
    from cartwright.operators.calendar import shift_by_workdays

    calendar = spark.sql("select date'2021-02-13' as day, 'holiday' as kind")
    facts = spark.sql("select explode(array(timestamp_ntz'2021-02-13 10:00:00', timestamp_ntz'9999-12-30 09:00:00', null)) as ts")
    got = {str(r[0]): (str(r[1]), str(r[2])) for r in shift_by_workdays(facts, "ts", calendar, {"same": 0, "before": -1})
           .selectExpr("string(ts)", "string(same)", "string(before)").collect()}
    assert got["2021-02-13 10:00:00"] == ("2021-02-13 10:00:00", "2021-02-12 10:00:00")
    assert got["9999-12-30 09:00:00"] == ("9999-12-30 09:00:00", "9999-12-29 09:00:00")


def test_only_one_trailing_carriage_return_is_dropped(spark):
    from cartwright.sources.behavior import split_behavior_lines

    # Made-up lines with stray carriage returns.
    lines = ["u,i,1,2,3\r", "u,i,1\r,2,3", "u,i,1,2,3\r\r", "\r\r", "u,i"]
    got = split_behavior_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r["reason"] for r in got] == [None, "bad_count", "bad_count", "too_few_fields", "too_few_fields"]


def test_quarantine_holds_redelivered_rows_whole(spark):
    """Made-up log: event 1 arrives three times, twice as exact copies; event 2 once."""
    from cartwright.operators.events import redelivered_rows

    first, later = "TIMESTAMP_NTZ '2026-09-01 10:00:01'", "TIMESTAMP_NTZ '2026-09-01 12:00:00'"
    rows = ", ".join(f"({i}, 'm', 'G1', 'buy', '2026-09-01 10:00:00', {at}, 'app')"
                     for i, at in ((1, later), (1, first), (1, first), (2, first)))
    log = spark.sql(f"SELECT * FROM VALUES {rows} AS t(event_id, member_id, internal_id, action, event_time, ingest_ts, channel)")
    extra = redelivered_rows(log)
    assert extra.columns == log.columns
    assert sorted((r["event_id"], r["ingest_ts"].hour) for r in extra.collect()) == [(1, 10), (1, 12)]


def test_carts_shuffle_only_what_decides_them(spark, tmp_path):
    # Made-up events, among them copies that arrive at the same moment.
    early, late = dt.datetime(2026, 10, 5, 12), dt.datetime(2026, 10, 5, 13)
    rows = [
        (1, "m", "a", " Cart", "2026-10-05 10:00:00", early, "app"), (1, "m", "a", "buy", "2026-10-05 11:00:00", late, "app"),
        (2, "m", "b", "cart", "2026-10-05 10:00:00", early, "web"), (2, "m", "b", "cart", "2026-10-05 09:00:00", early, None),
        (3, "m", "c", "cart", "2026-10-05 09:30:00", early, "app"), (3, "m", "c", "CLICK", "2026-10-05 09:30:00", early, "app"),
        (4, "m", "d", "cart", "2026-10-05 10:00:00", early, "app"), (4, "m", "d", None, "2026-10-05 08:00:00", early, "app"),
        (5, "m", "e", "cart", "2026-10-05 10:00:00", early, "app"), (6, "m", "e", "BUY ", "2026-10-05 10:00:00", early, "app"),
        (7, "m", "f", "cart", "yesterday", early, "app"), (8, "m", "f", "click", "2026-10-05 10:00:00", early, "app"),
        (9, None, "a", "cart", "2026-10-05 10:00:00", early, "app"), (10, "m", None, "cart", "2026-10-05 10:00:00", early, "app"),
        (11, "0", "a", "cart", "2026-10-05 10:00:00", early, "app"), (12, "n", "gone", "cart", "2026-10-05 10:00:00", early, "app"),
        (13, "n", "a", "cart", None, early, "app"), (14, "n", "b", "cart", "2026-10-05 10:00:00", early, "app")]
    spark.createDataFrame(rows, "event_id long, member_id string, internal_id string, action string, event_time string, "
                                "ingest_ts timestamp_ntz, channel string").write.parquet(f"{tmp_path}/events")
    goods = spark.createDataFrame([(x, "off" if x == "gone" else "on_sale") for x in (*"abcdef", "gone")], "internal_id string, status string")
    got = ev.left_in_cart(spark.read.parquet(f"{tmp_path}/events"), goods)
    at = dt.datetime(2026, 10, 5, 10)
    assert sorted(map(tuple, got.collect())) == [("m", "a,d,b", 3, at), ("n", "b", 1, at)]
    scan = next(x for x in got._jdf.queryExecution().executedPlan().toString().split("\n") if "event_id:bigint" in x)
    assert "channel" not in scan
