"""Operators and expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareline.functions.calendar import lag_days, utc_date, utc_text
from fareline.functions.exact import exact_int_mean, exact_mean, pct, pct_diff, window_share
from fareline.functions.labels import normalized_passenger_type
from fareline.operators.current import collapse_copies, current_versions, snapshot_at, split_repeated
from fareline.operators.joins import broadcast_if_small, estimated_size_bytes
from fareline.operators.keyed_table import KeyedTable
from fareline.operators.quantiles import nearest_rank_percentiles
from fareline.operators.ranking import top_bottom_k, top_k_per_group
from fareline.schemas import FACT_TRIPS
from fareline.sources import build_calendar

UTC = dt.timezone.utc


def ts(*parts):
    return dt.datetime(*parts, tzinfo=UTC)


def trip(trip_id, loaded_at, fare="10.00", city="AA01", day=dt.date(2024, 1, 5), passenger=1, rating=5):
    return (
        trip_id,
        day,
        city,
        passenger,
        "new",
        Decimal("3.50"),
        None if fare is None else Decimal(fare),
        rating,
        7,
        loaded_at,
    )


def test_current_versions_keeps_latest_row_per_trip(spark):
    rows = [
        trip("T1", ts(2024, 1, 5, 10), "10.00"),
        trip("T1", ts(2024, 1, 5, 10), "10.00"),  # exact re-delivery
        trip("T1", ts(2024, 1, 6, 9), None),  # correction that clears the fare
        trip("T2", ts(2024, 1, 5, 11), "7.00"),
        trip("T3", ts(2024, 1, 7, 0), "0.00"),
        trip("T3", ts(2024, 1, 5, 0), "9.00"),  # older version delivered after the newer one
    ]
    df = spark.createDataFrame(rows, FACT_TRIPS)
    got = {r["trip_id"]: r for r in current_versions(df).collect()}
    assert set(got) == {"T1", "T2", "T3"}
    assert got["T1"]["fare_amount"] is None
    assert got["T3"]["fare_amount"] == Decimal("0.00")
    at = {r["trip_id"]: r for r in snapshot_at(df, ts(2024, 1, 5, 23)).collect()}
    assert at["T1"]["fare_amount"] == Decimal("10.00")
    assert at["T3"]["fare_amount"] == Decimal("9.00")


def test_current_versions_collapses_a_hot_group_of_copies_before_any_shuffle(spark):
    hot = [trip("HOT", ts(2024, 1, 5, 10), "12.00")] * 300
    rest = [trip(f"T{i}", ts(2024, 1, 5, 10) + dt.timedelta(minutes=v), f"{i}.{v}0") for i in range(200) for v in (0, 1)]
    df = spark.createDataFrame(hot + rest, FACT_TRIPS).repartition(8)
    cur = current_versions(df)
    got = {r["trip_id"]: r["fare_amount"] for r in cur.collect()}
    assert len(got) == 201 and cur.count() == 201
    assert got["HOT"] == Decimal("12.00")
    assert got["T7"] == Decimal("7.10")
    # Plan it as at scale, with sort-merge joins: every shuffle of trip rows must be fed by an
    # aggregation, so that copies are combined before they travel.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = current_versions(df).filter(F.col("distance_travelled_km") > 0).groupBy("city_id").agg(F.sum("fare_amount"))
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Window" not in plan and "SortAggregate" not in plan
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "trip_id" in line]
    assert exchanges
    for i in exchanges:
        below = next(x for x in lines[i + 1 :] if any(op in x for op in ("HashAggregate", "Exchange", "Scan")))
        assert "HashAggregate" in below, lines[i]


def test_trips_delivered_once_are_told_apart_without_moving(spark):
    once = spark.range(20_000).selectExpr("cast(id as string) as k", "id as v")
    again = spark.range(300).selectExpr("if(id = 0, null, cast(id as string)) as k", "id + 1 as v")
    rows = once.union(again).union(again.limit(1))
    alone, others = split_repeated(rows, ["k"])
    kept = {r.k for r in alone.collect()}
    assert None not in kept and not kept & {str(i) for i in range(1, 300)}
    assert len(kept) >= 19_500 and alone.count() + others.count() == rows.count()
    plan = alone._jdf.queryExecution().executedPlan().toString()
    moved = [x for x in plan.splitlines() if "Exchange hashpartitioning" in x]
    assert moved and not any("(k#" in x for x in moved)


def test_collapse_copies_keeps_one_row_per_key_with_nulls_and_wide_decimals(spark):
    rows = [
        ("a", 1, None, Decimal("12345678901234567890.5"), 2.5),
        ("a", 1, None, Decimal("12345678901234567890.5"), 2.5),
        ("a", 2, "x", None, None),
        (None, 1, "y", Decimal("1.0"), 1.0),
        (None, 1, "y", Decimal("1.0"), 1.0),
    ]
    df = spark.createDataFrame(rows, "k string, v int, s string, wide decimal(30,1), d double")
    out = collapse_copies(df, ["k", "v"])
    assert out.columns == df.columns
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted(set(rows), key=str)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "partial_first(d" in plan


def test_broadcast_only_within_the_size_limit(spark):
    fact = spark.createDataFrame([(i % 3, i) for i in range(50)], "k int, v int")
    # A local relation carries its real size; a table of unknown size is never broadcast.
    dim = spark.sql("SELECT * FROM VALUES (0, 'a'), (1, 'b'), (2, 'c') AS t(k, name)")
    size = estimated_size_bytes(dim)
    assert isinstance(size, int) and 0 < size < 10_000
    unknown = spark.createDataFrame([(0, "a")], "k int, name string")
    assert broadcast_if_small(unknown) is unknown
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = fact.join(broadcast_if_small(dim), "k")._jdf.queryExecution().executedPlan().toString()
        over = fact.join(broadcast_if_small(dim, limit_bytes=size - 1), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in over and "SortMergeJoin" in over


def half_up(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_exact_rounding_is_half_away_from_zero(spark):
    cases = [(783, 800), (1, 8), (-1, 8), (5, 3), (2, 3), (0, 7), (7, 0), (None, 4), (10**15, 3)]
    df = spark.createDataFrame(cases, "a long, b long")
    rows = df.select(
        pct(F.col("a"), F.col("b")).alias("pct"),
        pct_diff(F.col("a"), F.col("b")).alias("gap"),
        exact_int_mean(F.col("a"), F.col("b")).alias("mean"),
    ).collect()
    for (a, b), r in zip(cases, rows):
        if a is None or b == 0:
            assert r["pct"] is None and r["gap"] is None and r["mean"] is None
            continue
        assert r["pct"] == half_up(Decimal(100 * a) / Decimal(b))
        assert r["gap"] == half_up(Decimal(100 * (a - b)) / Decimal(b))
        assert r["mean"] == half_up(Decimal(a) / Decimal(b))


def test_exact_mean_of_decimal_fares(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3)], "s decimal(22,2), n long")
    got = [r[0] for r in df.select(exact_mean(F.col("s"), F.col("n"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33")]


def brute_nearest_rank(values, q):
    s = sorted(values)
    r = max(1, math.ceil(Decimal(str(q)) * len(s)))
    return s[r - 1]


def test_nearest_rank_percentiles_match_sorting(spark):
    rnd = random.Random(3)
    rows = []
    for g in ["A", "B", "C"]:
        n = {"A": 1, "B": 7, "C": 2000}[g]
        for _ in range(n):
            rows.append((g, Decimal(rnd.choice([rnd.randint(0, 40), rnd.randint(-5, 5), 25000])) + Decimal(rnd.randint(0, 99)) / 100))
    rows.append(("C", Decimal("-0.99")))
    df = spark.createDataFrame(rows, "g string, v decimal(12,2)")
    qs = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", qs).collect()}
    for g in ["A", "B", "C"]:
        values = [v for k, v in rows if k == g]
        assert got[g]["n"] == len(values)
        for name, q in qs.items():
            assert got[g][name] == brute_nearest_rank(values, q), (g, name)


def test_top_bottom_k_keeps_ties_and_labels_top_first(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3), ("d", 1), ("e", 1)], "name string, m long")
    got = {r["name"]: r["lbl"] for r in top_bottom_k(df, "m", 1, "lbl", "Top", "Bottom").collect()}
    assert got == {"a": "Top", "b": "Top", "d": "Bottom", "e": "Bottom"}
    one = spark.createDataFrame([("x", 2)], "name string, m long")
    assert [r["lbl"] for r in top_bottom_k(one, "m", 3, "lbl", "Top", "Bottom").collect()] == ["Top"]


def test_top_k_per_group_keeps_ties(spark):
    df = spark.createDataFrame(
        [("A", 1, 9), ("A", 2, 9), ("A", 3, 4), ("B", 4, 1), ("B", 5, None)], "g string, id long, n long"
    )
    got = sorted((r["g"], r["id"], r["rank"]) for r in top_k_per_group(df, ["g"], [F.col("n").desc()], 1).collect())
    assert got == [("A", 1, 1), ("A", 2, 1), ("B", 4, 1)]


def test_normalized_passenger_type(spark):
    labels = ["new", "New", "REPEATED", " repeated", "repeat", "new ", None, "other"]
    df = spark.createDataFrame([(x,) for x in labels], "t string")
    got = [r[0] for r in df.select(normalized_passenger_type(F.col("t"))).collect()]
    assert got == ["new", "new", "repeated", "repeated", "repeated", "new", None, "other"]


def test_utc_days_and_text_ignore_session_time_zone(spark):
    df = spark.createDataFrame(
        [(ts(2024, 1, 1, 23, 30, 0, 120000), dt.date(2023, 12, 30)), (ts(2024, 3, 1, 0, 0, 0), dt.date(2024, 3, 1))],
        "t timestamp, d date",
    )
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = df.select(utc_date(F.col("t")), lag_days(F.col("t"), F.col("d")), utc_text(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [
        (dt.date(2024, 1, 1), 2, "2024-01-01 23:30:00.12"),
        (dt.date(2024, 3, 1), 0, "2024-03-01 00:00:00"),
    ]


def test_keyed_table_merges_batches_once(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/trips", FACT_TRIPS)
    day1 = [trip("T1", ts(2024, 1, 5, 10), "10.00"), trip("T2", ts(2024, 1, 5, 11), "7.00")]
    day2 = [trip("T1", ts(2024, 1, 6, 9), "12.00"), trip("T3", ts(2024, 1, 6, 9), None), trip("T2", ts(2024, 1, 5, 11), "7.00")]
    day3 = [trip("T1", ts(2024, 1, 5, 8), "1.00")]  # an older version arriving last never wins

    def batch(rows, label):
        return spark.createDataFrame(rows, FACT_TRIPS).withColumn("batch", F.lit(label))

    assert table.apply(batch(day1, "d1")) == 1
    assert table.apply(batch(day1, "d1")) == 0  # re-applying a committed batch is a no-op
    both = batch(day2, "d2").unionByName(batch(day3, "d3"))
    assert table.apply(both) == 2
    assert table.apply(both) == 0
    got = {r["trip_id"]: r["fare_amount"] for r in table.current().collect()}
    assert got == {"T1": Decimal("12.00"), "T2": Decimal("7.00"), "T3": None}
    assert sorted(r["batch"] for r in table.applied().collect()) == ["d1", "d2", "d3"]


def test_keyed_table_keeps_rows_that_come_later_for_a_committed_batch(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/parts", T.StructType.fromDDL("trip_id string, loaded_at timestamp, fare int"))
    rows = {i: spark.sql(f"select 'x{i}' as trip_id, timestamp'2024-01-01 0{i}:00:00' as loaded_at, 5 as fare, 'd1' as batch") for i in (1, 2, 3)}
    for part in (rows[1], rows[1].union(rows[2]), rows[3], rows[2]):
        table.apply(part)
    assert sorted(r.trip_id for r in table.versions().collect()) == ["x1", "x2", "x3"]


def test_keyed_table_rewrites_a_batch_whose_commit_was_lost(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/trips", FACT_TRIPS)
    rows = spark.createDataFrame([trip("T1", ts(2024, 1, 5, 10), "10.00")], FACT_TRIPS).withColumn("batch", F.lit("d1"))
    # A stop after the rows were written but before the commit record: the rows are written by hand.
    rows.write.mode("overwrite").partitionBy("batch").parquet(table.batches_path)
    assert table.current().count() == 0  # uncommitted rows are not visible
    assert table.apply(rows) == 1
    assert table.apply(rows) == 0
    assert table.current().count() == 1


def test_keyed_table_rewrite_keeps_the_table_and_takes_later_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/trips", T.StructType.fromDDL("trip_id string, loaded_at timestamp, fare int"))

    def batch(label, *rows):
        values = ", ".join(f"('{t}', timestamp'2024-01-01 0{hour}:00:00', {fare}, '{label}')" for t, hour, fare in rows)
        return spark.sql(f"select * from values {values} as v(trip_id, loaded_at, fare, batch)")

    def fares(df):
        return sorted((r.trip_id, r.fare) for r in df.collect())

    first = batch("d1", ("x1", 1, 5), ("x2", 1, 6))
    table.apply(first)
    table.apply(batch("d2", ("x1", 2, 7)))
    before = fares(table.current())
    for _ in range(2):  # rewriting again changes nothing
        table.compact()
        assert fares(table.current()) == fares(table.rewritten()) == before == [("x1", 7), ("x2", 6)]
    assert table.apply(first) == 0
    assert table.apply(batch("d1", ("x3", 1, 8), ("x2", 3, 9))) == 1  # late rows of an applied batch
    assert fares(table.current()) == [("x1", 7), ("x2", 9), ("x3", 8)]
    # A stop midway: the rows of a rewrite are there, its record is not.
    table.current().limit(1).write.parquet(f"{scratch}/trips/rewritten/unfinished")
    assert fares(table.current()) == [("x1", 7), ("x2", 9), ("x3", 8)]
    table.compact()
    assert fares(table.rewritten()) == [("x1", 7), ("x2", 9), ("x3", 8)]
    assert sorted(r.batch for r in table.applied().collect()) == ["d1", "d2"]


def test_empty_batches_leave_the_table_empty(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/trips", FACT_TRIPS)
    empty = spark.createDataFrame([], FACT_TRIPS).withColumn("batch", F.lit("d1"))
    assert table.apply(empty) == 0
    assert table.current().count() == 0


@pytest.mark.parametrize("n", [0, 1])
def test_current_versions_of_tiny_inputs(spark, n):
    df = spark.createDataFrame([trip("T1", ts(2024, 1, 5, 10))][:n], FACT_TRIPS)
    assert current_versions(df).count() == n


def test_schema_types_are_declared():
    assert isinstance(FACT_TRIPS["fare_amount"].dataType, T.DecimalType)
    assert FACT_TRIPS["loaded_at"].dataType == T.TimestampType()


def test_built_calendar_labels_days(spark):
    cal = {r["date"]: r for r in build_calendar(spark, dt.date(2024, 2, 26), dt.date(2024, 3, 3)).collect()}
    assert len(cal) == 7
    assert cal[dt.date(2024, 2, 29)]["start_of_month"] == dt.date(2024, 2, 1)
    assert cal[dt.date(2024, 2, 29)]["month_name"] == "February"
    assert [cal[dt.date(2024, 3, d)]["day_type"] for d in (1, 2, 3)] == ["Weekday", "Weekend", "Weekend"]
    assert build_calendar(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_built_calendar_equals_the_delivered_one(spark, data_root):
    location = data_root / "sf0.001"
    if not location.exists():
        pytest.skip("no test data")
    dim = spark.read.parquet(str(location / "dim_date.parquet")).select("date", "start_of_month", "month_name", "day_type")
    span = dim.agg(F.min("date"), F.max("date")).first()
    built = build_calendar(spark, span[0], span[1])
    assert built.count() == dim.count()
    assert built.exceptAll(dim).count() == 0


def test_window_share_over_groups_and_all_rows(spark):
    df = spark.createDataFrame([("A", 1), ("A", 2), ("B", 5), ("B", None)], "g string, n long")
    got = df.select("g", "n", window_share(F.col("n"), ["g"]).alias("in_g"), window_share(F.col("n")).alias("all")).collect()
    by = {(r["g"], r["n"]): (r["in_g"], r["all"]) for r in got}
    assert by[("A", 1)] == (Decimal("33.33"), Decimal("12.50"))
    assert by[("B", 5)] == (Decimal("100.00"), Decimal("62.50"))
    assert by[("B", None)] == (None, None)
