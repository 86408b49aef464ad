"""Streaming jobs stopped part-way and restarted give the batch results exactly."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesgeo.operators.cleaning import TYPED_COLUMNS
from salesgeo.operators.geo import country_range_index
from salesgeo.plans import buyers, country_reports, line_quality, purchase_reports
from salesgeo.sources.tables import open_tables
from salesgeo.streaming import commits, incremental, jobs, sessions


def canonical(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(scope="module")
def lines(spark, small_folder):
    return open_tables(spark, small_folder).purchase_lines


def arrival_cut(lines, share):
    lo, hi = lines.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    return lo + (hi - lo) * share


def land(spark, lines, landing, phase, parts=3):
    """Write one phase (0 or 1) of the deliveries, in arrival order, as ``parts`` files."""
    cutoff = arrival_cut(lines, 0.5)
    rows = lines.where(F.col("arrived_at") <= cutoff) if phase == 0 else lines.where(F.col("arrived_at") > cutoff)
    target = f"{landing}/phase={phase}"
    rows.repartitionByRange(parts, "arrived_at", "file_path").write.parquet(target)
    names = sorted(n for n in os.listdir(target) if n.endswith(".parquet"))
    for i, name in enumerate(names):
        t = 1_600_000_000 + phase * 1000 + i
        os.utime(os.path.join(target, name), (t, t))


def run_in_two_phases(spark, lines, tmp_path, start):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    os.makedirs(landing)
    for phase in (0, 1):
        land(spark, lines, landing, phase)
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", "1").option(
            "recursiveFileLookup", "true"
        ).parquet(landing)
        query = start(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def test_top_categories_restart(spark, lines, small_folder, tmp_path):
    out = str(tmp_path / "report")
    run_in_two_phases(spark, lines, tmp_path, lambda s, c: jobs.start_top_categories(s, out, c, available_now=True))
    want = purchase_reports.top_categories(spark, small_folder).collect()
    report = jobs.read_report(spark, out, ["category", "quantity"])
    assert [tuple(r) for r in report.orderBy(F.desc("quantity"), "category").collect()] == [tuple(r) for r in want]


def test_sales_by_country_restart(spark, lines, small_folder, tmp_path):
    t = open_tables(spark, small_folder)
    index = country_range_index(t.network_blocks, t.country_names)
    out = str(tmp_path / "totals")
    run_in_two_phases(spark, lines, tmp_path, lambda s, c: jobs.start_sales_by_country(s, index, out, c, available_now=True))
    got = {r[0]: round(r[1], 6) for r in jobs.read_report(spark, out, ["countryName", "price"]).collect()}
    want = {r[0]: round(r[1], 6) for r in country_reports.sales_by_country(spark, small_folder).collect()}
    assert got.keys() == want.keys()
    assert all(str(got[k]) == str(want[k]) for k in want)


def test_enriched_rows_once(spark, lines, small_folder, tmp_path):
    t = open_tables(spark, small_folder)
    index = country_range_index(t.network_blocks, t.country_names)
    out, quarantine = str(tmp_path / "enriched"), str(tmp_path / "quarantine")
    run_in_two_phases(
        spark, lines, tmp_path, lambda s, c: jobs.start_enriched_purchases(s, index, out, quarantine, c, available_now=True)
    )
    got = jobs.read_batches(spark, out, ["file_path", "line_no", "country_name"]).collect()
    want = country_reports.enrich_country_name(spark, small_folder).select("file_path", "line_no", "country_name").collect()
    assert canonical(got) == canonical(want)
    short = jobs.read_batches(spark, quarantine, ["line"]).count()
    assert short + len(got) == lines.count()


def test_rejected_lines_restart(spark, lines, small_folder, tmp_path):
    out = str(tmp_path / "rejected")
    run_in_two_phases(spark, lines, tmp_path, lambda s, c: jobs.start_rejected_lines(s, out, c, available_now=True))
    assert canonical(spark.read.parquet(out).collect()) == canonical(line_quality.rejected_lines(spark, small_folder).collect())


def test_buyer_sessions_restart(spark, lines, small_folder, tmp_path):
    out = str(tmp_path / "sessions")
    # The newest half lands first, so that later lines fill gaps in earlier sessions.
    run_in_two_phases(spark, lines.withColumn("arrived_at", F.lit(arrival_cut(lines, 1.0)) - (F.col("arrived_at") - F.lit(arrival_cut(lines, 0.0)))),
                      tmp_path, lambda s, c: sessions.start_buyer_sessions(s, out, c, available_now=True))

    def rounded(df):
        return canonical(df.withColumn("sales", F.round("sales", 4).cast("string")).select("ip", "session_start", "session_end", "purchases", "sales", "categories").collect())

    assert rounded(sessions.read_sessions(spark, out)) == rounded(buyers.buyer_sessions(spark, small_folder))


def test_first_deliveries_restart(spark, lines, tmp_path):
    out = str(tmp_path / "firsts")
    run_in_two_phases(spark, lines, tmp_path, lambda s, c: jobs.start_first_deliveries(s, out, c, available_now=True))
    got = jobs.read_batches(spark, out, ["file_path", "line_no", "arrived_at", "line"]).collect()
    from pyspark.sql import Window

    w = Window.partitionBy("line").orderBy("arrived_at", "file_path", "line_no")
    want = lines.where(F.col("line") != "").withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").collect()
    assert canonical(got) == canonical(want)


def test_first_deliveries_keep_seen_lines_on_disk(spark, lines, tmp_path):
    landing = str(tmp_path / "landing")
    lines.limit(50).write.parquet(landing)
    query = jobs.start_first_deliveries(jobs.read_deliveries(spark, landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
    assert spark.conf.get(jobs.STATE_STORE, None) is None  # other streams keep the session's own choice
    query.awaitTermination()
    metrics = query.recentProgress[0]["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)


def test_first_deliveries_after_the_clock_was_set_back(spark, tmp_path, monkeypatch):
    import datetime as dt

    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    os.makedirs(landing)
    for i, (now, texts) in enumerate([("2024-05-02 10:00:00", "ab"), ("2024-05-01 10:00:00", "bc"), ("2024-05-03 10:00:00", "abcd")]):
        _land_rows(spark, landing, f"d{i}", [(f"f{i}", n, dt.datetime(2024, 1, 1 + i), t) for n, t in enumerate(texts)], 1_600_000_000 + i)
        monkeypatch.setattr(jobs.F, "current_timestamp", lambda now=now: F.lit(now).cast("timestamp"))
        jobs.start_first_deliveries(jobs.read_deliveries(spark, f"{landing}/*"), out, checkpoint, available_now=True).awaitTermination()
    got = jobs.read_batches(spark, out, ["line", "file_path"]).collect()
    assert canonical(got) == [("a", "f0"), ("b", "f0"), ("c", "f1"), ("d", "f2")]


def test_lines_outside_event_time_windows_are_set_aside(spark, lines, tmp_path):
    import datetime as dt

    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    noon = dt.datetime(2023, 11, 1, 12)
    # Invented lines.
    dates = ["2023-11-01 12:00:00", "2023-11-01T11:00:00Z", "01/11/2023", "", "2023-02-30 10:00:00", "2023-11-01 12:00:01"]
    rows = [("f", n, noon, f"{n};toys;ball;1.0;{date};1.2.3.4") for n, date in enumerate(dates)] + [("f", 9, noon, "short;line")]
    _land_rows(spark, landing, "a", rows, 1_600_000_000)
    jobs.start_unplaced_lines(jobs.read_deliveries(spark, f"{landing}/*"), out, str(tmp_path / "c"), available_now=True).awaitTermination()
    got = spark.read.parquet(out).select("line_no", "reason").collect()
    assert canonical(got) == [(2, "no event time"), (3, "no event time"), (4, "no event time"), (5, "later than arrival")]

    # A restart neither loses nor repeats any.
    again = str(tmp_path / "again")
    os.makedirs(tmp_path / "all")
    run_in_two_phases(spark, lines, tmp_path / "all", lambda s, c: jobs.start_unplaced_lines(s, again, c, available_now=True))
    assert canonical(spark.read.parquet(again).collect()) == canonical(jobs.unplaced_lines(lines).collect())


def test_incremental_totals_rerun_adds_nothing_twice(spark, lines, small_folder, tmp_path):
    t = open_tables(spark, small_folder)
    index = country_range_index(t.network_blocks, t.country_names)
    state = str(tmp_path / "state")
    landing = str(tmp_path / "landing")
    cutoff = arrival_cut(lines, 0.3)
    for part in (F.col("arrived_at") <= cutoff, F.col("arrived_at") > cutoff, None):
        if part is not None:
            lines.where(part).write.mode("append").parquet(landing)
        totals = incremental.update_country_totals(jobs.read_deliveries(spark, landing), index, state)
    # The run without new files added no batch.
    assert commits.latest_commit(spark, f"{state}/totals")[0] == 1
    got = {r[0]: round(r[1], 6) for r in totals.collect()}
    want = {r[0]: round(r[1], 6) for r in country_reports.sales_by_country(spark, small_folder).collect()}
    assert got.keys() == want.keys()
    assert all(str(got[k]) == str(want[k]) for k in want)


def test_incremental_totals_after_a_stop(spark, lines, small_folder, tmp_path, monkeypatch):
    t = open_tables(spark, small_folder)
    index = country_range_index(t.network_blocks, t.country_names)
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    lines.write.parquet(landing)
    write_once = commits.write_once

    def stop_before_totals(df, root, batch_id, partition_by=None):
        if root.endswith("totals"):
            raise RuntimeError("stopped")
        write_once(df, root, batch_id, partition_by)

    monkeypatch.setattr(commits, "write_once", stop_before_totals)
    with pytest.raises(Exception, match="stopped"):
        incremental.update_country_totals(jobs.read_deliveries(spark, landing), index, state)
    monkeypatch.undo()
    totals = incremental.update_country_totals(jobs.read_deliveries(spark, landing), index, state)
    want = {r[0]: r[1] for r in country_reports.sales_by_country(spark, small_folder).collect()}
    assert {r[0]: r[1] for r in totals.collect()} == pytest.approx(want, nan_ok=True)


def _land_rows(spark, landing, name, rows, mtime):
    spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING").coalesce(1).write.parquet(
        f"{landing}/{name}"
    )
    for f in os.listdir(f"{landing}/{name}"):
        os.utime(f"{landing}/{name}/{f}", (mtime, mtime))


def test_event_time_windows_drop_only_late_lines(spark, tmp_path):
    import datetime as dt

    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(landing)
    t0 = dt.datetime(2023, 11, 1, 12, 0, 0)
    # Invented lines: two on-time hours, then (next delivery) a line three days
    # late, which the 2-day lateness limit drops, and a line within the limit.
    first = [
        ("f1", 1, t0, "1;toys;ball;1.0;2023-11-01 10:15:00;1.2.3.4"),
        ("f1", 2, t0, "2;toys;kite;1.0;2023-11-01 10:45:00;1.2.3.4"),
        ("f1", 3, t0, "3;books;atlas;1.0;2023-11-01 11:05:00;1.2.3.4"),
        ("f1", 4, t0, "x;books;atlas;1.0;2023-11-01 11:06:00;1.2.3.4"),
        ("f1", 5, t0, "5;books;atlas;1.0;01/11/2023;1.2.3.4"),
    ]
    second = [
        ("f2", 1, t0, "6;toys;ball;1.0;2023-10-29 09:00:00;1.2.3.4"),
        ("f2", 2, t0, "7;toys;ball;1.0;2023-10-31 10:30:00;1.2.3.4"),
    ]
    # Made-up end-of-input marker: invalid id, far-future event time.
    marker = [("end", 0, dt.datetime(2999, 1, 2), "x;;;;2999-01-01 00:00:00;-")]
    _land_rows(spark, landing, "a", first, 1_600_000_000)
    stream = spark.readStream.schema("file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING").option(
        "maxFilesPerTrigger", "1"
    ).option("recursiveFileLookup", "true").parquet(landing)
    q = jobs.start_event_time_category_counts(stream, out, ck, lateness="2 days", available_now=True)
    q.awaitTermination()
    _land_rows(spark, landing, "b", second, 1_600_000_100)
    _land_rows(spark, landing, "c", marker, 1_600_000_200)
    stream = spark.readStream.schema("file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING").option(
        "maxFilesPerTrigger", "1"
    ).option("recursiveFileLookup", "true").parquet(landing)
    q = jobs.start_event_time_category_counts(stream, out, ck, lateness="2 days", available_now=True)
    q.awaitTermination()
    got = sorted((str(r[0]), r[1], r[2]) for r in spark.read.parquet(out).collect())
    assert got == [
        ("2023-10-31 10:00:00", "toys", 1),
        ("2023-11-01 10:00:00", "toys", 2),
        ("2023-11-01 11:00:00", "books", 1),
    ]


def test_text_deliveries_at_any_depth(spark, tmp_path):
    from conftest import FIXTURE_LINES

    root = tmp_path / "events"
    (root / "2017-01-07" / "h=12").mkdir(parents=True)
    half = len(FIXTURE_LINES) // 2
    (root / "ev-1.log").write_text("\n".join(FIXTURE_LINES[:half]) + "\n")
    (root / "2017-01-07" / "h=12" / "ev-2.log").write_text("\n".join(FIXTURE_LINES[half:]) + "\n")
    out, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    stream = jobs.read_delivered_text(spark, str(root), files_per_batch=1)
    q = jobs.start_top_categories(stream, out, ck, available_now=True)
    q.awaitTermination()
    assert q.exception() is None
    got = jobs.read_report(spark, out, ["category", "quantity"]).orderBy(F.desc("quantity"), "category").collect()
    assert [tuple(r) for r in got] == [("toys", 5), ("books", 3), ("games", 2)]


def test_hourly_windows_follow_wall_clock_in_any_zone(spark, tmp_path):
    import datetime as dt

    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    os.makedirs(landing)
    t = dt.datetime(2023, 11, 1, 10, 20, 0)
    # Invented lines in two arrival hours, then a made-up end-of-input marker.
    rows = [
        ("f1", 1, t, "1;toys;ball;1.0;2023-11-01 10:00:00;1.2.3.4"),
        ("f2", 1, t + dt.timedelta(minutes=50), "2;toys;ball;1.0;2023-11-01 11:00:00;1.2.3.4"),
    ]
    _land_rows(spark, landing, "a", rows, 1_600_000_000)
    _land_rows(spark, landing, "b", [("end", 0, dt.datetime(2999, 1, 1), "")], 1_600_000_100)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        stream = spark.readStream.schema("file_path STRING, line_no BIGINT, arrived_at TIMESTAMP_NTZ, line STRING").option(
            "maxFilesPerTrigger", "1"
        ).option("recursiveFileLookup", "true").parquet(landing)
        q = jobs.start_hourly_category_counts(stream, out, ck, available_now=True)
        q.awaitTermination()
        got = sorted((str(r[0]), r[1], r[2]) for r in spark.read.parquet(out).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [("2023-11-01 10:00:00", "toys", 1), ("2023-11-01 11:00:00", "toys", 1)]


def test_old_files_that_land_late_are_counted(spark, tmp_path):
    import datetime as dt
    import time

    # Made-up deliveries: the second file is a backfill, dated long before the first.
    t, now = dt.datetime(2023, 11, 1, 10, 0, 0), int(time.time())
    for reader in ("parquet", "text"):
        landing, out, ck = (str(tmp_path / reader / part) for part in ("landing", "out", "ck"))
        for k, age in enumerate((0, 30 * 86_400, 900 * 86_400)):
            if reader == "parquet":
                _land_rows(spark, landing, f"day={k}", [(f"f{k}", 1, t, f"{k};toys;ball;5.0;2023-11-01 10:00:00;1.2.3.4")], now - age)
                stream = jobs.read_deliveries(spark, f"{landing}/*")
            else:
                os.makedirs(f"{landing}/{k}")
                with open(f"{landing}/{k}/ev.log", "w") as f:
                    f.write(f"{k};toys;ball;5.0;2023-11-01 10:00:00;1.2.3.4\n")
                os.utime(f"{landing}/{k}/ev.log", (now - age, now - age))
                stream = jobs.read_delivered_text(spark, landing)
            jobs.start_top_categories(stream, out, ck, available_now=True).awaitTermination()
        assert [tuple(r) for r in jobs.read_report(spark, out, ["category", "quantity"]).collect()] == [("toys", 3)]
