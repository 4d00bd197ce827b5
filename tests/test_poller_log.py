"""Poller-log reconciliation and launcher picks on small built logs.

Host ids, paths, counts and error texts are made up for the test.
"""

import datetime as dt

import pytest

from fleetbeat.operators import landing, poller_log

UTC = dt.timezone.utc
HOST = "i-0123"
FEED_DIR = "/landing/input/zone-7"


def _t(m, s=0):
    return dt.datetime(2025, 6, 2, 12, m, s, tzinfo=UTC)


def _name(m, s=0):
    return f"vehicle_positions_20250602T12{m:02d}{s:02d}Z.json"


def _poll(m, s, n, upload=True):
    at = _t(m, s + 13)
    lines = [(at, "/transit/poller", HOST, f"[INFO] Vehicles fetched: {n}"),
             (at, "/transit/poller", HOST, f"[INFO] Saved locally: /tmp/{_name(m, s)}")]
    if upload:
        lines.append((at, "/transit/poller", HOST, f"[INFO] Uploaded to: {FEED_DIR}/{_name(m, s)}"))
    else:
        lines.append((at, "/transit/poller", HOST, "Traceback (most recent call last):"))
        lines.append((at, "/transit/poller", HOST, "ConnectionResetError: [Errno 104] Connection reset by peer"))
    return lines


def _content(n):
    return "[" + ", ".join('{"vehicle": {"id": "V%d"}}' % i for i in range(n)) + "]"


@pytest.fixture(scope="module")
def log_and_files(spark):
    lines = []
    lines += _poll(0, 0, 2)                                   # match
    lines += [(t + dt.timedelta(seconds=15), g, h, m) for t, g, h, m in _poll(0, 0, 2)]  # batch shipped twice
    lines += _poll(0, 30, 3)                                  # file holds 2: count_mismatch
    lines += _poll(1, 0, 4, upload=False)                     # saved, upload failed
    lines += _poll(1, 30, 1)                                  # uploaded, file missing
    lines.append((_t(2, 16), "/transit/launcher", HOST, f"Latest GTFS file: {_name(0, 30)}"))
    lines.append((_t(3, 16), "/transit/launcher", HOST, f"Latest GTFS file: {_name(0, 30)}"))
    log = spark.createDataFrame(lines, "log_time timestamp, log_group string, log_stream string, message string")
    files = [
        (f"{FEED_DIR}/{_name(0, 0)}", _t(0, 2), _content(2)),
        (f"{FEED_DIR}/{_name(0, 30)}", _t(0, 32), _content(2)),
        (f"{FEED_DIR}/{_name(2, 0)}", _t(3, 0), _content(5)),   # not logged; lands at 12:03:00
    ]
    snaps = landing.snapshots(spark.createDataFrame(
        [(p, m, len(c), c) for p, m, c in files], "path string, modification_time timestamp, length bigint, content string"))
    return log, snaps


def test_fetched_vs_landed_statuses(log_and_files):
    log, snaps = log_and_files
    rows = poller_log.fetched_vs_landed(log, landing.feed_heartbeat(snaps)).collect()
    got = {r.file_name: (r.fetched, r.landed_reports, r.status) for r in rows}
    assert len(rows) == 5                      # the batch shipped twice counts once
    assert got == {
        _name(0, 0): (2, 2, "match"),
        _name(0, 30): (3, 2, "count_mismatch"),
        _name(1, 0): (4, None, "not_uploaded"),
        _name(1, 30): (1, None, "not_landed"),
        _name(2, 0): (None, 5, "not_logged"),
    }


def _log(spark, lines):
    return spark.createDataFrame(lines, "log_time timestamp, log_group string, log_stream string, message string")


def test_lines_shipped_twice_and_polls_shipped_together(spark):
    twice = _poll(0, 0, 107)                                       # "Saved" twice in one batch
    twice.append(twice[1])
    late = [(t + dt.timedelta(seconds=15), g, h, m) for t, g, h, m in _poll(1, 0, 109)]
    together = late + [(late[0][0], *line[1:]) for line in _poll(1, 30, 112)]  # two polls in one batch
    repeated = _poll(3, 0, 5) + [(_t(3, 28), "/transit/poller", HOST, "[INFO] Vehicles fetched: 5")] + _poll(3, 30, 5)
    files = [(f"{FEED_DIR}/{_name(m, s)}", _t(m, s + 1), _content(n))
             for m, s, n in ((0, 0, 107), (1, 0, 109), (1, 30, 112), (3, 0, 5), (3, 30, 5))]
    snaps = landing.snapshots(spark.createDataFrame(
        [(p, m, len(c), c) for p, m, c in files], "path string, modification_time timestamp, length bigint, content string"))
    rows = poller_log.fetched_vs_landed(_log(spark, twice + together + repeated), landing.feed_heartbeat(snaps)).collect()
    assert {r.file_name: (r.fetched, r.status) for r in rows} == {
        _name(0, 0): (107, "match"), _name(1, 0): (None, "ambiguous"), _name(1, 30): (None, "ambiguous"),
        _name(3, 0): (5, "match"), _name(3, 30): (5, "match")}


def test_launcher_picks_are_judged_over_the_shipping_delay(spark, log_and_files):
    log, snaps = log_and_files
    pick = lambda m, s, file, host=HOST: (_t(m, s), "/transit/launcher", host, f"Latest GTFS file: {file}")
    more = [pick(3, 0, _name(0, 30)), pick(3, 0, _name(0, 30)), pick(5, 0, _name(2, 0)), pick(5, 15, _name(2, 0)),
            pick(5, 0, _name(2, 0), "i-new")]
    rows = poller_log.launcher_picks(log.unionByName(_log(spark, more)), snaps).collect()
    got = {(r.log_stream, r.log_time.minute, r.log_time.second): (r.verdict, r.behind_seconds) for r in rows}
    assert len(rows) == len(got)                                  # repeated lines are one pick
    assert got == {(HOST, 2, 16): ("newest", 0),
                   (HOST, 3, 0): ("undecidable", 0),               # the 12:02 poll landed at 12:03:00
                   (HOST, 3, 16): ("behind", 90), (HOST, 5, 0): ("newest", 0), ("i-new", 5, 0): ("undecidable", None)}


def test_only_whole_lines_count(spark):
    messages = ["[INFO] Vehicles fetched: 12", "[INFO] Vehicles fetched: 007", "[INFO] Vehicles fetched: 12\n",
                " [INFO] Vehicles fetched: 12", "[INFO] Vehicles fetched: 12 ", "[INFO] Vehicles fetched: -1", "[INFO] Vehicles fetched: "]
    log = spark.createDataFrame([(_t(0), "/transit/poller", HOST, m) for m in messages + messages[:1]],
                                "log_time timestamp, log_group string, log_stream string, message string")
    assert sorted(r.vehicles for r in poller_log.fetched_counts(log).collect()) == [7, 12, 12]
