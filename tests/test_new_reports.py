"""Name matching, delivery keys, monthly shifts, published groups, the nowcast and the correlation interval."""

from __future__ import annotations

import datetime
import itertools
import math
import random
import unicodedata
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.plans import analytics, delivery_keys, disclosure, matching, nowcast, shifts
from borderstar.schemas import RAW_ARRIVALS, RAW_NAMES
from borderstar.sources import read_raw_arrivals, work_dir
from tests.conftest import assert_same_rows, duck, duck_rows, spark_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def comparable(name):
    return "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] in "LN").lower()


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(6)
    names = ["".join(rng.choice("abc") for _ in range(rng.randint(0, 17))) for _ in range(150)]
    names += [n[:i] + rng.choice(["", "x", "ab"]) + n[i + 1 :] for n in names for i in [rng.randint(0, 16)]]
    left, right = names[:150], names[150:] + names[:20]
    found = matching.similar_names(*(spark.createDataFrame([(n,) for n in side], "name string") for side in (left, right)))
    expected = {(a, b, edits(a, b)) for a, b in itertools.product(set(left), set(right)) if a and b and edits(a, b) * 4 <= max(len(a), len(b))}
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 100


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_ports_match_as_if_all_pairs_were_compared(spark, request, which):
    d = request.getfixturevalue(which)
    expected = set()
    for port, city in itertools.product(jobs.build_ports(spark, d).collect(), jobs.city_demographics(spark, d).collect()):
        a, b = comparable(port.port_name or ""), comparable(city.city or "")
        if a and b and abs(len(a) - len(b)) * 4 <= max(len(a), len(b)) and edits(a, b) * 4 <= max(len(a), len(b)):
            same = (port.port_state or "").strip().upper() == city.state_code
            expected.add((port.port_id, port.port_name, city.city, city.state_code, edits(a, b), same))
    found = [tuple(r) for r in jobs.match_ports_to_cities(spark, d).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr) and found


def test_chosen_matches_replace_the_others(spark):
    ports = spark.createDataFrame([("A", "São José", "CA"), ("B", "Sanjose", None), ("C", "San Jose", "ca ")], "port_id string, port_name string, port_state string")
    cities = spark.createDataFrame([("San Jose", "CA"), ("Springfield", "IL")], "city string, state_code string")
    chosen = spark.createDataFrame([("A", "Springfield", "IL"), ("B", None, None)], "port_id string, city string, state_code string")
    assert {tuple(r) for r in matching.match_ports_to_cities(ports, cities).collect()} == {
        ("A", "São José", "San Jose", "CA", 1, True), ("B", "Sanjose", "San Jose", "CA", 0, False), ("C", "San Jose", "San Jose", "CA", 0, True),
    }
    with_chosen = matching.match_ports_to_cities(ports, cities, chosen)
    assert {tuple(r)[:4] for r in with_chosen.collect()} == {("A", "São José", "Springfield", "IL"), ("C", "San Jose", "San Jose", "CA")}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.check_delivery_keys, delivery_keys.DELIVERY_KEYS_SQL), (jobs.monthly_shift_report, shifts.MONTHLY_SHIFTS_SQL),
    (jobs.publish_arrivals_release, disclosure.PUBLISHED_GROUPS_SQL),
], ids=["delivery keys", "monthly shifts", "published groups"])
def test_equal_reference(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    got = job(spark, d)
    assert_same_rows(spark_rows(got), duck_rows(duck(d), sql, got.columns))


def test_deliveries_checked_one_by_one(spark):
    """Each delivery against the kept ids gives what all together give; checking one again changes nothing."""
    rng, day = random.Random(2), datetime.date(2016, 1, 1)
    rows = [(float(rng.choice([0, 5, 32768, 32769, 10**12, rng.randint(1, 90_000)])), day + datetime.timedelta(rng.randint(0, 4))) for _ in range(3000)]
    ids = spark.createDataFrame([*rows, (None, day)], "cicid double, added_date date")
    expected = {r.added_date: tuple(r) for r in delivery_keys.delivery_report(ids).collect()}
    store = work_dir(spark, "keys-test")
    delivery_keys.remember(ids.limit(0), store, "nothing")
    for added in [*sorted(expected), day + datetime.timedelta(4)]:
        [found] = delivery_keys.check_delivery(spark, ids.where(F.col("added_date") == added), store, str(added)).collect()
        assert tuple(found) == expected[added]


def _arrivals(spark, rows):
    """Raw arrivals with the given columns; the others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_NAMES) for r in rows], RAW_ARRIVALS)


def test_planted_shift_is_reported_without_old_months(spark):
    rows = [{"i94yr": 2016.0, "i94mon": float(m), "i94port": f"P{i % 4}", "gender": "F" if i % 2 or (m == 3 and i % 5) else "M"} for m in (1, 2, 3) for i in range(400)]
    path, raw = work_dir(spark, "shift-test"), _arrivals(spark, rows)
    shifts.summarize_months(raw.where("i94mon < 3"), path)
    shifts.summarize_months(raw.where("i94mon = 3"), path)  # the new month alone
    found = {(r.i94mon, r.column_name): r for r in shifts.monthly_shifts(spark, path).collect()}
    assert found[3, "gender"].distance == pytest.approx(0.4) and found[3, "gender"].distance > 5 * found[3, "gender"].chance_distance
    assert found[2, "gender"].distance == found[3, "i94port"].distance == 0
    assert {tuple(r) for r in shifts.monthly_shifts(spark, path, 2016, 3).collect()} == {tuple(r) for (m, _), r in found.items() if m == 3}


def test_published_groups_are_large_and_the_rest_is_counted(spark, sf001):
    raw, root = read_raw_arrivals(spark, f"{sf001}/arrivals.parquet"), work_dir(spark, "release-test")
    published, withheld = disclosure.publish_release(spark, raw, f"{root}/release", f"{root}/work", k=25)
    smallest, total = published.agg(F.min("n_travellers"), F.sum("n_travellers")).first()
    assert smallest >= 25 and total + withheld == raw.select("cicid").distinct().count()
    assert published.columns == [*disclosure.FIELDS, "n_blanked", "n_travellers"]


def plain_nowcast(rows, as_of):
    """The definition, term by term."""
    arrivals, reports = {}, {}
    for cicid, arrdate, added in rows:
        if arrdate is not None:
            arrivals[cicid] = min(arrivals.get(cicid, math.inf), int(arrdate))
        try:
            day = datetime.datetime.strptime(added, "%Y%m%d").date() if added and len(added) == 8 and added.isdigit() else None
        except ValueError:
            day = None
        if day:
            reports[cicid] = min(reports.get(cicid, day), day)
    records = [(datetime.date(1960, 1, 1) + datetime.timedelta(arrivals[c]), reports[c]) for c in arrivals if c in reports]
    known = [(a, max((r - a).days, 0)) for a, r in records if a <= as_of and r <= as_of]

    def share(k):
        out = 1.0
        for j in {d for _, d in known if d > k}:
            out *= 1 - sum(d == j for _, d in known) / sum(d <= j and (as_of - a).days >= j for a, d in known)
        return out

    shares, out = {}, defaultdict(lambda: [0, 0.0, 0])
    for a, _ in known:
        age = (as_of - a).days
        s = shares.setdefault(age, share(age))
        month = out[a.replace(day=1)]
        month[0] += 1
        month[1] = None if month[1] is None or s == 0 else month[1] + 1 / s
    for a, _ in records:
        if a.replace(day=1) in out:
            out[a.replace(day=1)][2] += 1
    return sorted((m, *v) for m, v in out.items())


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nowcast_equals_its_definition(spark, seed):
    rng, as_of = random.Random(seed), datetime.date(2016, 3, 31)
    rows = []
    for i in range(300):
        day = datetime.date(2016, 1, 1) + datetime.timedelta(rng.randint(0, 100))
        added = day + datetime.timedelta(rng.choice([-3, 0, 1, 2, 5, 30, 60]))
        rows.append((float(i), (day - datetime.date(1960, 1, 1)).days + 0.25, rng.choice([added.strftime("%Y%m%d")] * 9 + [None, "20161399"])))
    rows += rows[:50] + [(5.0, None, "20160101"), (999.0, None, None)]
    if seed == 3:  # only slow records: nothing tells which share is reported
        rows = [(1.0, 20485.0, "20160302"), (2.0, 20540.0, "20160329")]
    found = nowcast.nowcast_months(_arrivals(spark, [dict(zip(("cicid", "arrdate", "dtadfile"), r)) for r in rows]), as_of)
    assert_same_rows(spark_rows(found), sorted((m.isoformat(), *v) for m, *v in plain_nowcast(rows, as_of)))


def test_correlation_interval(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=40)
    y = x + rng.normal(size=40)
    points = spark.createDataFrame([(f"s{i:02}", float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))] + [("none", None, 1.0)], "state string, x double, y double")
    found = analytics.correlation_interval(points, "x", "y", "state")
    [row], [again] = found.collect(), analytics.correlation_interval(points.repartition(7), "x", "y", "state").collect()
    assert row == again and row.n_points == 40 and row.r == pytest.approx(np.corrcoef(x, y)[0, 1])
    picks = rng.integers(0, 40, (50_000, 40))
    a, b = x[picks] - x[picks].mean(axis=1, keepdims=True), y[picks] - y[picks].mean(axis=1, keepdims=True)
    r = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    assert abs(row.r_low - np.quantile(r, 0.025)) < 0.02 and abs(row.r_high - np.quantile(r, 0.975)) < 0.02
    assert row.r_low < 2**-0.5 < row.r_high  # the true correlation
    for few in (points.limit(2), points.withColumn("y", F.lit(3.0)), points.limit(0)):
        assert tuple(analytics.correlation_interval(few, "x", "y", "state").first())[1:] == (None, None, None)


def test_month_summaries_are_not_combined_before_they_meet(spark, capsys):
    path = work_dir(spark, "shifts-test")
    shifts.summarize_months(spark.createDataFrame([tuple({"i94yr": 2016.0, "i94mon": 1.0}.get(f.name) for f in RAW_ARRIVALS)], RAW_ARRIVALS), path)
    shifts.monthly_shifts(spark, path).explain()
    lines = capsys.readouterr().out.splitlines()
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning(column_name" in line and "value" in line]
    assert below and not any("Aggregate" in line for line in below)
