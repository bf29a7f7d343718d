"""Reports without a reference query, checked against brute force in pandas or against their laws."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from borderstar import jobs
from borderstar.plans import labels
from borderstar.sources import read_table


def _pdf(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def _latest(raw: pd.DataFrame) -> pd.DataFrame:
    added = pd.to_datetime(raw["dtadfile"].where(raw["dtadfile"].str.fullmatch(r"[0-9]{8}", na=False)), format="%Y%m%d", errors="coerce")
    ranked = raw.assign(_d=added, _u=(raw["entdepu"] == "U"))
    return ranked.sort_values(["_d", "_u"], na_position="first").groupby("cicid").tail(1)


def _days(s):
    return pd.to_numeric(s).apply(lambda v: math.trunc(v) if pd.notna(v) else None)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.i94port_id: (r.n_rows, r.distinct_admissions) for r in jobs.approx_distinct_admissions_by_port(spark, d).collect()}
    raw = _pdf(d, "arrivals")
    key = raw["i94port"].where(raw["i94port"].notna(), None)
    exact = raw.groupby(key, dropna=False).agg(n=("cicid", "size"), d=("admnum", "nunique"))
    assert len(got) == len(exact)
    for port, row in exact.iterrows():
        port = None if (isinstance(port, float) and math.isnan(port)) else port
        n, est = got[port]
        assert n == row.n
        assert abs(est - row.d) <= 0.05 * row.d + 1e-9


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_stay_quantiles_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r.i94visa_id: r for r in jobs.approx_stay_quantiles_by_visa(spark, d).collect()}
    # the versions the job chose: where tied versions differ, any one of them is allowed
    latest = jobs.merge_arrival_updates(spark, d).toPandas()
    latest = latest[latest["arrdate"].notna() & latest["depdate"].notna()]
    stay = _days(latest["depdate"]) - _days(latest["arrdate"])
    frame = pd.DataFrame({"v": latest["i94visa"].apply(lambda v: math.trunc(v) if pd.notna(v) else None), "s": stay})
    frame = frame[frame["s"] >= 0]
    assert len(got) == frame["v"].nunique(dropna=False)
    for v, grp in frame.groupby("v", dropna=False):
        v = None if (isinstance(v, float) and math.isnan(v)) else int(v)
        stays = sorted(grp["s"].astype(int))
        n = len(stays)
        row = got[v]
        assert row.n == n
        for q, value in ((0.5, row.median_stay), (0.9, row.p90_stay)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(stays) if s == value]
            assert ranks, (v, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_profile_brute_force(spark, odd):
    got = jobs.profile_arrivals(spark, odd).toPandas()
    raw = _pdf(odd, "arrivals")
    assert set(got["column_name"]) == set(raw.columns) - {"cicid", "i94yr", "i94mon"}
    for col in ["i94port", "gender", "i94mode", "visapost", "airline"]:
        counts = raw[col].value_counts(dropna=False)
        mine = got[got["column_name"] == col].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, len(mine) + 1))
        assert len(mine) == min(100, len(counts))
        top_n = sorted(counts.values, reverse=True)[: len(mine)]
        assert list(mine["n"]) == top_n
        if len(counts) <= 100:
            assert mine["n"].sum() == len(raw)


def test_primary_key_report_brute_force(spark, odd):
    got = jobs.check_primary_keys(spark, odd).toPandas()
    vt = _pdf(odd, "visa_types")
    dup = vt.groupby("visa_type_id", dropna=False).size()
    expected = {(k if isinstance(k, str) else ""): n for k, n in dup.items() if n > 1 or not isinstance(k, str)}
    mine = got[got["table_name"] == "visa_types"]
    assert dict(zip(mine["key_value"], mine["n_rows"])) == expected
    assert set(got["problem"]) <= {"null", "duplicate"}
    assert set(got["table_name"]) <= {"visa_types", "airlines", "demographics", "ports", "countries"}


def test_foreign_key_report_laws(spark, odd):
    got = jobs.check_foreign_keys(spark, odd)
    assert got.where(F.col("value").isNull()).count() == 0
    states = {r.state_id for r in labels.build_states(labels.extract_value_labels(read_table(spark, odd, "label_lines"))).collect()}
    raw = _pdf(odd, "arrivals")
    orphans = raw["i94addr"][raw["i94addr"].notna() & ~raw["i94addr"].isin(states)].value_counts()
    mine = got.where(F.col("relation") == "i94addr_id -> states.state_id").toPandas()
    assert dict(zip(mine["value"], mine["n_rows"])) == orphans.to_dict()


def test_airline_by_code_brute_force(spark, odd):
    clean = jobs.clean_airlines(spark, odd).toPandas()
    got = jobs.airline_by_code(spark, odd).toPandas().set_index("airline_iata_id")
    assert set(got.index) == set(clean["airline_iata_id"])
    for code, grp in clean.groupby("airline_iata_id"):
        def key(r):
            return (r.airline_name is None, r.airline_name or "", r.airline_icao is None, r.airline_icao or "",
                    r.country is None, r.country or "")
        best = min(grp.itertuples(), key=key)
        row = got.loc[code]
        assert (row.airline_name, row.airline_icao, row.country) == (best.airline_name, best.airline_icao, best.country)


def test_joins_never_multiply_rows(spark, odd):
    raw_n = read_table(spark, odd, "arrivals").count()
    assert jobs.enrich_arrivals(spark, odd).count() == raw_n
    assert jobs.arrivals_by_airline(spark, odd).agg(F.sum("n")).first()[0] == raw_n
    assert jobs.arrivals_by_port_state(spark, odd).agg(F.sum("n_rows")).first()[0] == raw_n
    assert jobs.map_unknown_states_to_other(spark, odd).count() == raw_n
    staged = {r.stage: (r.n_rows, r.matches_previous) for r in jobs.reconcile_load_counts(spark, odd).collect()}
    assert staged == {"raw": (raw_n, None), "staging": (raw_n, True), "fact": (raw_n, True)}


def test_seasonality_outputs(spark, sf001):
    clusters = jobs.cluster_ports_by_seasonality(spark, sf001).toPandas()
    shares = clusters[[f"m{m}" for m in range(1, 13)]].sum(axis=1)
    assert ((shares - 1).abs() < 1e-9).all()
    assert clusters["i94port_id"].is_unique
    assert (clusters.groupby("cluster").size() == clusters.groupby("cluster")["cluster_ports"].first()).all()
    forecast = jobs.forecast_monthly_arrivals(spark, sf001).toPandas()
    national = forecast[forecast["level"] == "national"]
    assert len(national) == national["i94mon"].nunique() <= 12
    assert (forecast["forecast_n"] >= 0).all()


def test_age_band_edges(spark):
    from borderstar.plans import analytics

    # invented ages around the band edges
    ages = [(-0.5,), (-1.0,), (17.9,), (18.0,), (74.99,), (75.0,), (None,)]
    df = spark.createDataFrame([(100.0, a[0]) for a in ages], "i94res double, i94bir double")
    got = {r.age_band: r.n for r in analytics.age_bands_by_residence(df).collect()}
    assert got == {"0-17": 2, "invalid": 1, "18-34": 1, "55-74": 1, "75+": 1, "unknown": 1}


def _stay_frame(latest: pd.DataFrame) -> pd.DataFrame:
    dated = latest[latest["arrdate"].notna() & latest["depdate"].notna()].copy()
    dated["stay"] = _days(dated["depdate"]) - _days(dated["arrdate"])
    return dated


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stay_and_departure_reports(spark, request, which):
    d = request.getfixturevalue(which)
    latest = jobs.merge_arrival_updates(spark, d).toPandas()
    dated = _stay_frame(latest)
    got = {r.visatype_id: r for r in jobs.length_of_stay_by_visa_type(spark, d).collect()}
    ok = dated[dated["stay"] >= 0]
    assert set(got) == set(ok["visatype"].where(ok["visatype"].notna(), None))
    for vt, grp in ok.groupby(ok["visatype"].fillna("<null>")):
        key = None if vt == "<null>" else vt
        row = got[key]
        neg = dated[(dated["visatype"].fillna("<null>") == vt) & (dated["stay"] < 0)]
        assert (row.n, row.min_stay, row.max_stay, row.n_negative) == (len(grp), grp["stay"].min(), grp["stay"].max(), len(neg))
        assert math.isclose(row.avg_stay, grp["stay"].mean())
    rates = {r.i94port_id: (r.n, r.n_matched) for r in jobs.departure_match_rate_by_port(spark, d).collect()}
    exp = latest.groupby(latest["i94port"].fillna("<null>")).agg(n=("cicid", "size"), m=("matflag", lambda s: (s == "M").sum()))
    assert rates == {(None if k == "<null>" else k): (r.n, r.m) for k, r in exp.iterrows()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_overstays_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    latest = jobs.merge_arrival_updates(spark, d).toPandas()
    until = pd.to_datetime(latest["dtaddto"].where(latest["dtaddto"].str.fullmatch(r"[0-9]{8}", na=False)), format="%m%d%Y", errors="coerce")
    dep = pd.to_datetime("1960-01-01") + pd.to_timedelta(_days(latest["depdate"]), unit="D")
    over = (dep - until).dt.days
    expected = {c: int(o) for c, o in zip(latest["cicid"], over) if pd.notna(o) and o > 0}
    got = {r.cicid: r.days_over for r in jobs.overstayed_admissions(spark, d).collect()}
    assert got == expected


def test_enrich_labels_brute_force(spark, odd):
    from borderstar.plans import labels as lab_mod

    lab = lab_mod.extract_value_labels(read_table(spark, odd, "label_lines"))
    ports = lab_mod.build_ports(lab).toPandas().drop_duplicates("port_id")
    countries = lab_mod.build_countries(lab).toPandas().sort_values("country_name").drop_duplicates("country_id")
    got = jobs.enrich_arrivals(spark, odd).toPandas()
    raw = _pdf(odd, "arrivals")
    assert len(got) == len(raw)
    pmap = dict(zip(ports["port_id"], ports["port_name"]))
    cmap = dict(zip(countries["country_id"], countries["country_name"]))
    assert list(got["port_name"].fillna("<null>")) == [pmap.get(p, "<null>") if p is not None else "<null>" for p in got["i94port_id"]]
    res = [cmap.get(int(v), "<null>") if pd.notna(v) else "<null>" for v in got["i94res_id"]]
    assert list(got["residence"].fillna("<null>")) == res


def test_preview_count_and_prepare_dimensions(spark, sf001):
    raw = read_table(spark, sf001, "arrivals")
    preview = jobs.preview_arrivals(spark, sf001)
    assert preview.count() == 100 and preview.exceptAll(raw).count() == 0
    assert jobs.count_raw_arrivals(spark, sf001).first().n == raw.count()
    assert spark.catalog.tableExists("immigration_data_table")
    first = {r.table_name: r.n_rows for r in jobs.prepare_dimensions(spark, sf001).collect()}
    assert set(first) == {"ports", "countries", "modes", "states", "visa_categories", "visa_types", "airlines", "demographics"}
    assert first["visa_types"] == read_table(spark, sf001, "visa_types").count()
    assert first["airlines"] == jobs.clean_airlines(spark, sf001).count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stay_histogram_brute_force(spark, request, which):
    from borderstar.plans.analytics import LONGEST_STAY_BUCKET, STAY_BUCKETS

    d = request.getfixturevalue(which)
    dated = _stay_frame(jobs.merge_arrival_updates(spark, d).toPandas())
    dated = dated[dated["stay"] >= 0]

    def bucket(s):
        for upper, name in STAY_BUCKETS:
            if s <= upper:
                return name
        return LONGEST_STAY_BUCKET

    visa = dated["i94visa"].apply(lambda v: math.trunc(v) if pd.notna(v) else -1)
    expected = pd.DataFrame({"v": visa, "b": dated["stay"].apply(bucket)}).value_counts().to_dict()
    got = {((r.i94visa_id if r.i94visa_id is not None else -1), r.stay_bucket): r.n for r in jobs.stay_length_histogram(spark, d).collect()}
    assert got == expected


def test_forecast_growth_on_two_years(spark):
    from borderstar.plans import seasonality

    # invented arrivals: port A has 2 rows per month in 2015 (Jan-Mar) and 3 in 2016 (Jan-Apr); port B only 2016
    rows = []
    for month in (1, 2, 3):
        rows += [("A", 2015.0, float(month))] * 2
    for month in (1, 2, 3, 4):
        rows += [("A", 2016.0, float(month))] * 3 + [("B", 2016.0, float(month))]
    rows += [(None, 2016.0, 1.0), ("A", None, 1.0), ("A", 2016.0, None)]
    df = spark.createDataFrame(rows, "i94port string, i94yr double, i94mon double")
    got = {(r.level, r.i94port_id, r.i94mon): r for r in seasonality.forecast_monthly_arrivals(df).collect()}
    assert {k[:2] for k in got} == {("national", None), ("port", "A"), ("port", "B")}
    a = got[("port", "A", 1)]
    assert (a.i94yr, a.history_n) == (2017, 3) and math.isclose(a.growth, 9 / 6) and math.isclose(a.forecast_n, 4.5)
    assert math.isclose(got[("port", "B", 4)].growth, 1.0) and got[("port", "B", 4)].forecast_n == 1
    national = got[("national", None, 1)]
    assert national.history_n == 5  # A 3 + B 1 + the row without a port
    assert math.isclose(national.growth, (5 + 4 + 4) / 6)


def test_moving_average_fills_gap_days(spark):
    import datetime as dt

    from borderstar.plans import analytics

    # invented day counts with gaps: day 0 twice, day 1 once, day 9 three times, day 10.7 once (fraction dropped)
    rows = [(0.0,), (0.0,), (1.0,), (9.0,), (9.0,), (9.0,), (10.7,), (None,)]
    df = spark.createDataFrame(rows, "arrdate double")
    got = [(r.arrival_date, r.n, r.avg_7d) for r in analytics.daily_arrivals_moving_average(df).orderBy("arrival_date").collect()]
    start = dt.date(1960, 1, 1)
    counts = [2, 1, 0, 0, 0, 0, 0, 0, 0, 3, 1]
    assert [g[0] for g in got] == [start + dt.timedelta(days=i) for i in range(11)]
    assert [g[1] for g in got] == counts
    for i, (_, _, avg) in enumerate(got):
        assert math.isclose(avg, sum(counts[max(0, i - 6): i + 1]) / 7)


def test_ports_sit_nearest_their_cluster_mean(spark, sf001):
    import numpy as np

    out = jobs.cluster_ports_by_seasonality(spark, sf001).toPandas()
    cols = [f"m{m}" for m in range(1, 13)]
    means = out.groupby("cluster")[cols].mean()
    profiles = out[cols].to_numpy()
    dist = ((profiles[:, None, :] - means.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(out)), [list(means.index).index(c) for c in out["cluster"]]]
    assert (own <= dist.min(axis=1) + 1e-9).mean() >= 0.99
