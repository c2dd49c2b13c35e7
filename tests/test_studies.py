"""Persistence, seasons, comorbidities, providers, intervals, anomalies and effects against plain versions, on made-up patients."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecohort.operators import anomalies, comorbidity, intervals, network, persistence, seasonality

DAY = dt.date(2024, 1, 1)


def _fills(spark, rows):
    data = [(p, dt.datetime.combine(DAY + dt.timedelta(days=day), dt.time(9)), n) for p, day, n in rows]
    return spark.createDataFrame(data, "Patient_ID string, fill_time timestamp_ntz, Days_Supplied long")


def test_time_on_treatment_day_by_day(spark):
    rng = np.random.default_rng(3)
    rows = [(f"P{p}", int(rng.integers(0, 130)), int(rng.integers(1, 15))) for p in range(60) for _ in range(rng.integers(1, 9))]
    want = {}
    for p in {r[0] for r in rows}:
        covered = {day + k for q, day, n in rows if q == p for k in range(n)}
        first = min(covered)
        if first >= 100:
            continue
        want[p], idle = (100 - first, False), 0
        for day in range(first, 100):
            idle = 0 if day in covered else idle + 1
            if idle == 10:
                want[p] = (day - first, True)
                break
    got = persistence.time_on_treatment(_fills(spark, rows), DAY + dt.timedelta(days=100), stop_after=10).collect()
    assert {r.Patient_ID: (r.days, r.stopped) for r in got} == want
    assert {s for _, s in want.values()} == {True, False}


def test_fills_fold_by_stretches_without_hiding_a_stop(spark):
    # Made-up fills: a second one 10 or 11 uncovered days after the first, from every day of a stretch; one patient has only later fills.
    cases = [(gap, day) for gap in (9, 10, 11) for day in range(10)]
    rows = [(f"{gap} from {day}", at, 3) for gap, day in cases for at in (day, day, day + 3 + gap)]
    lives = persistence.time_on_treatment(_fills(spark, [*rows, ("late", 40, 3)]), DAY + dt.timedelta(days=30), stop_after=10)
    after_second = {day: (24, True) if day + 24 < 30 else (30 - day, False) for day in range(10)}
    want = {f"{gap} from {day}": (12, True) if gap > 9 else after_second[day] for gap, day in cases}
    assert {r.Patient_ID: (r.days, r.stopped) for r in lives.collect()} == want
    plan = lives._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [Patient_ID#" in plan and "FLOOR(" in plan and "Filter" not in plan.split("FLOOR(")[1]


def test_survival_and_logrank_by_hand(spark):
    # Group a: 5 stopped, 5 censored, 8 stopped, 8 stopped.  Group b: 3 stopped, 5 stopped, 9 censored.
    lives = [("a", 5, True), ("a", 5, False), ("a", 8, True), ("a", 8, True), ("b", 3, True), ("b", 5, True), ("b", 9, False)]
    table = persistence.treatment_persistence(spark.createDataFrame(lives, "g string, days long, stopped boolean"), "g").toPandas()
    rows = {(r.g, r.days): (r.at_risk, r.stopped, r.censored, round(r.survival, 6)) for r in table.itertuples()}
    assert rows == {
        ("a", 5): (4, 1, 1, 0.75), ("a", 8): (2, 2, 0, 0.0),
        ("b", 3): (3, 1, 0, 0.666667), ("b", 5): (2, 1, 0, 0.333333), ("b", 9): (1, 0, 1, 0.333333),
    }
    # Expected in a: 4/7 on day 3, 2 x 4/6 on day 5, 2 x 2/3 on day 8; variances 12/49, 16/45 (of 5 left: x 4/5) and 2/9.
    expected, variance = 4 / 7 + 8 / 6 + 4 / 3, 12 / 49 + 2 * (4 / 6) * (2 / 6) * 4 / 5 + 2 * (2 / 3) * (1 / 3) * 1 / 2
    assert table.logrank_chi2.iloc[0] == pytest.approx((3 - expected) ** 2 / variance)


@pytest.mark.parametrize("lives", [[], [("a", 5, True)], [("a", 5, False), ("b", 6, False)], [("a", 2, True), ("b", 2, True)]])
def test_no_logrank_without_a_comparison(spark, lives):
    table = spark.createDataFrame(lives, "g string, days long, stopped boolean")
    assert all(r.logrank_chi2 is None for r in persistence.treatment_persistence(table, "g").collect())


def test_a_planted_season_is_found(spark):
    # 30 sales a month, 12 more each July, none at all in one month; a second product only marks the end of the calendar.
    months = [dt.datetime(2020 + k // 12, k % 12 + 1, 5) for k in range(48)]
    rows = [("A", m) for k, m in enumerate(months) for _ in range(0 if k == 14 else 42 if m.month == 7 else 30)] + [("B", months[-1])]
    table = seasonality.seasonal_split(spark.createDataFrame(rows, "m string, t timestamp_ntz"), "m", "t").toPandas()
    a = table[table.m == "A"].sort_values("month").reset_index(drop=True)
    assert len(table) == 2 * 48
    assert a.fills[14] == 0 and a.trend.isna().sum() == 12
    assert a.groupby(a.index % 12).seasonal.first().sum() == pytest.approx(0)
    assert a.seasonal.idxmax() % 12 == 6 and a.seasonal[6] == pytest.approx(12, abs=2)
    assert a.trend[30] == pytest.approx(31)


def test_months_under_two_years_have_no_season(spark):
    rows = [("A", dt.datetime(2020 + k // 12, k % 12 + 1, 5)) for k in range(23)]
    table = seasonality.seasonal_split(spark.createDataFrame(rows, "m string, t timestamp_ntz"), "m", "t")
    assert table.where("seasonal is not null").count() == 0 and table.where("trend is not null").count() == 11


def test_comorbidities_equal_counting_every_set(spark):
    rng = np.random.default_rng(1)
    names = ["Asthma", "Flu", "Gout", "HIV", "Émigré's pox"]
    rows = []
    for _ in range(400):
        own = [n for n in names if rng.random() < 0.35]
        rows.append((own[0] if own and rng.random() < 0.8 else None, "; ".join(own[::-1]) + " ;" if own else rng.choice(["None", "None Listed"])))
    got = comorbidity.comorbidity_patterns(spark.createDataFrame(rows, "Disease_Type string, Comorbidities string"), min_share=0.02, min_patients=3)
    sets = [{x.strip(" ") for x in f"{d or ''};{c}".split(";")} - {"", "None", "None Listed"} for d, c in rows]

    def count(wanted):
        return sum(set(wanted) <= s for s in sets)

    want = {}
    for size in range(2, 6):
        for found in combinations(sorted(names), size):
            if (n := count(found)) >= 8:
                for c in found:
                    rest = tuple(x for x in found if x != c)
                    want["; ".join(rest), c] = (n, n / 400, n / count(rest), n * 400 / count(rest) / count([c]))
    assert len(want) > 20
    assert {(r.antecedent, r.consequent): tuple(r)[2:] for r in got.collect()} == {k: pytest.approx(v) for k, v in want.items()}


@pytest.mark.parametrize("times", [1, 3])
def test_provider_scores_equal_a_dense_solution(spark, times):
    rng = np.random.default_rng(8)
    pairs = [(f"P{rng.integers(60) if k % 3 else 0}", f"D{rng.integers(12) ** 2 // 12}") for k in range(300)] + [("alone", "D99")]
    nodes = sorted({x for pair in pairs for x in pair})
    links = np.zeros((len(nodes), len(nodes)))
    for pair in pairs:
        i, j = map(nodes.index, pair)
        links[i, j] += 1
        links[j, i] += 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * (links / links.sum(axis=0)), np.full(len(nodes), 0.15 / len(nodes)))
    got = network.provider_network(spark.createDataFrame(pairs * times, "Patient_ID string, Physician_ID string")).collect()
    assert {r.Physician_ID: r.score for r in got} == {d: pytest.approx(exact[nodes.index(d)], rel=5e-4) for d in {p[1] for p in pairs}}
    for r in got:
        own = {p for p, d in pairs if d == r.Physician_ID}
        shared = {p for p in own if any(q == p and d != r.Physician_ID for q, d in pairs)}
        assert (r.patients, r.shared_patients, r.fills) == (len(own), len(shared), times * sum(d == r.Physician_ID for _, d in pairs))


def test_provider_scores_are_the_same_for_few_and_many_physicians(spark, monkeypatch):
    pairs = [(f"P{k * k % 17}", f"D{k % 7}") for k in range(60)]
    scores = []
    for few in (0, 1_000_000):
        monkeypatch.setattr(network, "FEW_PHYSICIANS", few)
        found = network.provider_network(spark.createDataFrame(pairs, "Patient_ID string, Physician_ID string"))
        scores.append({r.Physician_ID: pytest.approx(r.score) if few else r.score for r in found.collect()})
    assert len(scores[0]) == 7 and scores[0] == scores[1]


def test_intervals_lie_where_plain_resampling_puts_them(spark):
    rng = np.random.default_rng(2)
    values = np.minimum(100, np.round(rng.gamma(9, 10, 301), 1))
    rows = [(float(v), "x" if k < 201 else "few" if k < 300 else None) for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "MPR double, Region string")
    got = {(r.attribute, r.value, r.statistic): r for r in intervals.adherence_intervals(table, ["Region"]).collect()}
    assert len(got) == 9 and all(r.low is None and r.high is None for (_, v, _), r in got.items() if v == "few")
    for key, own in {("all", ""): values, ("Region", "x"): values[:201]}.items():
        drawn = rng.choice(own, (20_000, len(own)))
        plain = {"mean_mpr": drawn.mean(axis=1), "median_mpr": np.median(drawn, axis=1), "adherence_rate": 100 * (drawn >= 80).mean(axis=1)}
        for statistic, results in plain.items():
            r, (a, b, c, d) = got[*key, statistic], np.quantile(results, [0.01, 0.04, 0.96, 0.99])
            assert a <= r.low <= b and c <= r.high <= d and r.patients == len(own)
    again = {(r.attribute, r.value, r.statistic): r for r in intervals.adherence_intervals(table.repartition(3), ["Region"]).collect()}
    assert again == got


def test_unusual_combinations_stand_out(spark):
    # Supply goes with visits; the last patients break that without being extreme in either.
    rng = np.random.default_rng(4)
    x = rng.uniform(0, 100, 3000)
    rows = [(i, float(v), float(v + rng.normal(0, 3)), None) for i, v in enumerate(x)] + [(3000 + i, 15.0, 85.0, None) for i in range(3)] + [(4000, None, None, None)]
    table = spark.createDataFrame(rows, "id long, a double, b double, c double")
    scores = {s: anomalies.anomaly_scores(table, ["a", "b", "c"], seed=s).toPandas().set_index("id").anomaly_score for s in (1, 2)}
    assert (scores[1] - scores[2]).abs().max() < 0.05
    planted = scores[1][[3000, 3001, 3002]]
    assert planted.nunique() == 1 and (scores[1] > planted.iloc[0]).mean() < 0.02


def test_lone_and_equal_patients(spark):
    one = spark.createDataFrame([(1, 2.0)], "id long, a double")
    assert anomalies.anomaly_scores(one, ["a"]).first().anomaly_score is None
    assert [r.anomaly_score for r in anomalies.anomaly_scores(one.union(one).union(one), ["a"]).collect()] == pytest.approx([0.5] * 3)
