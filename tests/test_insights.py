"""Rate changes, gap quantiles, returning customers and crowded networks against plain versions."""

import datetime as dt
import ipaddress
import math
import random
from collections import Counter

import numpy as np
import pytest

from feedkeeper.operators import networks, rates, returning
from feedkeeper.plans import customers, delivery


def cost(gaps):
    return -2 * sum(gaps) * math.log(sum(gaps) / len(gaps)) if sum(gaps) else 0.0


def least_cost(gaps):
    """The least total cost of all divisions of a sequence, by trying every last stretch."""
    per_cut, best = 3 * math.log(len(gaps)), [None]
    best[0] = -per_cut
    for end in range(1, len(gaps) + 1):
        best.append(min(best[begin] + cost(gaps[begin:end]) + per_cut for begin in range(end)))
    return best[-1]


def test_rate_changes_cost_least(spark):
    """Made-up hosts: changing rates, bursts in one second, stalls, one record, and gaps without any change."""
    draw = random.Random(3)
    hosts = {"a": [4] * 60 + [2] * 50 + [4] * 40, "b": [draw.choice([1, 2, 3]) for _ in range(80)] + [draw.choice([5, 9]) for _ in range(60)],
             "c": [0] * 50 + [3] * 40 + [0] * 30, "d": [4], "e": [7] * 90, "f": [draw.randrange(0, 11) for _ in range(120)]}
    rows = []
    for host, gaps in hosts.items():
        at, seq = dt.datetime(2024, 3, 1, 23, 55), 0
        for i, gap in enumerate(gaps):
            for one in ([gap, 500] if i % 40 == 39 else [gap]):  # a stall now and then
                seq += 1
                rows.append((host, at.strftime("%Y%m%d"), seq, at, one))
                at += dt.timedelta(seconds=one)
    ages = spark.createDataFrame(rows, "host string, load_day string, seq long, published_at timestamp, gap_seconds long")
    found = rates.rate_changes(ages).collect()
    assert {r.host for r in found} >= {"a", "b", "c"} and not {r.host for r in found} & {"d", "e"}
    for host in hosts:
        kept = sorted((day, at, seq, gap) for h, day, seq, at, gap in rows if h == host and gap <= 10)
        gaps, places = [gap for *_, gap in kept], {(day, seq): i for i, (day, _, seq, _) in enumerate(kept)}
        mine = sorted((places[r.load_day, r.seq], r) for r in found if r.host == host)
        bounds = [0, *(place for place, _ in mine), len(gaps)]
        stretches = [gaps[a:b] for a, b in zip(bounds, bounds[1:])]
        assert sum(map(cost, stretches)) + 3 * math.log(len(gaps)) * len(mine) == pytest.approx(least_cost(gaps))
        for (place, r), before, after in zip(mine, stretches, stretches[1:]):
            assert r.changed_at == kept[place][1]
            for rate, stretch in ((r.rate_before, before), (r.rate_after, after)):
                assert rate == (pytest.approx(len(stretch) / sum(stretch)) if sum(stretch) else None)


def test_gap_quantiles(spark, sf0001):
    gaps = {}
    for r in delivery.record_age_seconds(spark, sf0001).where("gap_seconds is not null").collect():
        day = dt.datetime.strptime(r.load_day, "%Y%m%d").date()
        for period, start in (("day", day), ("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            gaps.setdefault((r.host, period, start), []).append(r.gap_seconds)

    def quantile(values, percent):
        return sorted(values)[-(-len(values) * percent // 100) - 1]

    found = delivery.publish_gap_quantiles(spark, sf0001).collect()
    assert {(r.host, r.period, r.start): (r.gaps, r.median, r.p99) for r in found} == \
        {key: (len(values), quantile(values, 50), quantile(values, 99)) for key, values in gaps.items()}
    assert len(found) == len(gaps)


@pytest.mark.parametrize("log_entries,error", [(15, 0.0), (9, 0.12)])
def test_returning_customers(spark, log_entries, error):
    """Exact while a sketch holds all ids; beyond, within a bound of about three standard errors."""
    draw = random.Random(8)
    days = ["20240226", "20240303", "20240304", "20240311", "20240312"]
    ids = {day: {str(draw.randrange(6000)) for _ in range(2500)} for day in days}
    rows = [(day, i) for day in days for i in ids[day]] + [("20240304", None), (None, "x"), *[("20240304", next(iter(ids["20240304"])))] * 50]
    weeks = {}
    for day in days:
        date = dt.datetime.strptime(day, "%Y%m%d").date()
        weeks.setdefault(date - dt.timedelta(days=date.weekday()), set()).update(ids[day])
    daily = returning.daily_sketches(spark.createDataFrame(rows, "load_day string, id string"), log_entries)
    period = returning.period_sketches(daily, returning.week_of(), log_entries)
    found = {(r.earlier, r.later): r[2:] for r in returning.compare_periods(period, period).collect()}
    assert set(found) == {(a, b) for a in weeks for b in weeks if a < b}
    for (a, b), numbers in found.items():
        exact = len(weeks[b] - weeks[a]), len(weeks[b] & weeks[a]), len(weeks[a] - weeks[b])
        assert max(abs(x - y) for x, y in zip(numbers, exact)) <= error * len(weeks[a] | weeks[b])


def plain_networks(addresses, share):
    left, found = Counter(map(int, map(ipaddress.ip_address, addresses))), []
    every = Counter(left)
    for bits in range(32, -1, -1):
        size = 2 ** (32 - bits)
        own = Counter()
        for address, n in left.items():
            own[address // size * size] += n
        for low, n in own.items():
            if n and n >= share * len(addresses):
                inside = [a for a in left if a // size * size == low]
                found.append((f"{ipaddress.ip_address(low)}/{bits}", sum(every[a] for a in inside), n))
                left.update({a: -left[a] for a in inside})
    return sorted(found)


@pytest.mark.parametrize("share", [0.03, 0.05, 0.4, 1.0])
def test_crowded_networks(spark, share):
    """Made-up customers: an office, a shared address, a wide provider, and others all over."""
    draw = random.Random(9)
    rows = [f"192.0.2.{draw.randrange(40)}" for _ in range(60)] + ["198.51.100.7"] * 50 + [f"10.{draw.randrange(256)}.{draw.randrange(256)}.1" for _ in range(200)]
    rows += [str(ipaddress.ip_address(draw.randrange(2**32))) for _ in range(300)] + ["0.0.0.0", "255.255.255.255"]
    found = networks.crowded_networks(spark.createDataFrame([(r,) for r in rows], "ip_address string"), share)
    assert sorted(map(tuple, found.collect())) == plain_networks(rows, share)


def test_no_customers_no_networks(spark):
    assert networks.crowded_networks(spark.createDataFrame([], "ip_address string")).count() == 0
