"""Customer master, change history, typed archive, repairs and field inventory against plain Python."""

import datetime as dt
import json
from itertools import groupby

import pytest

from feedkeeper.operators.history import change_history
from feedkeeper.operators.quality import field_inventory
from feedkeeper.schemas import CURATED_LINE, TOPIC_MESSAGE
from feedkeeper.sources.messages import DEFAULT_TOPIC
from feedkeeper.sources.migration import migrate_curated

START = dt.datetime(2024, 3, 1)
ORDER = ("timestamp", "partition", "offset")


def message(offset, seconds, value, partition=0, topic=DEFAULT_TOPIC):
    return None, None if value is None else value.encode(), topic, partition, offset, START + dt.timedelta(seconds=seconds), 0


def versions(rows):
    """(id, version, state, from, to, records) of rows (id, state, (time, partition, offset))."""
    out = []
    for key, own in groupby(sorted(rows, key=lambda r: (r[0], r[2])), key=lambda r: r[0]):
        runs = [list(run) for _, run in groupby(own, key=lambda r: r[1])]
        starts = [run[0][2][0] for run in runs] + [None]
        out += [(key, i + 1, run[0][1], starts[i], starts[i + 1], len(run)) for i, run in enumerate(runs)]
    return out


@pytest.mark.parametrize("span_seconds", [1, 7, 10_000])
def test_history_equals_runs_in_order(spark, span_seconds):
    # One id has most records, times tie, states come back, and a null is a state like any other.
    rows = [("hot" if i % 4 else f"id{i % 3}", [None, "x", "X"][(i * i // 5) % 3], START + dt.timedelta(seconds=i // 3), i % 2, i)
            for i in range(200)] + [(None, "x", START, 0, 999)]
    frame = spark.createDataFrame(rows, "id string, email string, timestamp timestamp, partition int, offset long").repartition(5)
    got = change_history(frame, fields=["email"], span_seconds=span_seconds).collect()
    expected = versions([(r[0], r[1], r[2:]) for r in rows if r[0]])
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected


def test_migration_keeps_every_object_and_sets_the_rest_aside(spark, workdir):
    # Made-up damaged lines.
    lines = ['{"id":1,"Country":"PERU","Date":"2024-02-29","ip_address":"192.0.2.1"}',
             ' {"id":"2","country":"chile","date":"1/2/2024"} , {"id":3,"x":{"y":"}{"}}{"id":3} tail',
             '{"id":4,"Date":"2024-02-30","date":"3/2/2024","Country":null,"country":"cuba"},', "", "not json", '{"id":5', ',{"id":6}',
             '{"id":NaN}']
    rows = [("CustomerData_20240301", "a.json", i + 1, line) for i, line in enumerate(lines)]
    rows += [("CustomerData_20240301", "a.txt", 1, lines[0]), ("CustomerData_20240302", "b.json", 1, lines[0])]
    frame = spark.createDataFrame(rows, CURATED_LINE)
    for run in (1, 2):
        out = migrate_curated(frame.where("file_name <> 'b.json'") if run == 2 else frame, f"{workdir}/table", f"{workdir}/unread{run}")
    got = sorted((r.load_day, r.line_no, r.record_no, r.id, r.country, r.date and str(r.date), r.ip_address) for r in out.collect())
    none = "000.00.00.000"
    assert got == [("20240301", 1, 1, "1", "Peru", "2024-02-29", "192.0.2.1"), ("20240301", 2, 1, "2", "Chile", "2024-02-01", none),
                   ("20240301", 2, 2, "3", None, None, none), ("20240301", 2, 3, "3", None, None, none),
                   ("20240301", 3, 1, "4", "Cuba", "2024-02-03", none), ("20240302", 1, 1, "1", "Peru", "2024-02-29", "192.0.2.1")]
    unread = {r.line_no: r.text for r in spark.read.parquet(f"{workdir}/unread2").collect()}
    assert unread == {2: "tail", 5: "not json", 6: '{"id":5', 7: ',{"id":6}', 8: '{"id":NaN}'}


def test_field_inventory_names_keys_and_types(spark):
    values = ['{"id":1,"Country":"x","country":null,"a.b":[1],"o":{"p":1}}', '{"id":"1","t":true}{"later":1}', ' {"id":2.5e3}', "[1]",
              "null", "", None, "{broken", '{"id":123456789012345678901234567890123456789012}']
    got = field_inventory(spark.createDataFrame([message(i, i, v) for i, v in enumerate(values)], TOPIC_MESSAGE)).collect()
    assert {(r.field, r.type): (r.messages, (r.first_at - START).seconds, (r.last_at - START).seconds) for r in got} == {
        ("id", "number"): (3, 0, 8), ("id", "string"): (1, 1, 1), ("Country", "string"): (1, 0, 0), ("country", "null"): (1, 0, 0),
        ("a.b", "array"): (1, 0, 0), ("o", "object"): (1, 0, 0), ("t", "boolean"): (1, 1, 1)}
