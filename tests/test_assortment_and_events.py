"""Jobs over categories, customer numbers and events, against SQL and against brute force on made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.operators.similar import nearest_texts
from strata.plans import assortment, events, quality
from strata.plans.sql import statement
from strata.plans.warehouse import warehouse
from tests.conftest import data_dir
from tests.oracle import assert_matches

JOBS = [assortment.assortment_by_category_day, quality.erp_customer_match_proposals, quality.dq_dimension_key_duplicates,
        events.user_visits, events.purchase_funnel, events.event_property_types]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_matches_sql(spark, job, mid_dir):
    assert_matches(job(spark, mid_dir), mid_dir, statement(job.__name__))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_texts_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    # Made-up numbers with typing errors, equal and empty ones.
    word = lambda: "".join(rng.choice("ABC1") for _ in range(rng.randrange(0, 7)))
    left, right = [word() for _ in range(70)] + [None, "é"], [word() for _ in range(50)] + [None, "éé"]
    found = nearest_texts(*[spark.createDataFrame([(x,) for x in rows], "t string") for rows in (left, right)])
    expected = set()
    for a in {x for x in left if x is not None}:
        near = {b: edits(a, b) for b in right if b is not None}
        least = min(near.values())
        expected |= {(a, b, d) for b, d in near.items() if d == least <= 2}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cross_sell_is_near_the_exact_counts(spark, scale):
    found = assortment.category_cross_sell(spark, data_dir(scale)).collect()
    lines = warehouse(spark, data_dir(scale)).fact_sales_enriched.filter("customer_key IS NOT NULL AND category IS NOT NULL")
    buyers = {r["category"]: set(r["c"]) for r in lines.groupBy("category").agg(F.collect_set("customer_key").alias("c")).collect()}
    assert len(found) == len(buyers) * (len(buyers) - 1)
    for r in found:
        a, b = buyers[r["category_a"]], buyers[r["category_b"]]
        allowed = 0.05 * len(a | b) if len(a | b) >= 1000 else 0
        assert abs(r["customers_only_a"] - len(a - b)) <= allowed and abs(r["customers_both"] - len(a & b)) <= allowed


def made_up_events(spark, rows):
    schema = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
    return spark.createDataFrame([(i, t, u, e, None, None) for i, t, u, e in rows], schema)


def test_a_late_event_joins_two_visits(spark):
    at = lambda minutes, micros=0: dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minutes, microseconds=micros)
    rows = [(1, at(0), 7, "view"), (2, at(30), 7, "view"), (3, at(60, 1), 7, "purchase"), (3, at(60, 1), 7, "purchase"), (4, at(0), 8, None), (5, None, 8, "view")]
    read = lambda r: sorted(tuple(x) for x in events.visits(made_up_events(spark, r)).collect())
    assert read(rows) == [(7, at(0), at(30), 2, 0), (7, at(60, 1), at(60, 1), 1, 1), (8, at(0), at(0), 1, 0)]
    assert read(rows + [(9, at(45), 7, "purchase")])[0] == (7, at(0), at(60, 1), 4, 2)


def test_events_arriving_in_several_runs_count_once(spark, tmp_path):
    from strata.streaming.events import EventLog, arriving_events
    rng = random.Random(6)
    rows = [(i, dt.datetime(2024, 5, 1) + dt.timedelta(minutes=rng.randrange(3000)), rng.randrange(4), "view") for i in range(200)]
    log = EventLog(spark, str(tmp_path / "log"))
    for part in range(2):
        made_up_events(spark, rows[part::2]).write.mode("append").parquet(str(tmp_path / "events"))
        log.start(arriving_events(spark, str(tmp_path / "events"))).awaitTermination()
    read = lambda df: sorted(map(tuple, events.visits(df).collect()))
    assert log.events().count() == 200 and read(log.events()) == read(made_up_events(spark, rows))


def test_only_whole_json_objects_have_fields(spark):
    good = ['{"a": 1}', ' {"a": null, "b": {"c": [1]}} ', "{}"]
    bad = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": 1}] [{}', '{"a": 1, "a": 2}', "[1]", "", "7", "null", "{'a': 1}", '{"a"']
    df = spark.createDataFrame([(t, t in good) for t in good + bad], "props string, good boolean")
    assert df.filter(events.json_object(F.col("props")).isNotNull() != F.col("good")).count() == 0
