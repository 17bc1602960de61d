"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from leafline.operators import  labels, packs


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck_rows(sf_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def test_lateness_does_not_depend_on_the_session_time_zone(spark, data_dir):
    sf_dir = os.path.join(data_dir, "sf0.01")
    utc = sorted(map(tuple, packs.late_partition_rerun_list(spark, sf_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, packs.late_partition_rerun_list(spark, sf_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_latest_labels_match_a_plain_search(spark, data_dir):
    sf_dir = os.path.join(data_dir, "odd")
    rows = labels.labels(spark, sf_dir).collect()
    newest = {}
    for r in rows:
        newest[r.model, r.id] = max(r.dt, newest.get((r.model, r.id), ""))
    want = Counter(tuple(norm(x) for x in r) for r in rows if r.dt == newest[r.model, r.id])
    assert Counter(tuple(norm(x) for x in r) for r in labels.latest_labels(spark, sf_dir).collect()) == want and want
