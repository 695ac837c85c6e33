"""Jobs without a fixed result, checked by their stated laws on the tables."""

from __future__ import annotations

import math
import os

import pytest

from clicklens.plans import clicks, search
from tests.compare import bag
from tests.conftest import duck_for


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_daily_uv_estimate_error_bound(spark, folder):
    got = {r.day: r.uv_estimate for r in search.daily_uv_estimate_job(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(search.DAILY_UV_SQL).fetchall())
    assert set(got) == set(exact)
    for day, true in exact.items():
        if true < 100:
            assert got[day] == true
        else:
            assert abs(got[day] - true) <= 0.05 * true


def test_sample_is_a_sub_multiset_within_the_band(spark, folder):
    sample = bag(search.sample_search_log_job(spark, folder).collect())
    table = bag(duck_for(folder).execute("SELECT * FROM search_log").fetchall())
    n = sum(table.values())
    k = sum(sample.values())
    assert not (sample - table)
    assert abs(k - 0.2 * n) <= 5 * math.sqrt(0.16 * n)
    again = bag(search.sample_search_log_job(spark, folder).collect())
    assert again == sample           # same seed, input and layout


def test_partition_tags_cover_every_row(spark, folder):
    out = clicks.tag_rows_with_partition_job(spark, folder, partitions=6)
    rows = out.collect()
    assert len(rows) == duck_for(folder).execute("SELECT count(*) FROM click_events").fetchone()[0]
    assert {r.partition_after for r in rows} <= set(range(1, 7))
    assert min(r.partition_before for r in rows) == 1
