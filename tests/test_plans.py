"""Physical plans: pushdown, pruning, top-N limits, no Python, broadcasts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clicklens.plans import ads, behavior, recommendations, revenue, search, words


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def executed_plan(df) -> str:
    df.collect()                       # adaptive plans are final after a run
    return df._jdf.queryExecution().executedPlan().toString()


def test_allow_lists_reach_the_scan(spark, folder):
    plan = executed_plan(search.allow_list_search_filter_job(spark, folder))
    assert "EqualTo(city,norhaven)" in plan and "EqualTo(platform,android)" in plan


def test_only_needed_columns_are_read(spark, folder):
    plan = executed_plan(search.daily_uv_job(spark, folder))
    assert "ReadSchema: struct<search_day:string,username:string>" in plan


def _search_ranking(spark, folder):
    lines = spark.read.parquet(f"{folder}/search_lines.parquet")
    searches = search.parse_search_lines(lines)
    return search.daily_top_keywords(searches, search.DEFAULT_ALLOW)


def _revenue_ranking(spark, folder):
    return revenue.top_sellers_sql(spark, spark.read.parquet(f"{folder}/product_revenue.parquet"))


@pytest.mark.parametrize("ranking", [behavior.top_items_per_category_job,
                                     _revenue_ranking, _search_ranking])
def test_top_n_keeps_n_rows_per_task_before_the_shuffle(spark, folder, ranking):
    assert "WindowGroupLimit" in executed_plan(ranking(spark, folder))


@pytest.mark.parametrize("job", [search.daily_top_keywords_job, words.word_count_job,
                                 search.keyword_share_of_day_job,
                                 behavior.category_daily_views_and_buyers_job,
                                 ads.daily_ad_clicks_job])
def test_batch_jobs_run_without_python(spark, folder, job):
    plan = executed_plan(job(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_small_blacklist_is_broadcast(spark, folder):
    plan = executed_plan(ads.blocked_click_report_job(spark, folder))
    assert "BroadcastHashJoin" in plan


def _rows_shuffled(plan) -> int:
    """Rows that the exchanges of an executed plan wrote."""
    name = plan.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return _rows_shuffled(plan.executedPlan())
    if name.endswith("QueryStageExec"):
        return _rows_shuffled(plan.plan())
    written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    return ((written.get().value() if written.isDefined() else 0)
            + sum(_rows_shuffled(children.apply(i)) for i in range(children.size())))


def test_partners_of_a_popular_item_are_not_shuffled_per_user(spark):
    # everyone wants item 0, which so has 300 partners
    wanted = spark.range(1500).select(F.col("id").alias("user_id"), F.explode(
        F.array(F.lit(0).cast("bigint"), F.col("id") % 300 + 1)).alias("item_id"))
    lists = recommendations.recommend_items(wanted)
    assert len(lists.collect()) == 15_000
    assert 0 < _rows_shuffled(lists._jdf.queryExecution().executedPlan()) < 1500 * 300
