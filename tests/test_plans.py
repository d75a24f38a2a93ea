"""Plan shapes that matter at scale: scans, pushdown, shuffles and join strategies."""

import inspect

import pytest

from tests.conftest import folder
from tidings.plans import batch


@pytest.fixture
def static_plans(spark):
    """Plans as the optimizer leaves them, without runtime re-planning."""
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", before)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["window_digest", "agg_ordered_concat"])
def test_texts_are_joined_by_second_and_then_by_window(static_plans, name):
    plan = plan_text(getattr(batch, name)(static_plans, folder("sf0.01")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 2
    assert "_block" in shuffles[1] and "_block" not in shuffles[0].split("]")[0]
    assert "sender" not in plan.split("FileScan")[1].split("]")[0]
    assert "isnotnull(text" in plan and "isnotnull(is_hebrew" in plan


@pytest.mark.parametrize("name", ["agg_chat_count", "stream_watermark", "window_late_data",
                                  "small_then_large_alerts", "chat_count_alert"])
def test_block_wise_operators_scan_their_table_once(static_plans, name):
    plan = plan_text(getattr(batch, name)(static_plans, folder("sf0.01")))
    assert plan.count("FileScan parquet") == 1, plan


def test_bounded_digest_reads_sizes_and_rows_in_two_scans(static_plans):
    # The block totals need only the text sizes; the rows carry date and chat as well.
    plan = plan_text(batch.window_digest_bounded(static_plans, folder("sf0.01")))
    assert plan.count("FileScan parquet") == 2


def test_bounded_digest_shuffles_its_rows_once_for_each_step(static_plans):
    # Cut into blocks, matched with their cells, gathered by shard; the other shuffles carry numbers only.
    plan = plan_text(batch.window_digest_bounded(static_plans, folder("sf0.01")))
    assert plan.count("Exchange hashpartitioning") <= 8


def test_no_query_builds_a_cartesian_product(static_plans):
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        if fn.__module__ != batch.__name__ or name.startswith("_"):
            continue
        plan = plan_text(fn(static_plans, folder("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_reports_aggregate_partially_before_the_shuffle(static_plans):
    plan = plan_text(batch.chat_activity_daily(static_plans, folder("sf0.01")))
    assert plan.count("HashAggregate") >= 4
    assert "Expand" not in plan
    plan = plan_text(batch.top_chats_daily(static_plans, folder("sf0.01")))
    # The ranking window runs over per-(day, chat) counts, after the aggregation.
    assert plan.index("Window") < plan.index("HashAggregate")
