"""Physical plan properties that keep the jobs scalable."""

from __future__ import annotations

import contextlib
import io

import pytest

from tidemark.plans import activity, keyed, retail


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def plan_text(df) -> str:
    """The physical plan as printed by explain()."""
    return _explain(df, "simple")


def optimized(df) -> str:
    """The optimized logical plan section of explain(extended)."""
    text = _explain(df, "extended")
    start = text.index("== Optimized Logical Plan ==")
    return text[start:text.index("== Physical Plan ==")]


JVM_ONLY = [
    retail.product_revenue_report,
    retail.fold_sum_by_key,
    retail.customer_txn_stats,
    keyed.group_by_key,
    keyed.product_by_key,
    activity.allowlisted_leaderboard,
    activity.leaderboard_by_event_type,
    activity.commit_counts_by_author,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_event_type_filter_and_nested_column_reach_the_scan(spark, sf0001):
    df = activity.count_by_nested_field(spark, sf0001)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,PushEvent)]" in text
    assert "ReadSchema: struct<id:string,type:string,actor:struct<login:string>>" in text


def test_top_k_does_not_sort_globally(spark, sf0001):
    text = plan_text(activity.top_n(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_group_top_k_limits_before_shuffle(spark, sf0001):
    text = plan_text(activity.leaderboard_by_event_type(spark, sf0001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_revenue_is_aggregated_before_the_join(spark, sf0001):
    plan = optimized(retail.join_revenue_products(spark, sf0001))
    join_at = plan.index("Join Inner")
    assert "Aggregate [product_id" in plan[join_at:]


def test_positions_avoid_a_single_partition_window(spark, sf0001):
    """Only the per-partition row counts (one row per partition) meet in one
    partition, to compute offsets; the rows themselves never do."""
    lines = plan_text(activity.sort_by_count_desc(spark, sf0001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    for i in singles:
        assert "HashAggregate(keys=[_pid" in lines[i + 1]


def test_allowlist_semi_join_broadcasts(spark, sf0001):
    text = plan_text(activity.allowlisted_leaderboard(spark, sf0001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
