"""Properties of the physical and optimized plans that the operators are designed for."""

import pytest

from tickflow.plans import queries as q


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [q.decode_tick_records, q.bronze_scan,
     q.tick_message_roundtrip],
)
def test_each_json_value_is_parsed_once(spark, sf001, query):
    assert optimized(query(spark, sf001)).count("from_json") == 1


def test_only_used_columns_are_read(spark, sf001):
    plan = physical(q.latest_time_per_symbol(spark, sf001))
    assert "ReadSchema: struct<symbol:string,timestamp:bigint>" in plan


def test_per_symbol_maxima_are_broadcast(spark, sf001):
    df = q.ticks_at_latest_time(spark, sf001)
    df.collect()
    assert "BroadcastHashJoin" in physical(df)


def test_same_second_ticks_aggregates_before_each_shuffle(spark, sf001):
    plan = physical(q.same_second_ticks(spark, sf001))
    assert "partial_count" in plan
    assert "Exchange hashpartitioning(symbol" in plan and "REPARTITION" not in plan
