"""Plan shape: one scan, narrow parsing, no Python in the hot path, pushdown and pruning."""

from __future__ import annotations

from eventfeed.plans import feed, messages, sessions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _payload_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines()
            if "FileScan parquet" in line and "value:" in line.split("ReadSchema:")[1]]


def test_feed_scans_once_and_shuffles_only_on_record_ids(spark, odd_tables):
    plan = _plan(feed.behavior_feed(spark, odd_tables))
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    hashed = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert hashed and all("topic" in h and "partition" in h and "offset" in h for h in hashed)


def test_payload_views_shuffle_wanted_payloads_once(spark, odd_tables):
    for view, filtered in ((messages.message_values, False), (messages.app_log_messages, True), (messages.insert_messages, True)):
        plan = _plan(view(spark, odd_tables))
        lines = plan.splitlines()
        assert len(_payload_scans(plan)) == 1
        shuffles = [i for i, line in enumerate(lines) if "hashpartitioning(" in line]
        # Copies are dropped by whole rows, after the routing filter: lines further down run earlier.
        assert len(shuffles) == 1 and "value" in lines[shuffles[0]]
        assert any("Contains(" in line for line in lines[shuffles[0]:]) == filtered


def test_positions_are_broadcast(spark, small_tables):
    plan = _plan(feed.feed_from_positions(spark, small_tables))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_routing_filter_runs_before_parsing(spark, small_tables):
    plan = _plan(messages.app_log_messages(spark, small_tables))
    assert "Contains" in plan and "from_json" not in plan


def test_each_message_is_parsed_once(spark, small_tables):
    for job in (messages.nested_param_table, messages.change_row_table, messages.app_event_table):
        assert _plan(job(spark, small_tables)).count("from_json(") == 1


def test_sessions_dont_parse_the_archive_again(spark, small_tables):
    assert "from_json" not in _plan(sessions.device_sessions(spark, small_tables))
