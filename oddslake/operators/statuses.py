"""Derive market status history from the poll log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.operators.keyed import summarize
from oddslake.operators.timeline import Timeline, adjacent_value, total
from oddslake.sources.tables import WRITE_ORDER

# Lifecycle stage of each status. A market can pause and resume, so "active" and "inactive" share a stage.
LIFECYCLE_STAGES = {
    "initialized": 0,
    "active": 1,
    "inactive": 1,
    "closed": 2,
    "determined": 3,
    "disputed": 4,
    "amended": 5,
    "finalized": 6,
}


def detect_status_changes(updates: DataFrame) -> DataFrame:
    """Return each market's first update and every status or result change, with its validity interval."""
    polls = updates.select(*WRITE_ORDER, "market_id", "event_ts", "status", "result")
    timeline = Timeline(polls, ["market_id"], ["event_ts", *WRITE_ORDER])
    state_sql = "struct(status, result)"
    changes = timeline.forward(polls, before=adjacent_value(state_sql)).filter(
        f"NOT before <=> {state_sql}"
    )
    numbered = timeline.backward(
        timeline.forward(changes, change_no=total("1L")),
        until_ts=adjacent_value("event_ts"),
    )
    return numbered.selectExpr(
        *("id", "market_id", "change_no", "event_ts", "until_ts", "status", "result"),
        "before.status AS previous_status",
        "before.result AS previous_result",
    )


def audit_transitions(updates: DataFrame) -> DataFrame:
    """Count status transitions and classify each as allowed (polls may skip stages), backward or unknown."""
    polls = updates.selectExpr(
        *WRITE_ORDER, "market_id", "event_ts", "status AS to_status"
    )
    timeline = Timeline(polls, ["market_id"], ["event_ts", *WRITE_ORDER])
    status_pairs = timeline.forward(
        polls.filter("to_status IS NOT NULL"), from_status=adjacent_value("to_status")
    )
    transition_counts = summarize(
        status_pairs.filter("from_status <> to_status"),
        ["from_status", "to_status"],
        transitions="count(*)",
        market_count="count(DISTINCT market_id)",
        last_ts="max(event_ts)",
    )
    stage_cases = " ".join(
        f"WHEN '{status}' THEN {stage}" for status, stage in LIFECYCLE_STAGES.items()
    )
    stage_delta = (
        f"(CASE to_status {stage_cases} END - CASE from_status {stage_cases} END)"
    )
    verdict = f"CASE WHEN {stage_delta} >= 0 THEN 'allowed' WHEN {stage_delta} < 0 THEN 'backward' ELSE 'unknown' END AS verdict"
    return transition_counts.selectExpr(
        "from_status", "to_status", verdict, "transitions", "market_count", "last_ts"
    )
