"""Build collector runs from their start and stop records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from oddslake.functions.times import micros_between
from oddslake.operators.keyed import union_by_name, summarize
from oddslake.operators.requests import deduplicate_requests
from oddslake.operators.timeline import Timeline, adjacent_value

_RUN_DETAIL_COLUMNS = ("env", "version", "host", "pid")


def build_runs(run_records: DataFrame) -> DataFrame:
    """Return one row per started run, using its earliest start and latest stop.

    `end_ts` is null until the run stops cleanly.
    """
    nulls_last = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in _RUN_DETAIL_COLUMNS
    )
    run_bounds = summarize(
        run_records,
        ["run_id"],
        start=f"min(struct(ts, {nulls_last})) FILTER (WHERE kind = 'start')",
        end_ts="max(ts) FILTER (WHERE kind = 'stop')",
    )
    return run_bounds.filter("start IS NOT NULL").selectExpr(
        "run_id",
        "start.ts AS start_ts",
        "end_ts",
        *(f"start.{column}" for column in _RUN_DETAIL_COLUMNS),
    )


def build_run_ledger(
    run_records: DataFrame, request_records: DataFrame, frames: DataFrame
) -> DataFrame:
    """Return each run with its counts of requests made and frames received."""
    request_counts = summarize(
        deduplicate_requests(request_records, "run_id"), ["run_id"], requests="count(*)"
    )
    frame_counts = summarize(frames, ["run_id"], frames="count(*)")
    ledger = (
        build_runs(run_records)
        .join(request_counts, "run_id", "left")
        .join(frame_counts, "run_id", "left")
    )
    return ledger.fillna(0, ["requests", "frames"])


def compute_downtime(
    run_records: DataFrame, request_records: DataFrame, frames: DataFrame
) -> DataFrame:
    """Compute the downtime between each run and the next run on the same host.

    For a crashed run, downtime starts at its last recorded activity.
    """
    runs_with_host = build_runs(run_records).filter("host IS NOT NULL")
    starts = run_records.filter("kind = 'start'").selectExpr(
        "host", "ts AS start_ts", "run_id"
    )
    with_next_run = Timeline(starts, ["host"], ["start_ts", "run_id"]).backward(
        runs_with_host,
        next_run_id=adjacent_value("run_id"),
        down_to=adjacent_value("start_ts"),
    )
    activity = union_by_name(
        [
            request_records.select("run_id", "ts"),
            frames.selectExpr("run_id", "received_ts AS ts"),
        ]
    )
    last_activity = summarize(activity, ["run_id"], last_sign="max(ts)")
    downtime = (
        with_next_run.filter("next_run_id IS NOT NULL")
        .join(last_activity, "run_id", "left")
        .selectExpr(
            "run_id",
            "host",
            "next_run_id",
            "end_ts IS NOT NULL AS clean_stop",
            "coalesce(end_ts, greatest(start_ts, last_sign)) AS down_from",
            "down_to",
        )
    )
    return downtime.selectExpr(
        "*", f"greatest({micros_between('down_from', 'down_to')}, 0) AS down_us"
    )
