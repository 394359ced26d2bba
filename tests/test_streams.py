"""Test streaming jobs on small inputs that can be verified by hand."""

from tallyhouse.schema import RAW_SCHEMA
from tallyhouse.streaming.alerts import RefundBursts
from tallyhouse.streaming.ledger import LiveBalances, LiveStaging
from tallyhouse.streaming.metrics import HourlyFlows, ProvisionalFlows
from tallyhouse.streaming.redeliveries import RedeliveryFilter
from tallyhouse.streaming.replay import replay
from tests.support import at, deliver, event, create_df, june, values


def refunds(*times):
    return [
        event(time, f"2026-06-01 {time}", signed="-1", event_type="refund")
        for time in times
    ]


def test_replay_preserves_arrival_order_and_batches_equal_timestamps_together(
    spark, tmp_path
):
    rows = [event(f"e{n}", loaded_at=at(f"2026-06-0{1 + n % 5}")) for n in range(50)]
    job = RedeliveryFilter(spark, str(tmp_path))
    assert replay(job, create_df(spark, rows), "loaded_at", deliveries=12).count() == 50
    batches = [
        job.emitted.read_batch(batch_id)
        for batch_id in range(job.emitted.next_number())
    ]
    assert [values(batch_df, "loaded_at") for batch_df in batches] == [
        [at(f"2026-06-0{day}")] * 10 for day in range(1, 6)
    ]


def test_late_duplicate_with_earlier_timestamp_moves_amount_and_restates_balances(
    spark, tmp_path
):
    job = LiveBalances(spark, str(tmp_path))
    deliver(
        job,
        event("a", "2026-06-02"),
        event("b", "2026-06-03"),
        event("c", seller="idle"),
    )
    deliver(job, event("a", "2026-06-01", "S2"), event("b", "2026-06-04"))
    assert values(job.result(), "seller_id", "dt", "running_balance") == [
        ("S1", june(3), 10),
        ("S2", june(1), 10),
        ("idle", june(1), 10),
    ]
    assert "idle" not in values(job.mart.written_by(1), "seller_id")


def test_deduplicated_event_can_be_superseded_repeatedly(spark, tmp_path):
    job = LiveBalances(spark, str(tmp_path))
    deliver(job, event("a", "2026-06-09", "S9"), event("a", "2026-06-04", "S4"))
    for day in (3, 5, 2):
        deliver(job, event("a", f"2026-06-0{day}", f"S{day}", signed=day))
    assert values(job.result(), "seller_id", "dt", "running_balance") == [
        ("S2", june(2), 2)
    ]


def test_provisional_flows_evict_old_state_without_losing_events(spark, tmp_path):
    job = ProvisionalFlows(spark, str(tmp_path))
    first_event = event("a", "2026-06-01")
    deliver(job, first_event)
    deliver(job, first_event | {"loaded_at": at("2026-06-02")})
    deliver(job, event("early", "2026-06-10", loaded_at=at("2026-06-09")))
    deliver(job, event("slow", "2026-06-08", loaded_at=at("2026-06-09")))
    deliver(job, first_event | {"loaded_at": at("2026-06-09")})
    assert values(job.result(), "dt", "events", "deferred_rows") == [
        (june(1), 1, 1),
        (june(8), 1, 0),
        (june(10), 1, 0),
    ]
    assert values(job.deferred.read(), "event_id") == ["a"]
    state_df = spark.read.format("statestore").load(f"{job.root}/checkpoint")
    assert values(state_df, "key.event_id") == ["early", "slow"]


def test_micro_batches_in_one_run_are_processed_separately(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = LiveStaging(spark, str(tmp_path))
    for day in (3, 3, 2, 4):
        duplicate_df = create_df(spark, [event("a", f"2026-06-0{day}")])
        duplicate_df.coalesce(1).write.parquet(input_dir, mode="append")
    job.run_available(
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    assert [job.table.written_by(batch_id).count() for batch_id in range(4)] == [
        1,
        0,
        1,
        0,
    ]
    assert values(job.result(), "event_ts") == [at("2026-06-02")]


def test_live_staging_stays_correct_across_compactions(spark, tmp_path):
    job = LiveStaging(spark, str(tmp_path))
    job.table.max_layers = 2
    for day in (4, 3, 2):
        deliver(job, event("a", f"2026-06-0{day}"), event(f"b{day}", "2026-06-09"))
    assert values(job.result(), "event_id") == ["a", "b2", "b3", "b4"]
    assert min(values(job.result(), "event_ts")) == at("2026-06-02")


def test_balance_carries_forward_over_days_not_read_by_batch(spark, tmp_path):
    job = LiveBalances(spark, str(tmp_path))
    deliver(job, event("a", "2026-06-01"), event("b", "2026-06-05", signed="1"))
    deliver(job, event("c", "2026-06-09", signed="100"))
    deliver(
        job, event("d", "2026-06-03", signed="-2"), event("e", "2026-06-07", signed="2")
    )
    balances = [balance for _, balance in values(job.result(), "dt", "running_balance")]
    assert balances == [10, 8, 9, 11, 111]
    assert values(job.mart.written_by(2), "dt") == [june(3), june(5), june(7)]


def test_late_refund_merges_two_bursts(spark, tmp_path):
    job = RefundBursts(spark, str(tmp_path))
    deliver(job, *refunds("09:00", "09:10", "09:20", "10:20", "10:21", "10:22"))
    assert values(job.result(), "refunds") == [3, 3]
    deliver(job, *refunds("09:50", "09:00"))
    assert values(job.result(), "first_ts", "refunded") == [(at("2026-06-01 09:00"), 7)]


def test_burst_superseded_by_merge_does_not_reappear(spark, tmp_path):
    job = RefundBursts(spark, str(tmp_path))
    for times in (["01:00", "10:00"], ["09:30"], ["10:30", "23:00"]):
        deliver(job, *refunds(*times))
    assert values(job.result(), "first_ts", "refunds") == [(at("2026-06-01 09:30"), 3)]
    assert values(job.runs.read(), "refunds") == [1, 1, 3]


def test_event_ids_are_evicted_from_state_after_ttl(spark, tmp_path):
    job = RedeliveryFilter(spark, str(tmp_path))
    deliver(job, event("a", "2026-06-01 00:00"), event("b", "2026-06-01 12:00"))
    deliver(job, event("a", "2026-06-02 00:00"), event("c", "2026-06-02 01:00"))
    assert values(job.memory.read(), "event_id") == ["b", "c"]
    assert values(job.result(), "event_id") == ["a", "b", "c"]


def test_late_events_are_quarantined_with_date_to_reload(spark, tmp_path):
    job = HourlyFlows(spark, str(tmp_path))
    deliver(job, event("prompt"), event("late", loaded_at=at("2026-06-02 10:00:01")))
    assert values(job.late_events.read(), "event_id", "dt") == [("late", june(1))]
    assert values(job.result(), "on_time_events", "late_events", "inflow") == [
        (1, 1, 10)
    ]
