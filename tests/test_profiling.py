"""Tests for source volume anomalies and outages, which row-level checks cannot detect."""

from tallyhouse.operators.profiling import find_source_outages, check_source_volumes
from tests.support import at, event, create_df, june, values


def test_volume_check_uses_same_weekday_baseline_including_empty_days(spark):
    monday_counts_by_source = {
        "steady": (40, 44, 400, 38, 41),
        "halved": (80, 80, 80, 80, 40),
        "doubled": (40, 0, 40, 40, 80),
        "silent": (40, 40, 40, 40, 0),
        "tiny": (2, 2, 2, 2, 4),
        "young": (0, 0, 40, 40, 1),
    }
    rows = [
        event(ts=str(june(1 + 7 * week)), source_system=source)
        for source, counts in monday_counts_by_source.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    checks_df = check_source_volumes(create_df(spark, rows), through=june(29))
    assert max(values(checks_df, "ds")) == june(29)
    assert dict(
        values(checks_df.filter(checks_df.ds == june(29)), "source_system", "verdict")
    ) == {
        "steady": "usual",
        "halved": "low",
        "doubled": "high",
        "silent": "low",
        "tiny": "usual",
    }


def test_outage_must_exceed_gap_threshold_and_can_span_days(spark):
    timestamps = [
        "2026-06-01 10:30:00",
        "2026-06-01 11:30:00",
        "2026-06-01 12:30:01",
        "2026-06-03",
    ]
    outages_df = find_source_outages(
        create_df(spark, [event(ts=ts) for ts in timestamps])
    )
    assert values(outages_df, "silent_from", "silent_seconds") == [
        (at(timestamps[1]), 3601),
        (at(timestamps[2]), 127_799),
    ]
