import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when
from pyspark.sql.types import BooleanType, DateType, LongType

from tallyhouse.schema import build_schema
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.sources.tables import (
    DELETED,
    AppendTable,
    KeyedTable,
    PartitionedTable,
    SnapshotTable,
)
from tests.support import create_df, june, values

SCHEMA = build_schema(day=DateType(), n=LongType())


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(
        spark, [{"day": june(day), "n": n} for day, n in pairs], SCHEMA
    )


def fail_on_negative_values(df):
    return df.withColumn(
        "n", when(col("n") < 0, raise_error("stop")).otherwise(col("n"))
    )


def test_partitions_are_replaced_and_cleared_individually(
    spark, tmp_path, rows, settings
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = PartitionedTable(spark, str(tmp_path / "t"), SCHEMA, "day")
    assert table.read().isEmpty()
    table.overwrite(rows((9, 9)))
    table.overwrite(rows((1, 1), (2, 2), (3, 3)))
    table.replace_partitions(rows((2, 20)), clear=[june(3), june(4)])
    assert values(table.read(), "n") == [1, 20]
    assert values(table.read_partitions([june(2), june(3), june(8)]), "n") == [20]


@pytest.mark.parametrize(
    "kind, write",
    [(SnapshotTable, "publish"), (AppendTable, "append"), (KeyedTable, "upsert")],
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, rows, kind, write):
    table = kind(
        spark, str(tmp_path), SCHEMA, **({"key": ["day"]} if kind is KeyedTable else {})
    )
    getattr(table, write)(rows((1, 1)))
    with pytest.raises(PySparkException, match="stop"):
        getattr(table, write)(
            fail_on_negative_values(rows((2, 2), (3, -3)).repartition(2))
        )
    rows((4, 4)).write.parquet(str(tmp_path / "commit=1"), mode="append")
    assert values(table.read(), "n") == [1]

    getattr(table, write)(rows((5, 5)))
    assert values(table.read(), "n") == ([5] if kind is SnapshotTable else [1, 5])


def test_append_skips_repeated_batch_and_rejects_older_batch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id in (0, 1, 1):
        table.append(rows((1, batch_id)), batch_id)
    assert values(table.read(), "n") == [0, 1]
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(rows((1, 0)), 0)


def test_partial_snapshots_keep_earlier_partitions(spark, tmp_path, rows):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA, "day")
    table.publish(rows((1, 1), (2, 2), (3, 3), (4, 4)))
    first_snapshot_df = table.read()
    table.publish(rows((3, 30)), since=june(3))
    assert values(table.read(), "n") == [1, 2, 30]
    table.publish(rows((2, 200), (4, 400)), since=june(2))
    table.publish(rows(), since=june(4))
    assert values(table.read(), "n") == [1, 200]
    assert values(first_snapshot_df, "n") == [1, 2, 3, 4]
    assert table.superseded() == [f"{tmp_path}/commit=1"]


@pytest.mark.parametrize("bucketed", [False, True])
def test_keyed_table_matches_reference_dict_across_compactions(
    spark, tmp_path, rows, bucketed
):
    rng, expected, history = random.Random(4), {}, []
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, key=["day"], bucketed=bucketed, max_layers=3
    )
    keys = [june(9) if bucketed else None, *map(june, range(1, 6))]
    for batch_id in range(8):
        days = rng.sample(keys, 3)
        changes = [
            {"day": day, "n": batch_id, DELETED: rng.random() < 0.3} for day in days
        ]
        table.upsert(
            create_df(spark, changes, build_schema(SCHEMA, **{DELETED: BooleanType()})),
            batch_id,
        )
        history.append(dict(expected))
        expected |= {
            change["day"]: None if change[DELETED] else batch_id for change in changes
        }
        expected = {day: n for day, n in expected.items() if n is not None}
        assert dict(values(table.read(), "day", "n")) == expected
        assert table.read().count() == len(expected)

    assert dict(values(table.read(before=5), "day", "n")) == history[5]
    matches = dict(
        values(table.lookup(rows((1, 0), (2, 0), (2, 0)).select("day")), "day", "n")
    )
    assert matches == {
        day: n for day, n in expected.items() if day in (june(1), june(2))
    }

    active_files = {*table.read().inputFiles(), *table.read(before=7).inputFiles()}
    superseded_dirs = table.superseded()
    assert len(superseded_dirs) >= 4
    assert not any(
        f"{folder}/" in path for folder in superseded_dirs for path in active_files
    )


def test_small_deletes_persist_without_rewriting_large_table(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), build_schema(n=LongType()), key=["n"], max_layers=3
    )
    table.upsert(spark.range(50_000).toDF("n"))
    base_files = set(table.read().inputFiles())
    for n in range(6):
        table.upsert(
            spark.range(n, n + 1, numPartitions=1)
            .toDF("n")
            .withColumn(DELETED, lit(True))
        )
    assert base_files < set(table.read().inputFiles())
    assert tuple(table.read().agg(F.min("n"), count("*")).first()) == (6, 49_994)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark, rows):
    unscoped_df = materialize(rows((1, 1)), "outside")
    with scratch_scope(spark):
        scope_dir = Path(scratch_path(spark, "inside").removeprefix("file:")).parent
        materialize(rows((2, 2)), "inside")
        assert any(scope_dir.iterdir())
    assert not scope_dir.exists()
    assert values(unscoped_df, "n") == [1]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scope_dir.is_relative_to(checkpoint_dir.removeprefix("file:"))
