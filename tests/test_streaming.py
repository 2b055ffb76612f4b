"""Test that streaming matches batch output across micro-batches, restarts, failures and replays."""

import random
from pathlib import Path

import pytest

from tests.awkward_shop import EdgeCaseDataGenerator
from tests.helpers import (
    append_input_file,
    assert_matches_sql,
    assert_same_rows,
    purchase_hit,
    session,
)
from visitloom import plans
from visitloom.features.sessions import sales_sessions, with_purchase_label
from visitloom.functions.sessions import session_day
from visitloom.models.predictor import Predictor
from visitloom.plans.equivalents import load_equivalent_sql
from visitloom.runtime import create_local_dataframe
from visitloom.sources.tables import read_sessions
from visitloom.streaming.tables import CompactingTable, UpsertTable


def delete_last_commit(workspace):
    """Simulate a crash after a micro-batch is written but before it is committed."""
    (commits_dir,) = Path(workspace.root).glob("progress/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


@pytest.mark.parametrize(
    "job",
    [
        plans.stream_daily_traffic,
        plans.stream_churn_upsert,
        plans.stream_interaction_upsert,
        plans.stream_export_ingest,
    ],
)
def test_stream_matches_batch_result_after_restart_and_replay(
    spark, tmp_path, workspace, job
):
    generator = EdgeCaseDataGenerator(seed=11)
    for _ in range(2):
        for _ in range(2):
            sessions = generator.sessions(60)
            append_input_file(tmp_path, "web_sessions", sessions)
            append_input_file(
                tmp_path, "session_exports", list(map(generator.export, sessions))
            )
        result_df = job(spark, str(tmp_path), files_per_batch=1, workspace=workspace)
        assert_matches_sql(result_df, str(tmp_path), load_equivalent_sql(job))
        delete_last_commit(workspace)


def test_interaction_is_removed_on_return_and_restored_on_repurchase(
    spark, tmp_path, workspace
):
    for quantity, expected in [(2, [2]), (-3, []), (2, [1])]:
        order = session(hits=[purchase_hit(("P", quantity))])
        data_dir = append_input_file(tmp_path, "web_sessions", [order])
        rows = plans.stream_interaction_upsert(
            spark, data_dir, workspace=workspace
        ).collect()
        assert [row.interaction_count for row in rows] == expected


def test_new_sessions_are_scored_exactly_once_without_retraining(
    spark, tmp_path, workspace
):
    data_dir = append_input_file(
        tmp_path, "web_sessions", EdgeCaseDataGenerator().sessions(300)
    )
    first_run = plans.stream_purchase_scoring(
        spark, data_dir, workspace=workspace
    ).toPandas()
    train = first_run[first_run.date.astype(str).between("2016-08-01", "2017-07-31")]
    assert train.probability.mean() == pytest.approx(
        train.made_purchase.mean(), abs=0.005
    )

    delete_last_commit(workspace)
    append_input_file(
        tmp_path, "web_sessions", [session(source="never seen", transactions=1)] * 50
    )
    scored_df = plans.stream_purchase_scoring(spark, data_dir, workspace=workspace)
    model = Predictor.load(spark, workspace.model_path("purchase_logistic_regression"))
    df = with_purchase_label(
        sales_sessions(read_sessions(spark, data_dir), keep=[session_day()])
    )
    assert_same_rows(
        scored_df.collect(), model.classify(df).select(scored_df.columns).collect()
    )
    assert set(first_run.probability) < {row.probability for row in scored_df.collect()}


def test_upsert_table_keeps_latest_value_per_key_across_snapshots_and_replays(
    spark, tmp_path
):
    schema, rng, expected = "value int, key string", random.Random(2), {}
    empty_df = create_local_dataframe(spark, [], schema)
    table = UpsertTable(
        spark, str(tmp_path), empty_df.schema, ["key"], batches_per_snapshot=3
    )
    assert table.read().isEmpty()
    for batch_id in range(8):
        changes = {
            key: rng.choice([None, batch_id]) for key in rng.sample([*"abcd", None], 2)
        }
        expected |= changes
        for _ in range(2):
            table.upsert(
                create_local_dataframe(
                    spark, [(v, k) for k, v in changes.items()], schema
                ),
                batch_id,
            )
        assert_same_rows(table.read().collect(), [(v, k) for k, v in expected.items()])
    assert len(list(tmp_path.glob("snapshots/batch=*"))) == 2


def test_compaction_handles_replayed_batches_and_interrupted_merge(spark, tmp_path):
    table = CompactingTable(
        spark, str(tmp_path), spark.range(0).schema, folders_per_merge=2
    )
    assert table.read().isEmpty()
    spark.range(-5, 0).write.parquet(str(tmp_path / "_merged/1/batch=3"))
    for batch_id in range(7):
        for _ in range(2):
            table.append(
                spark.range(3 * batch_id, 3 * batch_id + 3, numPartitions=1), batch_id
            )
        df = table.read()
        assert sorted(row.id for row in df.collect()) == list(range(3 * batch_id + 3))
        assert (
            len({Path(file).parent for file in df.inputFiles()})
            == (batch_id + 1).bit_count()
        )


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    df = create_local_dataframe(spark, [("a", 1)], "key string, value int")
    table = UpsertTable(spark, str(tmp_path), df.schema, ["key"])
    df.replace("a", "torn").write.parquet(str(tmp_path / "changes/batch=0"))
    assert table.read().isEmpty()
    table.upsert(df, 0)
    assert table.read().collect() == [("a", 1)]


def test_missing_source_table_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="web_sessions"):
        plans.stream_daily_traffic(spark, str(tmp_path))
