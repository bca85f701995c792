"""The event store: invented events with copies and faults, and empty tables."""

import pytest

from trigscope.plans import store

SCHEMA = "run int, luminosityBlock int, event long, dataset string, L1_a boolean, score float, L1Jet_pt array<float>, L1Jet_eta array<float>, L1Mu_pt array<float>"


def test_every_row_is_stored_set_aside_or_a_copy(spark, tmp_path):
    good = [(1, b, b, "02024", None, float("nan"), [3.0, 1.0, 2.0], [0.0, float("nan"), 1.0], []) for b in (1, 2, 3, 7, 9, 10)]
    uneven = (1, 4, 40, "02024", True, 1.0, [1.0], [], [])
    with_null = (1, 7, 70, "02024", True, 1.0, [1.0], [None], [])
    only_faulty = (2, 5, 50, "02024", True, 1.0, [], [], [None])
    rows = good + [good[0]] * 3 + [uneven, uneven, with_null, only_faulty]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "scouting_events.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "l1nano_events.parquet"))
    out, account = store.save_event_store(spark, str(tmp_path))
    found = {(r.source, r.dataset, r.run): (r.n_rows, r.n_copies, r.n_faulty, r.n_stored, [tuple(b) for b in r.blocks]) for r in account.collect()}
    assert found == {("scouting", "02024", 1): (12, 4, 2, 6, [(1, 3), (7, 7), (9, 10)]), ("scouting", "02024", 2): (1, 0, 1, 0, [])}
    kept = store.stored_events(spark, out, "scouting").where("dataset = '02024'").collect()
    assert sorted(r.event for r in kept) == [1, 2, 3, 7, 9, 10] and all(r.L1Jet_pt == [3.0, 1.0, 2.0] for r in kept)
    faults = {r.event: r.fault for r in store.quarantined_events(spark, out, "scouting").collect()}
    assert faults == {40: store.UNEVEN, 70: store.NULLS, 50: store.NULLS}


@pytest.mark.parametrize("classes", [1, 1 << 20])
def test_rows_with_one_key_are_copies_only_if_all_else_is_equal(spark, tmp_path, monkeypatch, classes):
    monkeypatch.setattr(store, "KEY_CLASSES", classes)
    row = (1, 1, 1, "a", True, 1.0, [1.0], [0.0], [2.0])
    other = (*row[:5], None, [1.0], [float("nan")], [2.0])
    unnamed = (None, None, None, "a", None, None, None, [], [])
    uneven = (1, 1, 1, "a", True, 1.0, [1.0], [], [2.0])
    once = (1, 2, 2, "b", True, 1.0, [1.0], [0.0], [2.0])
    rows = [row, other, row, other, other, unnamed, (*unnamed[:3], "b", *unnamed[4:]), unnamed, uneven, once]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "scouting_events.parquet"))
    spark.createDataFrame([once], SCHEMA).write.parquet(str(tmp_path / "l1nano_events.parquet"))
    out, account = store.save_event_store(spark, str(tmp_path))
    found = {(r.source, r.dataset, r.run): (r.n_rows, r.n_copies, r.n_faulty, r.n_stored) for r in account.collect()}
    assert found == {("scouting", "a", 1): (6, 3, 1, 2), ("scouting", "a", None): (2, 1, 0, 1), ("scouting", "b", None): (1, 0, 0, 1),
                     ("scouting", "b", 1): (1, 0, 0, 1), ("l1nano", "b", 1): (1, 0, 0, 1)}
    kept = store.stored_events(spark, out, "scouting").collect()
    assert sorted((r.event or 0, r.score or 0, r.n_rows) for r in kept) == [(0, 0, 1), (0, 0, 2), (1, 0, 3), (1, 1.0, 2), (2, 1.0, 1)]


def test_only_rows_whose_key_may_come_again_are_shuffled_whole(spark):
    plan = store.without_copies(spark.createDataFrame([], SCHEMA))._jdf.queryExecution().executedPlan().toString()
    once, _, again = plan.partition("HashAggregate(keys=[run")
    assert "LeftAnti" in once and "LeftSemi" in again
    assert "Exchange hashpartitioning(run" not in once and again.count("Exchange hashpartitioning(run") == 1


def test_the_account_shuffles_blocks_places_and_runs_once_each(spark):
    events = spark.createDataFrame([], "dataset string, run int, luminosityBlock int, n_rows long, faulty boolean")
    plan = store.account(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
