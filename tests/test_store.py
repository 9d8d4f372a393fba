"""Lasting tables: merges touch only their partitions, and stopped writes leave nothing wrong behind."""

import datetime as dt
import os

from lapsewatch import schemas
from lapsewatch.plans.runs import Run
from lapsewatch.session import new_run_dir

T0 = dt.datetime(2024, 6, 1, 12)
D1, D2 = dt.date(2024, 6, 1), dt.date(2024, 6, 2)


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


def test_merge_replaces_only_its_days(spark):
    table = Run.start(spark, "merge", new_run_dir(spark, "test_merge")).table("score_history")
    rows = lambda *r: spark.createDataFrame(list(r), schemas.SCORE_HISTORY)
    assert table.read().count() == 0
    table.merge(rows((D1, "a", 0.1, T0), (D1, "b", 0.2, T0), (D2, "a", 0.3, T0)))
    before = {f for f in files(table.path) if str(D1) in f}
    again = rows((D2, "a", 0.9, T0 + dt.timedelta(hours=1)), (D2, "c", 0.4, T0))
    merged = sorted(map(tuple, table.merge(again).drop("scored_at").collect()))
    assert merged == [(D1, "a", 0.1), (D1, "b", 0.2), (D2, "a", 0.9), (D2, "c", 0.4)]
    assert before and before <= files(table.path)
    # Repeating it, or an older write, changes nothing.
    table.merge(again)
    table.merge(rows((D2, "a", 0.5, T0)))
    assert sorted(map(tuple, table.read().drop("scored_at").collect())) == merged


def test_replace_and_clear_empty_the_table(spark):
    table = Run.start(spark, "replace").table("latest_predictions")
    row = lambda c: spark.createDataFrame([(c, 0.5, D1, T0)], schemas.LATEST_SCORES)
    table.replace(row("a"))
    assert [r.client_id for r in table.replace(row("b")).collect()] == ["b"]
    assert table.read().columns == schemas.LATEST_SCORES.fieldNames()
    table.clear()
    assert table.read().count() == 0


def test_a_stopped_first_write_is_an_empty_table(spark, tmp_path):
    run = Run.start(spark, "stopped", str(tmp_path))
    (tmp_path / "tables" / "score_history" / "_temporary").mkdir(parents=True)
    table = run.table("score_history")
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(D1, "a", 0.1, T0)], schemas.SCORE_HISTORY))
    assert table.read().count() == 1
