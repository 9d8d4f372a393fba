"""Physical plan shape: pruning, pushdown and JVM-only evaluation."""

import contextlib
import io

import pytest

from lapsewatch.plans import lookups, scores, sessions, snapshots


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_session_rollup_prunes_hits_and_pushes_shards(spark, sf001):
    text = plan(sessions.training_client_features(spark, sf001))
    assert "hits:array<struct<page:struct<hostname:string>>>" in text
    assert "pagePath" not in text and "browser" not in text
    assert "GreaterThanOrEqual(date,20240302)" in text and "LessThanOrEqual(date,20240430)" in text
    assert "ObjectHashAggregate" in text or "HashAggregate" in text


def test_consolidation_reads_only_used_columns(spark, sf001):
    text = plan(snapshots.consolidate_training_snapshots(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("session_dates" not in line for line in scan)


@pytest.mark.parametrize("build", [
    sessions.client_totals, sessions.daily_host_traffic, sessions.approx_daily_active_clients,
    snapshots.consolidate_training_snapshots, scores.risk_transitions, scores.predictions_pages,
    lookups.validate_requests, lookups.lookup_predictions,
])
def test_no_python_evaluation(spark, sf001, build):
    text = plan(build(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("build", [scores.client_score_timeline, scores.risk_transitions])
def test_client_windows_see_deduplicated_rows(spark, sf001, build):
    """Reruns are reduced (with a map-side partial step) before the per-client window."""
    text = plan(build(spark, sf001))
    exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert exchanges[0].startswith("Arguments: hashpartitioning(prediction_date")
    assert exchanges[1].startswith("Arguments: hashpartitioning(client_id")
    assert "partial_max_by" in text
