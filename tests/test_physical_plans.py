"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest

from seriescast.operators import payouts, serving
from seriescast.plans import datasets, evaluation, history
from seriescast.sources.inputs import InputTables
from seriescast.sources.tables import Workspace
from tests.support.tables import settings


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to mimic large inputs."""

    def explain(job, **kwargs):
        with settings(
            spark, autoBroadcastJoinThreshold="-1", maxMetadataStringLength="1000"
        ):
            job(spark, awkward_dir, **kwargs).explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    return re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\), [A-Z]", re.sub(r"#\d+L?", "", plan)
    )


def test_bars_are_deduplicated_by_day_before_shuffle_by_ticker(plan_of):
    plan = plan_of(datasets.scaled_features)
    assert (
        get_shuffle_keys(plan) == ["ticker", "ticker, bar_date"]
        and "partial_max_by" in plan
    )


def test_features_use_single_sort_and_column_pruning(plan_of):
    plan = plan_of(datasets.scaled_features)
    assert (plan.count("Sort ["), plan.count("Window [")) == (1, 4)
    assert (
        "struct<ticker:string,bar_date:date,close_px:double,volume:bigint,fetched_at:timestamp>"
        in plan
    )


def test_restate_closes_uses_single_scan_and_no_join(plan_of):
    plan = plan_of(
        lambda spark, data_dir: payouts.restate_closes(
            InputTables(spark, data_dir)["daily_bars"]
        )
    )
    assert get_shuffle_keys(plan) == [
        "ticker",
        "ticker, bar_date",
        "ticker, fetched_at",
        "ticker, bar_date, fetched_at",
    ]
    assert plan.count("FileScan") == 1 and "Join" not in plan and "volume" not in plan


def test_ticker_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(ticker,LONG)" in plan_of(history.price_history, ticker="LONG")


def test_weights_are_validated_only_for_served_runs(plan_of):
    plan = plan_of(
        lambda spark, data_dir: serving.get_serving_networks(
            InputTables(spark, data_dir)
        )
    )
    after_semi_join, before_semi_join = plan.split("LeftSemi")
    assert "forall" in after_semi_join and "forall" not in before_semi_join


def test_ticker_semi_join_runs_before_version_deduplication(spark, plan_of):
    table = Workspace(spark).table("served_runs")
    df = spark.createDataFrame([("A", "1")], "ticker string, x string")
    for _ in range(2):
        table.upsert(df)
    after_semi_join, before_semi_join = plan_of(
        lambda *_: table.read(matching=df.select("ticker"))
    ).split("LeftSemi")
    assert "max_by" in after_semi_join and "max_by" not in before_semi_join


@pytest.mark.parametrize(
    "job",
    [
        evaluation.batch_losses,
        evaluation.forecast_backtest,
        evaluation.feature_reliance,
    ],
)
def test_inference_runs_once_and_is_partially_aggregated_before_shuffle(plan_of, job):
    after_udf, *before_udf = plan_of(job).split("ArrowEvalPython")
    assert len(before_udf) == 1 and "Exchange" not in after_udf.split("partial_")[-1]
    assert not re.search("Broadcast|Cartesian|BatchEvalPython", before_udf[0])
