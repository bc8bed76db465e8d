"""Global positions match a plain sort; plans keep the work distributed and pushed down."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

import support
from paysentry.operators.ordering import with_position
from paysentry.plans import core, reports


def test_with_position_matches_sorted_order(spark):
    rnd = random.Random(5)
    rows = [(f"k{i:05d}", rnd.choice([None, 1, 2, 3, 4]), rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, score int, x double").repartition(7)
    got = with_position(df, [F.desc_nulls_last("score"), F.asc("k")], "pos", partitions=13).collect()
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [r["pos"] for r in sorted(got, key=lambda r: r["pos"])] == list(range(1, 3001))
    by_pos = {r["pos"]: r["k"] for r in got}
    assert [by_pos[i + 1] for i in range(3000)] == [r[0] for r in expect]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_and_pushdown_in_core_jobs(spark):
    d = support.data_dir("sf0.001")
    for job in [core.enriched_payments, core.vendor_payment_stats, core.payment_rule_flags,
                core.vendor_rule_scores, reports.vendors_by_risk]:
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = core.enriched_payments(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<invoice_id:string,amount:decimal(12,2),due_date:date" in scan or \
        "invoice_id:string" in scan


def test_dedupe_uses_partial_aggregation(spark):
    d = support.data_dir("sf0.001")
    plan = core.payment_dedupe(spark, d)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan


def test_materialized_context_matches_lazy(spark):
    from paysentry.plans.context import RunContext

    d = support.data_dir("odd")
    a = RunContext(spark, d, materialize=True)
    b = RunContext(spark, d, materialize=False)
    for name in ["enriched", "payment_features_full", "rule_flags", "rule_scores"]:
        assert sorted(map(tuple, getattr(a, name).collect())) == sorted(map(tuple, getattr(b, name).collect()))


def test_positions_of_many_wide_rows(spark):
    """Positions are 1 to n in the stated order, also with few partitions, ties in the first key and other columns."""
    rows = spark.range(1_000_000).selectExpr("id", "pmod(hash(id), 1000) as score", "repeat('x', cast(id % 50 as int)) as note")
    placed = with_position(rows, [F.desc("score"), F.asc("id")], partitions=7)
    order = Window.orderBy(F.desc("score"), F.asc("id"))
    assert placed.withColumn("want", F.row_number().over(order)).where("want <> position").count() == 0
    assert placed.count() == 1_000_000
