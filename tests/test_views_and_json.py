"""SQL views over the derived frames, and attributions through JSON and back."""

from __future__ import annotations

import support
from paysentry.plans.context import RunContext


def test_views_answer_sql(spark):
    ctx = RunContext(spark, support.data_dir("sf0.001"))
    names = ctx.register_views("t_")
    assert "t_enriched_payments" in names
    got = spark.sql("SELECT risk_label, COUNT(*) AS n FROM t_vendor_rule_scores GROUP BY risk_label").collect()
    expect = ctx.rule_scores.groupBy("risk_label").count().collect()
    assert sorted((r[0] or "", r[1]) for r in got) == sorted((r[0] or "", r[1]) for r in expect)
