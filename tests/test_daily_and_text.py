"""The daily run end to end, text briefs, the digest append and the CSV round trip."""

from __future__ import annotations

import json

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

import support
from cleaning import clean_copy
from paysentry.plans import briefs, core, reports
from paysentry.sources.tables import Tables


@pytest.fixture(scope="module")
def clean_dir(spark):
    folder = tempfile.mkdtemp(prefix="run-clean-")
    clean_copy(spark, support.data_dir("sf0.01"), folder)
    return folder


def test_digest_append_takes_next_id(spark, clean_dir):
    log_path = tempfile.mkdtemp(prefix="run-log-") + "/digest_log"
    Tables(spark, clean_dir).digest_log.write.parquet(log_path)
    before = spark.read.parquet(log_path).agg(F.max("id"), F.count("*")).first()
    out = reports.daily_digest(spark, clean_dir, narrative="made-up narrative for the test",
                               log_path=log_path)
    after = out.agg(F.max("id"), F.count("*")).first()
    has_high = reports.context(spark, clean_dir).rule_scores.where("risk_label = 'high'").count() > 0
    if has_high:
        assert after[0] == before[0] + 1 and after[1] == before[1] + 1
        row = out.where(F.col("id") == after[0]).first()
        assert row["narrative"] == "made-up narrative for the test"
    else:
        assert after == before


def test_text_jobs(spark):
    d = support.data_dir("sf0.01")
    scored = core.vendor_rule_scores(spark, d)
    lines = briefs.vendor_brief(spark, d).collect()
    assert {r["layout"] for r in lines} == {"fields", "table", "json"}
    assert all(json.loads(r["brief"])["risk_label"] == r["risk_label"] for r in lines if r["layout"] == "json")
    labels = {r["risk_label"]: r["count"] for r in scored.groupBy("risk_label").count().collect()}
    sheet = briefs.digest_context(spark, d).collect()
    facts = json.loads(sheet[0]["fact_sheet"])
    assert len(sheet) == 1 and facts["vendors_by_label"] == {k or "none": v for k, v in labels.items()}
    assert facts["flagged_payments"] == sum(facts["flags_by_type"].values())
    assert len(facts["riskiest_vendors"]) == min(5, labels["high"])
    snapshot = briefs.portfolio_snapshot(spark, d).collect()
    asked = {r["question_id"]: r for r in snapshot if r["question_id"] is not None}
    assert len(asked) == Tables(spark, d).chat_questions.count()
    named = [r for r in asked.values() if r["vendor_id"] is not None]
    assert named and all(json.loads(r["text"])["vendor_id"] == r["vendor_id"] for r in named)
