"""Text jobs: vendor briefs, deep dives, the daily fact sheet and question snapshots.

As named jobs over a tables folder they ground the text in the business-rule
scores, the rule screen and the rule attributions; ``plans.daily`` feeds the
same operators the model outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.operators import analytics as an
from paysentry.operators import attributions as att
from paysentry.operators import briefs as br
from paysentry.operators import flags as fl
from paysentry.plans.core import context


def _inputs(spark: SparkSession, tables_dir: str):
    ctx = context(spark, tables_dir)
    scored = ctx.rule_scores
    flags = ctx.rule_flags
    counts = fl.vendor_flag_counts(ctx.t.vendor_master, flags)
    attrs = att.rule_attributions(ctx.rule_scores_full)
    return ctx, scored, flags, counts, attrs


def vendor_brief(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text line per scored vendor in each of three layouts (chat, low_risk, digest)."""
    _ctx, scored, _flags, counts, attrs = _inputs(spark, tables_dir)
    return br.vendor_briefs(scored, counts, attrs)


def vendor_deep_dive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full text profile per vendor with every statistic, all drivers and flags by type."""
    ctx, scored, _flags, counts, attrs = _inputs(spark, tables_dir)
    return br.deep_dives(scored, ctx.stats, counts, attrs, ctx.rule_worst)


def digest_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact sheet for the narrative writer; no row when no vendor is high."""
    _ctx, scored, flags, counts, attrs = _inputs(spark, tables_dir)
    sheet = br.fact_sheet(scored, flags, br.vendor_briefs(scored, counts, attrs))
    return sheet.where(F.col("n_high") > 0)


def digest_context_text(scored: DataFrame, flags: DataFrame, scored_full: DataFrame) -> str | None:
    """The fact sheet as one string (a single bounded row)."""
    counts = fl.vendor_flag_counts(scored.select("vendor_id"), flags)
    attrs = att.rule_attributions(scored_full)
    row = br.fact_sheet(scored, flags, br.vendor_briefs(scored, counts, attrs)).first()
    return row["fact_sheet"] if row else None


def portfolio_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analyst question, the grounding snapshot plus a deep dive of the vendor it names."""
    ctx, scored, flags, counts, attrs = _inputs(spark, tables_dir)
    briefs = br.vendor_briefs(scored, counts, attrs)
    dives = br.deep_dives(scored, ctx.stats, counts, attrs, ctx.rule_worst)
    mentions = an.vendor_mentions(ctx.t.chat_questions, scored)
    return br.portfolio_snapshots(ctx.t.chat_questions, mentions, scored, flags, briefs, dives)
