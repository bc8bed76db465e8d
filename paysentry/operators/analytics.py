"""Vendor analytics: approximate aggregates, month-end rule backfill, name mentions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import Window

from paysentry.functions.columns import (dispute_points, lateness_points,
                                         recency_points, round_ratio,
                                         rule_label, tier_points)


def approx_distinct_invoices(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vendor: exact payment count and a HyperLogLog++ estimate of distinct invoices."""
    return (current.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(F.count(F.lit(1)).alias("n_payments"),
                 F.approx_count_distinct("invoice_id", rsd).alias("invoices_est")))


def approx_amount_quantiles(current: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per vendor: approximate 50th, 90th and 99th percentile payment amounts.

    ``percentile_approx`` keeps a bounded sketch per vendor and merges
    sketches map-side, so a vendor with a very large share of payments
    costs one small sketch per partition. Rank error is at most
    n / accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    g = (current.where(F.col("vendor_id").isNotNull() & F.col("amount").isNotNull())
         .groupBy("vendor_id").agg(F.count("amount").alias("n_payments"), q.alias("_q")))
    return g.select("vendor_id", "n_payments",
                    *[F.col("_q")[i].cast(DecimalType(12, 2)).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    out = []
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            break
        out.append(end)
        y, m = nxt.year, nxt.month
    return out


FIRST_MONTH, LAST_MONTH = dt.date(2022, 1, 31), dt.date(2024, 9, 30)


def monthly_statistics(enriched: DataFrame, purchase_orders: DataFrame, vendor_master: DataFrame,
                       vendor_history: DataFrame | None = None, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Each paid vendor's profile and rule points as of every month end, from what was dated by then.

    The facts are aggregated once per (vendor, month) and turned into running
    totals over a vendor x month grid, instead of re-aggregating the whole
    history for every month: work grows with the data plus vendors x
    months, not with data x months.

    Credit tier and category are those of the master, or of the latest entry
    of ``vendor_history`` that held at the month end. Entries are reduced to
    one per vendor and month before they meet the grid, on which the last one
    carries on; of entries valid from one day the larger entry_id counts, and
    entries without a first day don't.
    """
    spark = enriched.sparkSession
    ends = month_ends(first, last)
    months = spark.createDataFrame([(m,) for m in ends], "as_of date")

    def bucket(d):
        return F.greatest(F.last_day(d), F.lit(ends[0]))

    amount = F.col("amount")
    pays = (enriched.where(F.col("payment_date").isNotNull() & (F.col("payment_date") <= F.lit(ends[-1])))
            .groupBy("vendor_id", bucket(F.col("payment_date")).alias("as_of"))
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("days_late").alias("_ls"),
                 F.count("days_late").alias("_ln"),
                 F.count_if(F.coalesce(F.col("is_disputed"), F.lit(False))).alias("_dis"),
                 F.max("payment_date").alias("_last"), F.count(amount).alias("_an"), F.sum(amount).alias("_as"),
                 F.sum(amount * amount).alias("_aq"), F.min(amount).alias("_low"), F.max(amount).alias("_high")))
    vm = vendor_master.select("vendor_id", F.struct("credit_tier", "category").alias("master"))
    pays = pays.join(vm.select("vendor_id"), "vendor_id", "left_semi")
    vendors = pays.select("vendor_id").distinct()
    grid = vendors.crossJoin(F.broadcast(months))
    pos = (purchase_orders.where(F.col("vendor_id").isNotNull() & F.col("po_date").isNotNull()
                                 & (F.col("po_date") <= F.lit(ends[-1])))
           .groupBy("vendor_id", bucket(F.col("po_date")).alias("as_of")).agg(F.count(F.lit(1)).alias("_po")))
    j = grid.join(pays, ["vendor_id", "as_of"], "left").join(pos, ["vendor_id", "as_of"], "left")
    if vendor_history is None:
        j = j.withColumn("_entry", F.lit(None).cast("struct<credit_tier:string,category:string>"))
    else:
        entries = (vendor_history.where(F.col("valid_from") <= F.lit(ends[-1]))
                   .groupBy("vendor_id", bucket(F.col("valid_from")).alias("as_of"))
                   .agg(F.max(F.struct("valid_from", "entry_id", "credit_tier", "category")).alias("e")))
        j = j.join(entries, ["vendor_id", "as_of"], "left").withColumn(
            "_entry", F.when(F.col("e").isNotNull(), F.struct("e.credit_tier", "e.category")))
    w = Window.partitionBy("vendor_id").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    sums = {"n": "_n", "ls": "_ls", "ln": "_ln", "dis": "_dis", "po": "_po", "an": "_an", "total": "_as", "squares": "_aq"}
    run = j.select("vendor_id", "as_of", *[F.sum(F.coalesce(c, F.lit(0))).over(w).alias(n) for n, c in sums.items()],
                   F.max("_last").over(w).alias("last"), F.min("_low").over(w).alias("low"),
                   F.max("_high").over(w).alias("high"), F.last("_entry", ignorenulls=True).over(w).alias("entry"))
    run = run.where(F.col("n") > 0).join(vm, "vendor_id", "left").withColumn("known", F.coalesce("entry", "master"))
    total, n = F.col("total").cast("double"), F.col("an")
    spread = F.sqrt(F.greatest((F.col("squares").cast("double") - total * total / n) / (n - 1), F.lit(0.0)))
    profile = run.select(
        "as_of", "vendor_id", F.col("n").alias("payment_count"),
        F.coalesce(round_ratio(F.col("ls"), F.col("ln"), 2, 8), F.lit(0).cast(DecimalType(8, 2))).alias("avg_days_late"),
        round_ratio(F.col("dis"), F.col("n"), 4, 6).alias("dispute_rate"),
        F.when((n > 1) & (F.col("low") < F.col("high")), spread).otherwise(0.0).alias("stddev_payment_amount"),
        F.datediff("as_of", "last").alias("days_since_last_payment"),
        (F.col("po").cast("double") / F.col("n")).alias("po_to_payment_ratio"), "known.credit_tier", "known.category")
    points = (lateness_points(F.col("avg_days_late")) + dispute_points(F.col("dispute_rate"))
              + recency_points(F.col("days_since_last_payment")) + tier_points(F.col("credit_tier")))
    return profile.withColumn("rule_points", points.cast("int"))


def monthly_rule_labels(enriched: DataFrame, purchase_orders: DataFrame, vendor_master: DataFrame,
                        first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """The business-rule label of every vendor as of each month end; see ``monthly_statistics``."""
    return monthly_statistics(enriched, purchase_orders, vendor_master, None, first, last).select(
        "as_of", "vendor_id", "rule_points", rule_label(F.col("rule_points")).alias("risk_label"))


def vendor_mentions(questions: DataFrame, scored: DataFrame, min_len: int = 4) -> DataFrame:
    """For each question, the riskiest vendor whose name it mentions.

    A vendor is named when some piece of its lower-cased name split on '-',
    at least ``min_len`` characters long, occurs in the lower-cased question.
    Instead of testing every question against every piece, each distinct
    piece is keyed by its first ``min_len`` characters and joined (an
    equi-join) with the distinct ``min_len``-grams of the questions, then the
    whole piece is checked with ``contains``. Each distinct piece first keeps
    only its riskiest vendor, since the answer is the riskiest vendor over
    the matched pieces; both steps are exact.
    """
    pieces = (scored.where(F.col("vendor_name").isNotNull())
              .select("vendor_id", "vendor_name", "risk_score",
                      F.explode(F.split(F.lower("vendor_name"), "-")).alias("piece"))
              .where(F.length("piece") >= min_len))
    rank_key = F.struct(F.col("risk_score").isNull().alias("_n"), (-F.col("risk_score")).alias("_s"),
                        F.col("vendor_id"), F.col("vendor_name"), F.col("risk_score"))
    best_piece = pieces.groupBy("piece").agg(F.min(rank_key).alias("best")).withColumn(
        "gram", F.substr(F.col("piece"), F.lit(1), F.lit(min_len)))
    q = questions.where(F.col("question").isNotNull()).select(
        "question_id", F.lower("question").alias("q"))
    grams = q.select("question_id", F.explode(F.sequence(F.lit(1), F.greatest(
        F.length("q") - (min_len - 1), F.lit(1)))).alias("pos"), "q").select(
        "question_id", F.substr(F.col("q"), F.col("pos"), F.lit(min_len)).alias("gram")
    ).where(F.length("gram") == min_len).distinct()
    # the question text joins back only for candidate pairs, not for every gram
    cand = (grams.join(best_piece, "gram", "inner").join(q, "question_id", "inner")
            .where(F.col("q").contains(F.col("piece"))))
    best = cand.groupBy("question_id").agg(F.min("best").alias("b"))
    return best.select("question_id", F.col("b.vendor_id").alias("vendor_id"),
                       F.col("b.vendor_name").alias("vendor_name"), F.col("b.risk_score").alias("risk_score"))


def dormant_bursts(current: DataFrame, silent_days: int = 60, span_days: int = 3, min_payments: int = 5) -> DataFrame:
    """Vendors paid ``min_payments`` or more times within ``span_days`` after ``silent_days`` or more without a payment.

    Payments are first added up per vendor and day, so the windows hold one
    row per day at most, however many payments a vendor has. A vendor's first
    payment day follows no silence and starts no burst.
    """
    days = (current.where(F.col("vendor_id").isNotNull() & F.col("payment_date").isNotNull())
            .groupBy("vendor_id", "payment_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
            .withColumn("day", F.unix_date("payment_date")))
    by_day = Window.partitionBy("vendor_id").orderBy("day")
    span = by_day.rangeBetween(0, span_days - 1)
    seen = days.select(
        "vendor_id", F.col("payment_date").alias("burst_start"),
        F.lag("payment_date").over(by_day).alias("previous_payment_date"),
        (F.col("day") - F.lag("day").over(by_day)).alias("silent_days"),
        F.sum("n").over(span).alias("n_payments"),
        F.sum("total").over(span).cast("decimal(22,2)").alias("total_amount"))
    return seen.where((F.col("silent_days") >= silent_days) & (F.col("n_payments") >= min_payments))
