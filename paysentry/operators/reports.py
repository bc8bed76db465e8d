"""Reports over scored vendor tables and the digest log.

A scored vendor table has vendor_id, vendor_name, category, risk_score,
risk_label and the statistics; it is either the model-scored summary or the
rule scores standing in for it. Full rankings use ``with_position`` (a
range-partitioned sort), top-k lists ``orderBy().limit(k)``, which Spark
plans as a per-partition top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.columns import RISK_LABELS
from paysentry.operators.ordering import with_position
from paysentry.session import checkpoint_root


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Vendors per label: high, medium and low always present (0 if none), plus NULL."""
    counts = scored.groupBy("risk_label").agg(F.count(F.lit(1)).alias("_n"))
    spark = scored.sparkSession
    labels = spark.createDataFrame([(lab,) for lab in ["high", "medium", "low"]], "risk_label string")
    fixed = labels.join(counts, "risk_label", "left").select(
        "risk_label", F.coalesce("_n", F.lit(0)).cast("long").alias("n_vendors"))
    nulls = scored.agg(F.count_if(F.col("risk_label").isNull()).alias("n_vendors")).select(
        F.lit(None).cast("string").alias("risk_label"), "n_vendors")
    return fixed.unionByName(nulls)


def risk_kpis(scored: DataFrame) -> DataFrame:
    """Total vendors, count per label and mean non-NULL risk score."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_vendors"),
        F.count_if(F.col("risk_label") == "high").alias("high_vendors"),
        F.count_if(F.col("risk_label") == "medium").alias("medium_vendors"),
        F.count_if(F.col("risk_label") == "low").alias("low_vendors"),
        F.avg(F.col("risk_score").cast("double")).alias("mean_risk_score"))


def risk_vs_lateness(scored: DataFrame) -> DataFrame:
    """Vendors with both a risk score and an average lateness."""
    return scored.where(F.col("risk_score").isNotNull() & F.col("avg_days_late").isNotNull()).select(
        "vendor_id", "vendor_name", "category", "risk_label", "risk_score", "avg_days_late")


def vendors_by_risk(scored: DataFrame) -> DataFrame:
    """All vendors by risk score descending, NULLs last, ties by vendor_id; 1-based rank."""
    base = scored.select("vendor_id", "vendor_name", "category", "risk_score", "risk_label")
    return with_position(base, [F.desc_nulls_last("risk_score"), F.asc("vendor_id")], "rank")


def high_risk_vendors(scored: DataFrame, worst: DataFrame) -> DataFrame:
    """Vendors labelled exactly high, with the review-page figures."""
    high = scored.where(F.col("risk_label") == "high")
    w = worst.select(F.col("vendor_id").alias("_wid"), F.col("worst_anomaly_score").alias("anomaly_score"))
    j = high.join(w, high["vendor_id"] == w["_wid"], "left")
    return j.select("vendor_id", "vendor_name", "category", "risk_score", "avg_days_late",
                    "dispute_rate", "payment_count", "anomaly_score")


def top_high_risk(scored: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scoring high vendors, ties by vendor_id; rank 1..k."""
    order = [F.desc_nulls_last("risk_score"), F.asc("vendor_id")]
    top = scored.where(F.col("risk_label") == "high").orderBy(*order).limit(k).select(
        "vendor_id", "vendor_name", "category", "risk_score", "avg_days_late", "dispute_rate", "payment_count")
    r = with_position(top, order, "rank")
    return r.select(F.col("rank").cast("int").alias("rank"), *top.columns)


def tier_samples(scored: DataFrame, n_medium: int = 5, n_low: int = 5) -> DataFrame:
    """Every high vendor, the riskiest medium and the safest low vendors.

    Positions are 1-based within each label in the stated order, ties by
    vendor_id. Only the high list grows with the data; it is numbered by a
    distributed sort. The scores are kept in the checkpoint folder, as each
    label reads them.
    """
    cols = ["vendor_id", "vendor_name", "category", "risk_score"]
    checkpoint_root(scored.sparkSession)
    scored = scored.select("risk_label", *cols).checkpoint()
    high = with_position(scored.where(F.col("risk_label") == "high").select(*cols),
                         [F.desc_nulls_last("risk_score"), F.asc("vendor_id")], "position")
    med_order = [F.desc_nulls_last("risk_score"), F.asc("vendor_id")]
    low_order = [F.asc_nulls_last("risk_score"), F.asc("vendor_id")]
    med = scored.where(F.col("risk_label") == "medium").select(*cols).orderBy(*med_order).limit(n_medium)
    low = scored.where(F.col("risk_label") == "low").select(*cols).orderBy(*low_order).limit(n_low)
    med = with_position(med, med_order, "position")
    low = with_position(low, low_order, "position")
    out = [high.select(F.lit("high").alias("risk_label"), "position", *cols),
           med.select(F.lit("medium").alias("risk_label"), "position", *cols),
           low.select(F.lit("low").alias("risk_label"), "position", *cols)]
    res = out[0].unionByName(out[1]).unionByName(out[2])
    return res.select("risk_label", F.col("position").cast("int").alias("position"), *cols)


def vendor_by_name(scored: DataFrame, name: str | None = None) -> DataFrame:
    """The riskiest high vendor carrying a name (exact match); names are not unique.

    With ``name`` None, answers the lookup for every name a high vendor
    carries: one row per distinct name, via a grouped min over an ordering
    struct (no window over a hot name).
    """
    high = scored.where(F.col("risk_label") == "high")
    if name is not None:
        high = high.where(F.col("vendor_name") == F.lit(name))
    else:
        high = high.where(F.col("vendor_name").isNotNull())
    packed = F.struct(F.col("risk_score").isNull().alias("_n"), (-F.col("risk_score")).alias("_s"),
                      F.col("vendor_id"), F.col("category"), F.col("risk_score"))
    best = high.groupBy("vendor_name").agg(F.min(packed).alias("b"))
    return best.select(F.col("b.vendor_id").alias("vendor_id"), "vendor_name",
                       F.col("b.category").alias("category"), F.col("b.risk_score").alias("risk_score"))


def digest_history(digest_log: DataFrame) -> DataFrame:
    """The digest log newest first (created_at, then id, descending); 1-based position."""
    base = digest_log.select("id", "run_date", "provider", "model_version", "narrative", "created_at")
    return with_position(base, [F.desc("created_at"), F.desc("id")], "position")


def next_digest(digest_log: DataFrame, narrative: str, run_date, model_version: str,
                provider: str, run_ts) -> DataFrame:
    """The one new digest row: id = largest id + 1 (1 for an empty log)."""
    from paysentry.functions.columns import lit_date, lit_ts

    return digest_log.agg(F.max("id").alias("_m")).select(
        (F.coalesce("_m", F.lit(0)) + 1).cast("long").alias("id"),
        F.lit(narrative).cast("string").alias("narrative"),
        lit_date(run_date).alias("run_date"),
        F.lit(model_version).cast("string").alias("model_version"),
        F.lit(provider).cast("string").alias("provider"),
        lit_ts(run_ts).alias("created_at"))


# ------------------------------------------------------------ evaluation

def confusion_matrix(pairs: DataFrame, true_col: str = "true_label",
                     pred_col: str = "predicted_label", labels=tuple(RISK_LABELS)) -> DataFrame:
    """Counts per (true, predicted) label over a fixed label grid, 0 included."""
    spark = pairs.sparkSession
    grid = spark.createDataFrame([(t, p) for t in labels for p in labels],
                                 "true_label string, predicted_label string")
    c = pairs.groupBy(F.col(true_col).alias("true_label"), F.col(pred_col).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("_n"))
    return grid.join(c, ["true_label", "predicted_label"], "left").select(
        "true_label", "predicted_label", F.coalesce("_n", F.lit(0)).cast("long").alias("n"))


def classification_report(matrix: DataFrame, labels=tuple(RISK_LABELS)) -> DataFrame:
    """Precision, recall, F1 and support per label, accuracy, macro and weighted means.

    Works on the (at most 9-row) confusion matrix, so every step is tiny.
    """
    m = matrix
    truth = m.groupBy(F.col("true_label").alias("label")).agg(F.sum("n").alias("support"))
    pred = m.groupBy(F.col("predicted_label").alias("label")).agg(F.sum("n").alias("_pred"))
    corr = m.where(F.col("true_label") == F.col("predicted_label")).select(
        F.col("true_label").alias("label"), F.col("n").alias("_ok"))
    spark = m.sparkSession
    lab = spark.createDataFrame([(x,) for x in labels], "label string")
    per = (lab.join(truth, "label", "left").join(pred, "label", "left").join(corr, "label", "left")
           .select("label", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["support", "_pred", "_ok"]]))
    p = F.when(F.col("_pred") > 0, F.col("_ok") / F.col("_pred")).otherwise(0.0)
    r = F.when(F.col("support") > 0, F.col("_ok") / F.col("support")).otherwise(0.0)
    per = per.select("label", p.alias("precision"), r.alias("recall"), "support", "_ok")
    f1 = F.when((F.col("precision") + F.col("recall")) > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
                ).otherwise(0.0)
    per = per.withColumn("f1", f1)
    tot = per.agg(F.sum("support").alias("total"), F.sum("_ok").alias("ok"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.when(F.col("total") > 0, F.col("ok") / F.col("total")).otherwise(0.0)

    def w(c):
        return F.when(F.col("total") > 0, F.col(c) / F.col("total")).otherwise(0.0)

    rows = [
        per.select("label", "precision", "recall", "f1", F.col("support").cast("long").alias("support")),
        tot.select(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                   acc.alias("f1"), F.col("total").cast("long").alias("support")),
        tot.select(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"),
                   F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                   F.col("total").cast("long").alias("support")),
        tot.select(F.lit("weighted avg").alias("label"), w("wp").alias("precision"),
                   w("wr").alias("recall"), w("wf").alias("f1"),
                   F.col("total").cast("long").alias("support")),
    ]
    out = rows[0]
    for r_ in rows[1:]:
        out = out.unionByName(r_)
    return out.select("label", *[F.col(c).cast("double").alias(c) for c in ["precision", "recall", "f1"]],
                      "support")
