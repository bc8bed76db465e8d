"""A run context: the tables of one folder and the frames derived from them.

Derived frames are built once per context and shared by every job that
needs them. The frames most plans read several times (enriched payments, the
payment feature frame and the vendor statistics) are written once as
Parquet tables under the session's shared checkpoint folder: every consumer
then scans those files instead of recomputing deduplication, joins and sums, and
the lineage a lost executor would replay stops there. Jobs whose plan
reads each frame once build their context with ``materialize=False``, as the
write would only add a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paysentry.functions.columns import DEFAULT_AS_OF, DEFAULT_AS_OF_TS
from paysentry.operators import features as feat
from paysentry.operators import flags as fl
from paysentry.operators import payments as pay
from paysentry.operators import vendors as ven
from paysentry.sources import snapshots
from paysentry.sources.tables import RAW_TABLES, Tables


class RunContext:
    """Tables under ``root`` plus lazily derived, memoised frames."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                 as_of_ts=DEFAULT_AS_OF_TS, payments: DataFrame | None = None,
                 materialize: bool = True, current: DataFrame | None = None):
        """``current`` is a table with one row per payment_id already: nothing is reduced again."""
        self.spark = spark
        self.materialize = materialize
        self.root = root
        self.as_of = as_of
        self.as_of_ts = as_of_ts
        self.t = Tables(spark, root)
        self._payments = payments
        self._current = current

    @property
    def raw(self) -> dict[str, DataFrame]:
        return {n: self.t.get(n) for n in RAW_TABLES}

    @property
    def payments(self) -> DataFrame:
        return self._payments if self._payments is not None else self.t.payments

    @cached_property
    def current(self) -> DataFrame:
        return pay.current_payments(self.payments)

    @cached_property
    def current_rows(self) -> DataFrame:
        """Current payments in the stored layout (without ``replaced``)."""
        return self.current.drop("replaced") if self._current is None else self._current

    @cached_property
    def current_table(self) -> DataFrame:
        """The current payments written once, for jobs that read them several times but not enriched."""
        return self._written(self.current_rows, "current") if self._current is None else self._current

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        return self._written(df, name) if self.materialize else df

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        return snapshots.written_once(df, f"stage_{name}")

    @cached_property
    def enriched(self) -> DataFrame:
        return self._shared(pay.enrich_payments(self.current_rows, self.t.invoices), "enriched")

    @cached_property
    def stats(self) -> DataFrame:
        return self._shared(ven.vendor_payment_stats(self.enriched, self.t.purchase_orders, self.as_of), "stats")

    @cached_property
    def profile(self) -> DataFrame:
        return ven.vendor_profile(self.stats, self.t.vendor_master)

    @cached_property
    def summary(self) -> DataFrame:
        return ven.vendor_summary(self.t.vendor_master, self.stats)

    @cached_property
    def rule_scores_full(self) -> DataFrame:
        return ven.rule_scores(self.t.vendor_master, self.stats, with_components=True)

    @cached_property
    def rule_scores(self) -> DataFrame:
        return ven.rule_scores(self.t.vendor_master, self.stats)

    @cached_property
    def payment_features_full(self) -> DataFrame:
        carry = ("payment_date", "amount")
        if self._current is None or "enriched" in self.__dict__:
            return self._shared(feat.payment_features(self.enriched, carry), "payment_features")
        # invoices are joined on the way: what the vendors' figures need is in the table of payments
        enriched = pay.enrich_payments(self._current, self.t.invoices)
        return self._shared(feat.payment_features(enriched, carry, self._current), "payment_features")

    @cached_property
    def payment_features(self) -> DataFrame:
        return self.payment_features_full.drop("src_payment_date", "src_amount")

    @cached_property
    def code_map(self) -> DataFrame:
        return feat.category_code_map(self.profile)

    @cached_property
    def vendor_features(self) -> DataFrame:
        return feat.vendor_features(self.profile, self.code_map)

    @cached_property
    def rule_scored_payments(self) -> DataFrame:
        return fl.rule_scored_payments(self.payment_features_full)

    @cached_property
    def rule_flags(self) -> DataFrame:
        return fl.rule_flags(self.rule_scored_payments)

    @cached_property
    def rule_worst(self) -> DataFrame:
        return fl.worst_anomaly(self.t.vendor_master, self.rule_scored_payments)

    def register_views(self, prefix: str = "") -> list[str]:
        """Publish the raw tables and derived frames as temporary SQL views.

        Views are lazy: a ``spark.sql`` query over them is planned with the
        frames' full lineage and optimised as one plan.
        """
        views = {
            **self.raw,
            "current_payments": self.current,
            "enriched_payments": self.enriched,
            "vendor_payment_stats": self.stats,
            "vendor_profile": self.profile,
            "vendor_risk_summary": self.summary,
            "vendor_rule_scores": self.rule_scores,
            "payment_features": self.payment_features,
            "payment_rule_flags": self.rule_flags,
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in views]
