"""Lateness forecasts: known answers on rows made up for the test, and held-out accuracy on the tables."""

import datetime as dt

import pytest

import support
from paysentry.models.lateness import fit_lateness, forecast_lateness
from paysentry.plans.core import context
from paysentry.plans.forecast import late_payment_forecast, with_first_payment

AS_OF = dt.date(2024, 6, 30)


def test_only_comparable_invoices_count(spark):
    paid = [("V1", d) for d in (-5, -4, 10, 20, 30)] + [("V2", -5), (None, 40), (None, None), ("V3", None)]
    model = fit_lateness(spark.createDataFrame(paid, "vendor_id string, days_late int"))
    cases = [("V1", -30), ("V1", -4), ("V2", 0), ("new", -30), (None, -30), ("V1", 99)]
    wanted = spark.createDataFrame(cases + cases[:1], "vendor_id string, overdue int")
    found = {(r.vendor_id, r.overdue): r.expected_days_late for r in forecast_lateness(wanted, model, prior=1).collect()}
    assert found == {("V1", -30): 10.0, ("V1", -4): (20 * 3 + 25) / 4, ("V2", 0): 25.0, ("new", -30): 10.0, (None, -30): 10.0, ("V1", 99): 100.0}
    assert forecast_lateness(wanted, model, prior=1).count() == len(cases) + 1
    assert {r.expected_days_late for r in forecast_lateness(wanted, model.limit(0)).collect()} == {-29.0, -3.0, 1.0, 100.0}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_forecasts_beat_the_median_of_what_was_known(spark, scale):
    d = support.data_dir(scale)
    ctx = context(spark, d, materialize=False)
    truth = {r.invoice_id: r for r in with_first_payment(ctx.t.invoices, ctx.current_rows).collect()}
    found = late_payment_forecast(spark, d, AS_OF).collect()
    open_ids = [i for i, r in truth.items() if r.invoice_date and r.due_date and r.invoice_date <= AS_OF <= r.due_date
                and not (r.paid_on and r.paid_on <= AS_OF)]
    assert sorted(r.invoice_id for r in found) == sorted(open_ids)
    known = sorted(r.days_late for r in truth.values() if r.paid_on and r.paid_on <= AS_OF and r.days_late is not None)
    later = [(r.expected_days_late, truth[r.invoice_id].days_late) for r in found if truth[r.invoice_id].paid_on]
    assert len(later) >= 100
    error = sum(abs(a - b) for a, b in later) / len(later)
    assert error < 0.8 * sum(abs(known[len(known) // 2] - b) for _, b in later) / len(later)
    assert all(r.expected_payment_date > AS_OF for r in found)
