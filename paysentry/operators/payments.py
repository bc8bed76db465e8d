"""Payment-grain operators: current rows, enrichment, landed lines and merges.

Reductions to one row per ``payment_id`` are written as ``groupBy`` +
``min``/``max`` over an ordering struct rather than a window, so Spark
combines rows map-side before the shuffle and a payment id that repeats
very often never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from paysentry.functions.columns import days_late, safe_ratio

PAYMENT_COLUMNS = ["payment_id", "invoice_id", "vendor_id", "payment_date", "amount", "is_disputed"]


def _null_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _dispute_rank(c: Column) -> Column:
    """true before false before NULL, as an ascending key."""
    return F.when(c, 0).when(~c, 1).otherwise(2)


def _epoch(df: DataFrame) -> Column:
    return F.lit("1970-01-01").cast(df.schema["loaded_at"].dataType)


def _stored_order_key(df: DataFrame) -> list[Column]:
    """Ascending key: latest load, larger amount, disputed first, smallest ids and date."""
    return [
        F.col("loaded_at").isNull(), _epoch(df) - F.col("loaded_at"),
        F.col("amount").isNull(), -F.col("amount"),
        _dispute_rank(F.col("is_disputed")),
        *_null_last(F.col("invoice_id")),
        *_null_last(F.col("vendor_id")),
        *_null_last(F.col("payment_date")),
    ]


def current_payments(payments: DataFrame) -> DataFrame:
    """One current row per payment_id, dropping copies and superseded deliveries.

    The winner is the row with the latest ``loaded_at`` (NULL last); ties go to the larger
    amount (NULL last), then disputed before undisputed before NULL, then the
    smallest invoice_id, vendor_id and payment_date (NULLs last). ``replaced``
    counts the other rows of that id.
    """
    key = _stored_order_key(payments)
    packed = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(key)])
    best = (payments.groupBy("payment_id")
            .agg(F.min(packed).alias("best"), F.count(F.lit(1)).alias("n")))
    # The key holds every column already, so each value is shuffled once.
    values = {"invoice_id": F.col("best.k6"), "vendor_id": F.col("best.k8"), "payment_date": F.col("best.k10"),
              "amount": (-F.col("best.k3")).cast(payments.schema["amount"].dataType),
              "is_disputed": F.when(F.col("best.k4") < 2, F.col("best.k4") == 0)}
    return best.select(
        "payment_id",
        *[values[c].alias(c) for c in PAYMENT_COLUMNS[1:]],
        (_epoch(payments) - F.col("best.k1")).alias("loaded_at"),
        (F.col("n") - 1).alias("replaced"),
    )


def enrich_payments(current: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each current payment with its invoice's dates and status, lateness and ratio.

    Left join on invoice_id: payments without a (matching) invoice stay with
    NULL invoice columns. The vendor is the payment's. A hot invoice or vendor
    is split by adaptive skew-join handling.
    """
    inv = invoices.select(
        F.col("invoice_id").alias("_inv_id"), F.col("due_date"), F.col("invoice_date"),
        F.col("status").alias("invoice_status"), F.col("amount").alias("_inv_amount"))
    j = current.join(inv, current["invoice_id"] == inv["_inv_id"], "left")
    return j.select(
        "payment_id", "vendor_id", "invoice_id", "payment_date", "amount", "is_disputed",
        "due_date", "invoice_date", "invoice_status",
        days_late(F.col("payment_date"), F.col("due_date")).alias("days_late"),
        safe_ratio(F.col("amount"), F.col("_inv_amount")).alias("payment_to_invoice_ratio"),
    )


# ---------------------------------------------------------------- landed lines

# Accepted spellings of the dispute flag (compared case-insensitively).
TRUE_WORDS = ["true", "t", "yes", "y", "on", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "off", "0"]

_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_AMOUNT_RE = r"^-?[0-9]+(\.[0-9]{1,2})?$"


def _clean(c: Column) -> Column:
    """Trim surrounding white space; an empty cell becomes NULL."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def read_date(text: Column) -> Column:
    """A calendar date written YYYY-MM-DD, else NULL."""
    found = F.when(text.rlike(_DATE_RE), F.try_to_date(text, "yyyy-MM-dd"))
    return F.when(found.isNotNull() & (F.date_format(found, "yyyy-MM-dd") == text), found)


def read_amount(text: Column) -> Column:
    """An amount that fits DECIMAL(12,2), with two decimals at most, else NULL."""
    return F.when(text.rlike(_AMOUNT_RE), text.try_cast("decimal(12,2)"))


def read_flag(text: Column) -> Column:
    return F.when(F.lower(text).isin(TRUE_WORDS), F.lit(True)).when(F.lower(text).isin(FALSE_WORDS), F.lit(False))


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Type landed payment CSV lines and name the first failed check per line.

    Checks in order: missing_payment_id, bad_payment_date (not a real
    YYYY-MM-DD date), bad_amount (not ``-?digits[.d[d]]`` or not fitting
    DECIMAL(12,2)), bad_is_disputed. Empty cells pass every check but the
    first. ``error`` is NULL for a valid line.
    """
    staged = lines.select(
        "file_name", "line_no", "received_at",
        *[_clean(F.col(k)).alias(k) for k in ["payment_id", "invoice_id", "vendor_id"]],
        _clean(F.col("payment_date")).alias("_d"), _clean(F.col("amount")).alias("_a"),
        _clean(F.col("is_disputed")).alias("_f"),
    )
    pd_, pa, pf = read_date(F.col("_d")), read_amount(F.col("_a")), read_flag(F.col("_f"))
    typed = staged.select(
        "file_name", "line_no", "payment_id", "invoice_id", "vendor_id",
        pd_.alias("payment_date"), pa.cast(DecimalType(12, 2)).alias("amount"),
        pf.alias("is_disputed"), "received_at", "_d", "_a", "_f")
    error = (F.when(F.col("payment_id").isNull(), "missing_payment_id")
             .when(F.col("_d").isNotNull() & F.col("payment_date").isNull(), "bad_payment_date")
             .when(F.col("_a").isNotNull() & F.col("amount").isNull(), "bad_amount")
             .when(F.col("_f").isNotNull() & F.col("is_disputed").isNull(), "bad_is_disputed"))
    return typed.select(
        "file_name", "line_no", "payment_id", "invoice_id", "vendor_id", "payment_date",
        "amount", "is_disputed", "received_at", error.alias("error"))


def latest_landed(valid_lines: DataFrame) -> DataFrame:
    """The latest valid landed line per payment_id.

    Latest ``received_at`` wins, then the later file name, then the higher
    line number (a file name and line number identify a line).
    """
    packed = F.struct("received_at", "file_name", "line_no",
                      *[F.col(c) for c in PAYMENT_COLUMNS[1:]])
    best = valid_lines.groupBy("payment_id").agg(F.max(packed).alias("b"))
    return best.select("payment_id", *[F.col(f"b.{c}").alias(c) for c in
                                      ["received_at", "file_name", "line_no", *PAYMENT_COLUMNS[1:]]])


def merge_landed(stored_current: DataFrame, landed_best: DataFrame) -> DataFrame:
    """Upsert the latest landed line per payment into the current payments.

    The candidate with the latest stamp wins (``loaded_at`` for stored rows,
    ``received_at`` for lines); a tie prefers the landed line. Because each
    side is first reduced to its own best row, the comparison is one keyed
    full outer join, and re-applying the same lines changes nothing.
    """
    s = stored_current.select(F.col("payment_id").alias("_sid"),
                              *[F.col(c).alias(f"s_{c}") for c in PAYMENT_COLUMNS[1:]],
                              F.col("loaded_at").alias("s_stamp"))
    l_ = landed_best.select(F.col("payment_id").alias("_lid"),
                            *[F.col(c).alias(f"l_{c}") for c in PAYMENT_COLUMNS[1:]],
                            F.col("received_at").alias("l_stamp"))
    j = s.join(l_, s["_sid"] == l_["_lid"], "full_outer")
    take_landed = F.col("_sid").isNull() | (
        F.col("_lid").isNotNull() & (F.col("l_stamp") >= F.col("s_stamp")))
    return j.select(
        F.coalesce("_sid", "_lid").alias("payment_id"),
        *[F.when(take_landed, F.col(f"l_{c}")).otherwise(F.col(f"s_{c}")).alias(c)
          for c in PAYMENT_COLUMNS[1:]],
        F.when(take_landed, F.col("l_stamp")).otherwise(F.col("s_stamp")).alias("loaded_at"),
    )
