"""The expense ledger: cleaning, quarantine, totals and the share of funds reaching the riskiest districts.

Cleaning is a restartable job: the clean table and the quarantine of
rejected rows are written under an output folder, each with Spark's
success marker; a rerun finds a finished table and reads it instead of
writing it again, so a stop and restart never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskpanel.functions.periods import fiscal_year, month_number, short_fiscal_year
from riskpanel.plans.district import district_mean_risk
from riskpanel.operators.frontier import efficiency
from riskpanel.operators.columns import align
from riskpanel.operators.rank import top_k
from riskpanel.plans.risk import unit_risk_table
from riskpanel.session import fresh_path, materialize, restartable_table
from riskpanel.sources.panel import load_current_panel, with_district_id, with_fiscal_year
from riskpanel.sources.tables import LEDGER, canonical_name, read_lookup, read_table

AMOUNT = "total_administrative_approval_amount_in_lakhs"

# Conversion rate applied to ledger totals in the scaled report.
SCALE_RATE = 0.012

# Funding schemes with a tender column in the panel.
SCHEMES = ("sdrf", "sopd", "ridf", "ltif", "cidf")

# Inputs of relief efficiency (column -> work category of the approvals) and its outputs.
FUND_INPUTS = {
    "immediate_lakhs": "Immediate Measures", "preparedness_lakhs": "Preparedness Measures", "others_lakhs": "Others",
}
RELIEF_OUTPUTS = ["relief_camps", "relief_centers", "relief_inmates"]

CLEAN_COLUMNS = [
    "approval_id", "financial_year", "month_number", "district_id", "scheme", "work_category", AMOUNT, "approved_at",
]


def distinct_approvals(spark: SparkSession, root: str) -> DataFrame:
    """The ledger with repeats removed: rows equal in approval_id are copies."""
    return read_table(spark, root, LEDGER).dropDuplicates(["approval_id"])


def normalised_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Repeats removed; year, month and district normalised; ``reason`` says why a row is invalid."""
    dedup = distinct_approvals(spark, root)
    lookup = read_lookup(spark, root).select("district_id", canonical_name(F.col("district")).alias("_name"))
    work = dedup.withColumn("_name", canonical_name(F.col("district_finalised"))).join(lookup, "_name", "left")
    work = work.withColumns(
        {"financial_year": short_fiscal_year(F.col("financial_year")), "month_number": month_number(F.col("month"))}
    )
    reason = (
        F.when(F.col("district_id").isNull(), F.lit("unknown_district"))
        .when(F.col("month_number").isNull(), F.lit("bad_month"))
        .when(F.col(AMOUNT).isNull(), F.lit("missing_amount"))
    )
    return work.withColumn("reason", reason).drop("_name")


def clean_ledger_job(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``clean`` and ``rejects`` under ``out_dir`` unless a finished copy is there.

    The paths are fixed per output folder, so rerunning after a stop reads
    the finished tables instead of writing them again.
    """
    out = out_dir.rstrip("/")
    # The normalisation (dedup and district join) runs once; both tables read its written result.
    normalised = restartable_table(spark, f"{out}/normalised", lambda: normalised_ledger(spark, root))
    clean = restartable_table(
        spark, f"{out}/clean", lambda: normalised.filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    )
    rejects = restartable_table(spark, f"{out}/rejects", lambda: normalised.filter(F.col("reason").isNotNull()))
    return clean, rejects


def ledger_clean(spark: SparkSession, root: str) -> DataFrame:
    """The clean ledger: valid, distinct approvals with normalised year, month and district."""
    clean, _ = clean_ledger_job(spark, root, fresh_path(spark, "ledger"))
    return clean


def ledger_by_district_year(spark: SparkSession, root: str) -> DataFrame:
    """Valid approvals per district, fiscal year and scheme: count and amount."""
    clean = normalised_ledger(spark, root).filter(F.col("reason").isNull())
    return clean.groupBy("district_id", "financial_year", "scheme").agg(
        F.count(F.lit(1)).alias("approvals"), F.sum(AMOUNT).alias("amount_lakhs")
    )


def full_fiscal_year(short):
    """``2019-20`` written as ``2019-2020``."""
    first = F.substring(short, 1, 4).cast("int")
    return F.concat_ws("-", first, first + 1)


def reconcile_funds(panel: DataFrame, approvals: DataFrame) -> DataFrame:
    """Tenders awarded beside approvals, in rupees, per district, fiscal year and scheme.

    ``panel`` has current unit-months with the tender columns; ``approvals``
    comes from :func:`ledger_by_district_year`.  Money recorded on one side
    only keeps its row, with the other side null and counted as 0 in the
    difference.
    """
    keys = ["district_id", "financial_year", "scheme"]
    values = F.array(*[F.struct(F.lit(s.upper()).alias("scheme"), F.col(f"{s}_tenders_awarded_value").alias("value")) for s in SCHEMES])
    tenders = (
        panel.select(F.substring("object_id", 1, 6).alias("district_id"), fiscal_year(F.col("timeperiod")).alias("financial_year"), F.explode(values).alias("x"))
        .where("x.value <> 0").groupBy("district_id", "financial_year", F.col("x.scheme").alias("scheme")).agg(F.sum("x.value").alias("tenders"))
    )
    approved = approvals.select(
        "district_id", full_fiscal_year("financial_year").alias("financial_year"), "scheme", (F.col("amount_lakhs") * 100_000).alias("approved"),
        F.lit(True).alias("in_ledger"),
    )
    both = align([tenders.withColumn("in_panel", F.lit(True)), approved], keys)
    status = F.when(F.col("in_ledger").isNull(), "tenders_only").when(F.col("in_panel").isNull(), "approvals_only").otherwise("both")
    difference = F.coalesce("tenders", F.lit(0.0)) - F.coalesce("approved", F.lit(0.0))
    return both.select(*keys, "tenders", "approved", difference.alias("difference"), status.alias("status"))


def funds_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Tenders in the panel against approvals in the ledger, with money found on one side only."""
    panel = load_current_panel(spark, root, [f"{s}_tenders_awarded_value" for s in SCHEMES])
    return reconcile_funds(panel, ledger_by_district_year(spark, root))


def score_relief(panel: DataFrame, approvals: DataFrame) -> DataFrame:
    """Relief delivered per approved rupee: each district's efficiency among its peers of the fiscal year.

    ``panel`` has current unit-months with the relief counts; ``approvals``
    has valid ledger rows.  A district and year found on one side only is
    ``unmatched``; one with a negative sum or without any funds is
    ``excluded``.  Neither is scored or anybody's peer.
    """
    keys = ["district_id", "financial_year"]
    funds = approvals.groupBy("district_id", full_fiscal_year("financial_year").alias("financial_year")).agg(
        *[F.coalesce(F.sum(F.when(F.col("work_category") == c, F.col(AMOUNT))), F.lit(0.0)).alias(n) for n, c in FUND_INPUTS.items()]
    )
    relief = with_fiscal_year(with_district_id(panel)).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in RELIEF_OUTPUTS]
    )
    inputs, outputs = F.array(*FUND_INPUTS), F.array(*RELIEF_OUTPUTS)
    status = (
        F.when(F.col("_funds").isNull() | F.col("_relief").isNull(), "unmatched")
        .when(F.exists(F.concat(inputs, outputs), lambda v: v < 0) | F.forall(inputs, lambda v: v == 0), "excluded")
        .otherwise("ok")
    )
    both = funds.withColumn("_funds", F.lit(True)).join(relief.withColumn("_relief", F.lit(True)), keys, "full")
    both = materialize(both.select(*keys, *FUND_INPUTS, *RELIEF_OUTPUTS, status.alias("status")), "relief_funds")
    scored = efficiency(
        both.filter(F.col("status") == "ok").select(*keys, inputs.alias("inputs"), outputs.alias("outputs"), F.lit(True).alias("eligible")),
        "district_id", by=["financial_year"], n_inputs=len(FUND_INPUTS), n_outputs=len(RELIEF_OUTPUTS),
    )
    return both.join(scored.select(*keys, "efficiency"), keys, "left").select(
        *keys, *FUND_INPUTS, *RELIEF_OUTPUTS, "efficiency", "status"
    )


def relief_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """How much flood relief each district delivered for its approved funds, against its peers of the year."""
    approvals = normalised_ledger(spark, root).filter(F.col("reason").isNull())
    return score_relief(load_current_panel(spark, root, RELIEF_OUTPUTS), approvals)


def scaled_totals(spark: SparkSession, root: str, rate: float = SCALE_RATE) -> DataFrame:
    """Approved amounts per financial year and overall, also multiplied by a conversion rate."""
    work = distinct_approvals(spark, root).withColumn("financial_year", short_fiscal_year(F.col("financial_year")))
    out = work.rollup("financial_year").agg(F.sum(AMOUNT).alias("total_lakhs"), F.grouping("financial_year").alias("_g"))
    return out.select("financial_year", "total_lakhs", (F.col("total_lakhs") * F.lit(rate)).alias("scaled"))


def top_k_share(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Share of all approved funds that went to the ``k`` riskiest districts."""
    top = top_k(district_mean_risk(unit_risk_table(spark, root)), "mean_risk", "district_id", k)
    ledger = normalised_ledger(spark, root)
    marked = ledger.join(F.broadcast(top.select("district_id", F.lit(True).alias("_top"))), "district_id", "left")
    agg = marked.agg(
        F.sum(F.when(F.col("_top"), F.col(AMOUNT))).alias("_top_amount"), F.sum(AMOUNT).alias("total_amount")
    )
    return agg.select(
        F.lit(k).cast("int").alias("k"),
        F.coalesce(F.col("_top_amount"), F.lit(0.0)).alias("top_amount"),
        "total_amount",
        F.when(F.col("total_amount") != 0, F.coalesce(F.col("_top_amount"), F.lit(0.0)) / F.col("total_amount")).alias("share"),
    )
