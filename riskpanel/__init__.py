"""riskpanel: composite flood-risk scoring on panel data, expressed as Spark jobs.

A panel has one row per geographic unit per monthly period.  The package
offers DataFrame-to-DataFrame operators (grouped scaling, banding, natural
breaks, fiscal running totals, frontier efficiency, TOPSIS, roll-ups,
rankings, correlations, audits) and a flood-risk model built from them:
hazard, exposure, vulnerability and government response, combined per
month and published per district.

Layout:
    sources/    reading tables, the current panel, the cleaned ledger
    functions/  column expressions (periods, fiscal years, row sums, rounding)
    operators/  reusable DataFrame operators
    plans/      the flood-risk model and the analyses built on it
    streaming/  the streaming upsert of panel deliveries
"""

__version__ = "0.1.0"
