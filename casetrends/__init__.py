"""casetrends: Spark jobs for public-health case records published as dated snapshots.

Landed case files (plain or zipped) are bound, checked and typed
(:mod:`casetrends.sources`), stored once per file in a snapshot- and
state-partitioned Parquet store (batch or :mod:`casetrends.streaming`), and
turned into cohort series, rolling means, exports and daily reports
(:mod:`casetrends.operators`, :mod:`casetrends.plans`).
"""
