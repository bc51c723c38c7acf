"""The stored detector score table reads back the scores it was built from."""

from __future__ import annotations

from loanscope.plans import jobs

from .frames import compare


def test_detector_score_table_round_trip(spark, sf0001):
    stored = jobs.detector_score_table(spark, sf0001).toPandas()
    assert list(stored.columns) == ["loan_id", "split", "target", "Early_Delinquency_Flag", "amort_short_mean",
                                    "Zero_Payment_Streak", "LOF_k50"]
    assert set(stored["split"]) <= {"valid", "test"}
    flags = jobs.delinquency_count(spark, sf0001).toPandas()
    merged = stored.merge(flags, on="loan_id", suffixes=("", "_job"))
    assert len(merged) == len(stored)
    # stored scores are robust-scaled features: an increasing map of the raw counts
    ordered = merged.sort_values(["Early_Delinquency_Flag_job", "loan_id"])["Early_Delinquency_Flag"]
    assert ordered.is_monotonic_increasing
    fresh = jobs.detector_score_table(spark, sf0001).toPandas()
    assert not compare(stored, fresh[list(stored.columns)], ["loan_id"])
