"""gatehouse: quality-gated batch analytics on Spark.

Recurring file deliveries are checked against arrival deadlines and declarative
data contracts; bad batches are quarantined and their dependents skipped; the
rest is loaded with run lineage into a raw layer, modelled as a de-identified
star schema with reports, validated again, and recorded in an audit trail.
Every step is a DataFrame operator, so one plan can evaluate any number of
runs at once.
"""

__all__ = ["contracts"]
