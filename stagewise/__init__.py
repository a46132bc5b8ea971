"""stagewise: order-fulfillment event-log analytics on Spark.

From a table of order headers and a log of status changes, the package derives
time spent in each stage, milestones, SLA verdicts and bottleneck stages, builds
and validates a gold fact table, and computes KPIs and breakdowns, all as
DataFrame functions that run unchanged from a laptop to a cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
