"""Point-in-time workload and injury analytics on Spark.

Raw appearance, injury, fixture, weather and log feeds go in; validated
silver tables, leakage-safe trailing features and look-ahead labels, quality
gates, reports, monitoring alerts and model evaluations come out. Every job is
a lazy DataFrame plan; only gates, sinks and model fits run actions.
"""

__all__ = ["context", "functions", "operators", "plans", "sources", "streaming"]
