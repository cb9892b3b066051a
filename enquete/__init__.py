"""Survey analytics on Spark.

Scores questionnaire answers stored in a star schema (one fact table of answers,
five dimensions), aggregates them for any organisational unit or academic
hierarchy selection, precomputes every selection in one job, audits the data and
ingests uploaded answer sheets. Every function returns a lazy DataFrame built from
built-in Spark expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
