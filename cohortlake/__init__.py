"""cohortlake: cohort analytics on coded administrative records, on Spark.

Raw deliveries (fact rows and code dictionaries) are loaded incrementally,
cleaned and decoded into an enriched layer, and summarised into KPI cells that
give a cohort's count, share and mean pay along chosen dimensions, with
regional summaries, rankings and headline figures on top.  Everything is a
DataFrame job: Spark plans, partitions and runs the work.
"""

__version__ = "0.1.0"
