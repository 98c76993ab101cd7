"""signalyard: layered customer analytics and data-quality monitoring on Spark.

Raw customer records are cleaned into one row per customer, summed into daily
and monthly sign-up marts, watched by a daily data-quality snapshot, and scored
for spikes and drops against configurable thresholds.  Every step is a
DataFrame transformation built from Spark's own functions, so Catalyst plans
the work and it scales with the cluster.
"""

__version__ = "0.1.0"
