"""leadflow: lead-conversion funnel analytics on Apache Spark.

The library loads, profiles and cleans five tables of a sales funnel
(leads, demo views, drop-out reasons, manager assignments and the sales
call log) and computes where and why leads fail to become customers:
conversion and stage drop rates, contact coverage, assignment-cycle gaps,
drop-out reasons by segment and the number of recoverable leads.

Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
