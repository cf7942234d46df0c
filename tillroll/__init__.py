"""tillroll: retail invoice-line analytics as Spark DataFrame jobs.

Raw invoice lines are typed and flagged (staging), filtered to valid sales
(the fact table), then aggregated into marts: monthly revenue KPIs, RFM
customer segments, cohort retention, product affinity, recommendations and
cross-sell opportunity.  Experiment jobs size, read out and calibrate A/B
tests of a recommendation module.  Every job is a function from DataFrames
to a DataFrame, so Catalyst plans the whole chain and nothing passes through
the Spark driver.
"""

__version__ = "0.1.0"
