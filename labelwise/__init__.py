"""Classification of tabular data on Spark.

Naive Bayes (Gaussian and categorical) and nearest-neighbour classifiers,
hold-out evaluation, and the preparation of raw delimited exports, all as
DataFrame-to-DataFrame jobs.  See ``labelwise.plans`` for end-to-end jobs.
"""
