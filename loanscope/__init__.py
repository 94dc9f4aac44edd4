"""loanscope: credit-risk analytics on Spark.

Given a book of consumer loans, the package separates running loans from
loans with a known outcome, recodes repayment statuses, encodes borrower
attributes into three feature sets, trains and compares classifiers, reports
precision, recall and F1 by threshold, and scores running loans.  Every step is
a function from DataFrame to DataFrame (or a ``pyspark.ml`` estimator), so the
work runs wherever the caller's Spark session runs.
"""

__version__ = "0.1.0"
