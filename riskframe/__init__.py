"""riskframe: credit-risk feature engineering and classifier comparison on Spark.

The library rolls loan, repayment and card histories up to one feature row per
applicant, prepares a complete standardised model matrix, draws reproducible
splits and balanced samples, selects features with a cross-validated lasso and
trains and compares six binary classifiers.  Every step is a DataFrame job, so
the same code runs on a laptop and on a large cluster.
"""

from riskframe.session import storage_root

__all__ = ["storage_root"]
