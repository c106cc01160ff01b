"""quarry: batch and streaming analytics on Spark DataFrames.

Three workloads share one package:

* network-session reports: raw capture lines are cut into a typed session
  table, then ranked by region, application type, messaging sub-type and
  server host, with top-k, share-of-total and reconciliation reports;
* binary classification: CSV exports are parsed strictly into labelled
  examples, split by a layout-independent hash, fitted (naive Bayes,
  logistic regression, random forest), validated (holdout, k-fold,
  leave-one-out) and measured (confusion counts, rates, ROC and PR curves);
* word count over large text collections, exact and in bounded memory.

Every operator is a function from DataFrames to DataFrames.  The ``plans``
package wires them to tables in a data folder; ``streaming`` keeps the same
reports current over unbounded input.
"""

__version__ = "0.1.0"
