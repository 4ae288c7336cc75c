"""keelson: binary classification of tabular records on Apache Spark.

The package is a set of DataFrame-in, DataFrame-out building blocks for a
typical supervised-learning job over passenger-style records: typed CSV
ingestion with a malformed-line policy, code-list parsing, fixed-vocabulary
indicators, imputation, feature assembly, label indexing, reproducible
train/test splits, MLlib training of a linear SVM or an elastic-net logistic
regression, scoring with fitted or supplied coefficients, and one-pass
evaluation (confusion counts, accuracy, ROC AUC).

Everything is expressed with Spark SQL expressions, DataFrame operators and
MLlib estimators so that Catalyst plans the work and it scales out with the
cluster. Only label dictionaries, model coefficients and scalar metrics are
ever brought to the Spark driver.

Sub-packages:
    functions  column expressions (casts, code lists, features, scoring, splits)
    sources    CSV ingestion and shared-storage helpers
    operators  DataFrame operators (features, labels, splits, metrics, AUC, models)
    plans      composed jobs, model presets and table-level reports
    streaming  Structured Streaming ingestion, scoring and evaluation
    cli        spark-submit entry point of the survival jobs
"""

__version__ = "0.1.0"
