"""Composed jobs, the passenger presets and table-level reports.

* :mod:`keelson.plans.presets` - passenger feature spec and model presets
* :mod:`keelson.plans.pipeline` - features, label, split, model, metrics
* :mod:`keelson.plans.jobs` - CSV-to-metrics and CSV-to-feature-table jobs
* :mod:`keelson.plans.scoring_log` - reports over the scoring log
* :mod:`keelson.plans.manifest_reports` - reports over the passenger table
* :mod:`keelson.plans.model_reports` - scoring, training and evaluation reports
"""
