"""Predictive models. All training runs on Spark, using MLlib or aggregations; only coefficients are collected."""
