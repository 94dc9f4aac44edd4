"""Classifiers, clustering and model persistence on ``pyspark.ml``."""
