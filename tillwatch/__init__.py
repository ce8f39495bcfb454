"""Batch and streaming retail order analytics on Apache Spark."""
