"""Taxpayer profiling, segmentation and risk ranking on Spark."""
