"""Approximate aggregations using sketches and samples, for tables where exact results are too expensive."""
