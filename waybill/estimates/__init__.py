"""Approximate aggregations using sketches and sampling, for cases where exact results aren't worth the cost."""
