"""Lazy DataFrame transformations that define each layer, shared by jobs, streams and reports."""
