"""Dashboard panels and operational reports, all computed from the gold layer."""
