"""Data quality audits of the feed and of the effects of the cleaning rules."""
