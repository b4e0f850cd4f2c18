"""Record linkage for rebooked orders and carrier name variants."""
