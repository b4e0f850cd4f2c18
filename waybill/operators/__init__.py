"""DataFrame operators that stay correct and evenly distributed under key skew."""
