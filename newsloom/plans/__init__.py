"""Query patterns that stay distributed under data skew."""
