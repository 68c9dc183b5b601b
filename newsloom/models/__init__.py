"""Features and models that Spark fits over a corpus and applies without a shuffle."""
