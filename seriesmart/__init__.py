"""A Spark warehouse for statistical time series whose published values get revised."""
