"""Time series calculations implemented as window functions over each series' points."""
