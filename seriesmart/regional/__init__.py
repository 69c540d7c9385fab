"""Cross-area comparisons and aggregations. No step collects all areas of a group into a single task."""
