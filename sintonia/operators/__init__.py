"""DataFrame-to-DataFrame operators and the join, ranking and partitioning helpers they share."""
