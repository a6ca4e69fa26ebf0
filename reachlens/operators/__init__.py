"""DataFrame-to-DataFrame building blocks: quantiles, least squares, splits, scoring, trends and reports."""
