"""DataFrame operators of the funnel analysis, grouped by theme."""
