"""DataFrame-in, DataFrame-out operators of a study."""
