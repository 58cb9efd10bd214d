"""DataFrame-in, DataFrame-out trip operators."""
