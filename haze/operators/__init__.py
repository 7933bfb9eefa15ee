"""DataFrame operators: reshaping, cleaning, ordered windows, analyses and models."""
