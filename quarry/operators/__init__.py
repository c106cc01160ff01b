"""DataFrame-to-DataFrame operators: reports, ranking, metrics, models, text, sketches."""
