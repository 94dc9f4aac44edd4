"""DataFrame operators of the loan study: cohorts, encodings, features,
evaluation and profiles."""
