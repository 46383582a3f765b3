"""Small models for imputing missing data. Each is fitted on Spark and is deterministic."""
