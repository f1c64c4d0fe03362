"""Customer segments, features, statistics and churn."""
