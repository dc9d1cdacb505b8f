"""Models that predict star ratings from user and business features."""
