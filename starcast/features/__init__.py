"""Feature engineering: build scaled model features from profile and activity data."""
