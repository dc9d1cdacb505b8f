"""Batch jobs that each read the given input paths and publish a versioned output directory."""
