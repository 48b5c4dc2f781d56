"""The order model and the jobs and reports built on it."""
