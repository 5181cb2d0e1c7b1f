"""The star schema and the jobs that validate, load, check and maintain it."""
