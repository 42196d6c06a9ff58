"""Data quality checks for incomplete or inconsistent run inputs."""
