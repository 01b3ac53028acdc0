"""DataFrame -> DataFrame building blocks of the scoring and training jobs."""
