"""Column expressions. They start no job and work on batch and streaming DataFrames alike."""
