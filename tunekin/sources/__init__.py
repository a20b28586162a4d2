"""Data sources and sinks: input tables, text files, checkpoints and persisted tables."""
