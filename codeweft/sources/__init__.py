"""Input sources: tables, checkout directories, topics and streaming checkpoints."""
