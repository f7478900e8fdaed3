"""Reading hospital tables under their declared schemas, in batch and as streams."""
