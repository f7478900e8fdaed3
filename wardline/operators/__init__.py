"""Table-level operators: validation, ordering, identity keys, table changes and the stay-feed replay."""
