"""Tables maintained incrementally from feeds of numbered batches."""
