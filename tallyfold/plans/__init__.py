"""End-to-end jobs. Each reads a source and writes an output folder, overwriting it on rerun."""
