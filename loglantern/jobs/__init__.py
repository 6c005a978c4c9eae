"""End-to-end batch jobs. Each takes its inputs and output paths as arguments."""
