"""End-to-end jobs that read a source, apply the billing rules and store the result."""
