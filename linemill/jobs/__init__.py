"""End-to-end jobs and their command-line interface."""
