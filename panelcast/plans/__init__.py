"""End-to-end batch jobs, each taking its inputs and an output directory."""
