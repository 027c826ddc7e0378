"""The lake's batch jobs: extraction into bronze, processing into silver, and reporting."""
