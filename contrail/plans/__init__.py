"""End-to-end jobs: loading the warehouse and the reports that read it."""
