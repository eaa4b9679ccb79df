"""End-to-end jobs for a scheduler to launch: domain jobs, the hourly run and the lake pipeline."""
