"""Query plans: the operators composed into reports, checks and batch jobs."""
