"""Load plans for each table, and the audited jobs that run them in order."""
