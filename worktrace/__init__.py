"""worktrace: workstation activity logs and the office data jobs around them, on Spark."""
