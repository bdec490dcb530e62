"""Named benchmark workloads that generate input, run an operator repeatedly and report metrics."""
