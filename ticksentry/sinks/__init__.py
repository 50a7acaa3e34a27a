"""Table writers that keep stored data consistent across reruns and restarts."""
