"""DataFrame-to-DataFrame operators: job reports, event-log metrics, run
statistics and macro comparisons."""
