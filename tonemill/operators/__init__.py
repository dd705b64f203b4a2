"""DataFrame-to-DataFrame transformations. Publishing output is left to the jobs in `tonemill.plans`."""
