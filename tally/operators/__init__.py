"""DataFrame -> DataFrame building blocks shared by the jobs in :mod:`tally.plans`."""
