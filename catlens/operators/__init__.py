"""DataFrame operators: selections, samples, frequencies, crosstabs, series."""
