"""DataFrame transformations. Writing output is handled by `ordergate.jobs`."""
