"""DataFrame-in, DataFrame-out operators of the curation flow."""
