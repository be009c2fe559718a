"""DataFrame-to-DataFrame operators of the exposure analysis."""
