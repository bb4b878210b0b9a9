"""DataFrame-to-DataFrame transformations. These never write to lakehouse tables."""
