"""DataFrame transformations. These write no data other than checkpoints."""
