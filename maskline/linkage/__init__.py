"""Record linkage: match records of the same person that exact deduplication misses."""
