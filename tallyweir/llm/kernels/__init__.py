"""Vectorized kernels that tasks run on a bounded slice of texts, a bucket or a shard."""
