"""Similarity joins between two tables of vectors.

Queries have a unique `query_id` and an `embedding`. The corpus has `transaction_id`, `embedding`
and any additional columns, which are passed through to the hits. Vectors must be finite and have
the same dimension. Inputs are read more than once, so checkpoint any that are expensive to compute.

- `exact`: nearest neighbours, radius search and edges between near-duplicates.
- `approximate`: a cell index in which each query probes only a few cells.
- `reduced`: candidate selection on a few principal components, reranked on the full vectors.
- `overlap`: exact search by equi-joins, for the hashed vectors of very short texts.
- `cells`: k-means partitioning into cells.
- `tree`: hierarchical cells and lower bounds on query-to-cell distances.
- `joins`: broadcast, shuffle and nested loop strategies for pairing query and corpus blocks in a task.
- `tiles`: hit selection within a pair of query and corpus blocks.
- `metrics`: distance metrics and their lower bounds.
"""
