"""Drug reviews stored in a versioned table: merges, updates, history, clones and retention."""
