"""Domain logic as DataFrame transformations. Nothing here depends on storage paths or modifies the store."""
