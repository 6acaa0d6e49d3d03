"""DataFrame-to-DataFrame sales transformations. Input and output paths are handled by the jobs."""
