"""DataFrame operators of the audience jobs."""
