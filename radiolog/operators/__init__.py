"""DataFrame transformations, organized by domain. None of them modifies a stored table."""
