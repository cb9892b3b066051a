"""DataFrame building blocks: scopes, answer statistics, dimension joins, top-k."""
