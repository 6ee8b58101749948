"""DataFrame-to-DataFrame transforms: staging, booking chains, scopes, engagement, marts and
data checks."""
