"""Graph analytics for the exchange: reachability, centrality and community detection."""
