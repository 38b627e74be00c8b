"""Portfolio mining: co-occurrence, similarity, clustering, centrality and exit prediction."""
