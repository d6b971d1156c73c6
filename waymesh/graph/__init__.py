"""Graph algorithms that work on bounded, spatially compact blocks of edges."""
