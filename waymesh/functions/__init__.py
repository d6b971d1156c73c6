"""Column expressions for geometries, tags, node ids, distances and XML."""
