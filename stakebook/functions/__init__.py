"""Column expressions for type casting, names, URLs, prompts and model responses."""
