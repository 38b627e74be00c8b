"""LLM jobs: prompt construction, batch inference and analysis of logged answers."""
