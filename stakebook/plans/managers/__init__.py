"""Manager profiles, entity resolution and reporting relationships."""
