"""Relational building blocks shared by the planning jobs."""
