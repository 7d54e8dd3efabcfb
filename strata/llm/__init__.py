"""Operators that prepare text, embeddings and conversations for language-model training."""
