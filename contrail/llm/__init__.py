"""Operators that prepare text, web pages, chats and embeddings for model training."""
