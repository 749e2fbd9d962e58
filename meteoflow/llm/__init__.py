"""Operators that prepare text, web pages, chats and embeddings as training data for language models."""
