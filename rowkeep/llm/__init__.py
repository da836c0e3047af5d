"""Operators that turn raw documents, pages, vectors and chats into training data."""
