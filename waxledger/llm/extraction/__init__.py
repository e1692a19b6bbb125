"""Main-text extraction from web pages using gradient-boosted trees over DOM nodes."""
