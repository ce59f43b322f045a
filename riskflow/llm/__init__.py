"""Text operators for building training corpora from documents, pages and conversations."""
