"""Data sources and storage: exports, manifests, the silver layer and stored tables."""
