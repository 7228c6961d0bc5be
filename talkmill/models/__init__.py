"""Distributed classification, clustering and forecasting models for conversations."""
