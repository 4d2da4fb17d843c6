"""Distributed training and inference."""
