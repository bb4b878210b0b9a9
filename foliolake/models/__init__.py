"""Embedding and chat models: call signatures, hosted clients and offline stubs."""
