"""Operators for preparing language-model training text, and the pipeline that chains them."""
