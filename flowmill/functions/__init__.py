"""Column expressions: tokenizers, strict parsers and scalar helpers."""
